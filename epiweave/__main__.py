from epiweave.cli import main

main()
