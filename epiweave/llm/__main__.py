"""Run one corpus job over a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from epiweave.llm import jobs
from epiweave.session import build_session
from epiweave.workspace import scratch_space

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.toxicity_grades,
        jobs.document_fingerprints,
        jobs.near_duplicate_classes,
        jobs.repeated_passages,
        jobs.periodic_runs,
        jobs.document_secrets,
        jobs.phrase_collocations,
        jobs.source_mix,
        jobs.token_round_trip,
        jobs.embedding_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m epiweave.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "tables",
        help="folder with the documents, labels, pages or embeddings that the job reads",
    )
    parser.add_argument(
        "--save",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--ledger",
        help="for document_secrets: the folder that remembers what has been scanned",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {"ledger": args.ledger} if args.ledger else {}
    if options and job is not jobs.document_secrets:
        parser.error(f"{args.job} keeps no ledger")
    with scratch_space():
        result = job(build_session(args.master), args.tables, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
