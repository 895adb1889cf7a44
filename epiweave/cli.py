"""Command line: refresh the extracts from landed CSV feeds, or run one job over Parquet feeds."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from itertools import groupby

from epiweave.catalog import JOBS
from epiweave.ingest.recovery import recover_landed
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans.refresh import refresh_extracts
from epiweave.session import build_session
from epiweave.sinks.versions import Versions
from epiweave.sources.feeds import PUBLISHED_FEEDS, FeedError
from epiweave.workspace import scratch_space

_FEEDS = {feed.name: feed for feed in PUBLISHED_FEEDS}


def _build_parser() -> argparse.ArgumentParser:
    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[cluster_parser])
    for option, help_text in {
        "--start-date": "first day of state hospital data",
        "--posting-date": "the posting of the test feed to use",
        "--legacy-cutover": "last week of the legacy county hospital feed",
        "--as-of": "the publication's today",
        "--previous-load": "wastewater received before this day was in the previous publication",
        "--previous-posting": "the posting of the state extract that changes are measured from",
    }.items():
        common_parser.add_argument(
            option, type=dt.date.fromisoformat, metavar="YYYY-MM-DD", help=help_text
        )
    common_parser.add_argument(
        "--networks",
        type=lambda text: tuple(text.split(",")),
        help="respiratory networks: a,b,c",
    )

    parser = argparse.ArgumentParser(prog="epiweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    refresh = subparsers.add_parser(
        "refresh", parents=[common_parser], help="publish the three extracts"
    )
    refresh.add_argument(
        "landing", help="folder with a subfolder of CSV files for each feed"
    )
    refresh.add_argument("output", help="folder for the extracts")
    refresh.add_argument(
        "--state-names", help="Parquet lookup to use instead of the built-in one"
    )
    refresh.set_defaults(command=_refresh)

    run = subparsers.add_parser("run", parents=[common_parser], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    run.add_argument("tables", help="folder with a <feed>.parquet table for each feed")
    run.add_argument(
        "--output", help="where a job that keeps tables or files of its own keeps them"
    )
    run.add_argument(
        "--save",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    run.set_defaults(command=_run)

    recover = subparsers.add_parser(
        "recover",
        parents=[cluster_parser],
        help="store a landed feed's records that end early",
    )
    recover.add_argument("feed", choices=_FEEDS)
    recover.add_argument("landed", help="the feed's CSV file or folder")
    recover.add_argument(
        "output", help="folder for a table of recovered records, named after the feed"
    )
    recover.set_defaults(command=_recover)

    obsolete = subparsers.add_parser(
        "obsolete",
        parents=[cluster_parser],
        help="list an output's folders that can be deleted",
    )
    obsolete.add_argument(
        "output", help="an extract, table or model: the folder that holds _versions"
    )
    obsolete.set_defaults(command=_obsolete)
    return parser


def _resolve_parameters(
    arguments: argparse.Namespace, defaults: Parameters
) -> Parameters:
    overrides = {
        field.name: getattr(arguments, field.name) for field in fields(Parameters)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _list(_: argparse.Namespace) -> None:
    lines = []
    for module, jobs in groupby(JOBS.values(), key=lambda job: job.__module__):
        lines += [
            module,
            *(f"  {job.__name__:34}{inspect.getdoc(job)}" for job in jobs),
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _refresh(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    parameters = _resolve_parameters(
        arguments, replace(DEFAULTS, as_of=dt.date.today(), networks=None)
    )
    state_names_df = (
        spark.read.parquet(arguments.state_names) if arguments.state_names else None
    )
    refresh_extracts(
        spark, arguments.landing, arguments.output, parameters, state_names_df
    ).show()


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = _resolve_parameters(arguments, DEFAULTS)
    overrides = {
        "output": arguments.output,
        "parameters": parameters if parameters != DEFAULTS else None,
    }
    job_kwargs = {name: value for name, value in overrides.items() if value}
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"epiweave: {arguments.job} takes no {' or '.join(unsupported)}"
        )
    result_df = job(build_session(arguments.master), arguments.tables, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _recover(arguments: argparse.Namespace) -> None:
    recover_landed(
        build_session(arguments.master),
        arguments.landed,
        _FEEDS[arguments.feed],
        arguments.output,
    ).show()


def _obsolete(arguments: argparse.Namespace) -> None:
    for folder in Versions(
        build_session(arguments.master), arguments.output
    ).obsolete_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("epiweave").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        with scratch_space():
            arguments.command(arguments)
    except (FeedError, FileNotFoundError) as exc:
        raise SystemExit(f"epiweave: {exc}") from exc
