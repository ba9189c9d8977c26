"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from hearthlake.jobs.catalog import GROUPS, JOBS
from hearthlake.session import build_session
from hearthlake.sources.filesystem import require_disjoint_paths
from hearthlake.sources.scratch import scratch_scope
from hearthlake.sources.sinks import REPORT_FORMATS, write_files


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.handler(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        handler=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of tables, or a warehouse")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="options of the job, such as out_dir=/lake/next, as_of=2025-06-19 or n=5",
    )
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--format", choices=REPORT_FORMATS, default=REPORT_FORMATS[0]
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    run_parser.set_defaults(handler=_run_job)
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as JSON, then an ISO date, then a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    for parse_value in (json.loads, date.fromisoformat):
        try:
            return name, parse_value(value)
        except ValueError:
            continue
    return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for group, jobs in GROUPS.items():
        print(f"{group}:")
        for name, job in jobs.items():
            print(
                f"  {name:<29}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _run_job(arguments: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthlake").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if arguments.save:
        require_disjoint_paths(spark, arguments.save, arguments.data_dir)
    with scratch_scope():
        result = JOBS[arguments.job](
            spark, arguments.data_dir, **dict(arguments.options)
        )
        if arguments.save:
            write_files(result, arguments.save, arguments.format)
        else:
            result.show(truncate=60)
