"""Command-line interface: ``reelrank JOB DATA [DATA ...] [options]``, with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from reelrank.jobs import JOBS
from reelrank.sources.scratch import scratch_scope


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's subcommand from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Run a job on tables with Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data",
            nargs="+",
            help="input folders or catalog:DATABASE; the first with a table wins",
        )
        subparser.add_argument(
            "--result",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, show or write its result, and clean up its scratch data."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, data, result_folder, n_rows = (
        options.pop(name) for name in ("job", "data", "result", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"reelrank {job_name}").getOrCreate()
    with scratch_scope(spark):
        result_df = jobs[job_name](spark, data, **options)
        if result_folder is None:
            result_df.show(n_rows, truncate=60)
        else:
            result_df.write.parquet(result_folder)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        help_text = f"default: {json.dumps(default)}"
        if name == "output_dir":
            parser.add_argument(
                flag, required=True, help="the folder in which the job keeps its tables"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        else:
            parser.add_argument(
                flag,
                type=str if isinstance(default, str) else json.loads,
                default=default,
                help=help_text,
            )
