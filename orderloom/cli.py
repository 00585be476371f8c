"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from orderloom.jobs import JOBS
from orderloom.session import build_session

JOB_OPTIONS = {
    "output_dir": "the warehouse folder for the job's tables (default: a new scratch folder)",
    "run_id": "the name of the run; give that of a stopped run to finish it",
    "catalog": "store managed tables such as gold.daily_sales in this catalog, for example spark_catalog",
    "table_format": "the format of managed tables, for example parquet or delta",
    "buckets": "the number of folders that the customers are dealt into",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job_options = {name: options[name] for name in JOB_OPTIONS if options.get(name)}
    result = jobs[options["job"]](
        build_session(options["master"]), options["source_dir"], **job_options
    )
    if options["save"]:
        result.write.parquet(options["save"], mode="errorifexists")
    else:
        result.show(options["rows"], truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source_dir", help="the folder that holds the input tables"
        )
        for option in _get_job_options(job):
            option_type = int if option == "buckets" else str
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=option_type,
                help=JOB_OPTIONS[option],
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_job_options(job: Callable) -> list[str]:
    param_names = set(inspect.signature(job).parameters)
    if "options" in param_names:
        param_names |= {"catalog", "table_format"}
    return [option for option in JOB_OPTIONS if option in param_names]
