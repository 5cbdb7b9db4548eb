"""Command-line interface for running batch jobs on a directory of raw tables."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lagwright import plans
from lagwright.schema import SchemaError
from lagwright.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's own public functions that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = function
    return jobs


def find_jobs() -> Jobs:
    """Discover the jobs in all ``lagwright.plans`` modules."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(import_module(module.name))
    return jobs


def _parse_option(option: str) -> tuple[str, object]:
    name, _, value = option.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="lagwright",
        description="Run a batch job on a folder of raw tables.",
        epilog="jobs:\n" + "\n".join(summaries).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder of raw tables, or the one stored table to read"
    )
    parser.add_argument(
        "--output-dir", help="where the job stores its tables, model or submission"
    )
    parser.add_argument(
        "--result", help="new Parquet folder for the result, instead of a preview"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as alpha=50 or load_ends=[100,200]",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named on the command line, then show its result or write it as Parquet."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    if args.output_dir is not None:
        options["output_dir"] = args.output_dir
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lagwright").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.data_dir, **options)
        if args.result is None:
            result.show()
        else:
            result.write.parquet(args.result)
    except (AnalysisException, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"lagwright: error: {error}\n")
