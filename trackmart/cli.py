"""Command-line interface: `python -m trackmart JOB --data FOLDER [--output FOLDER]`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmart.session import LEGACY_CALENDAR, build_session

PACKAGES = (
    "feeds",
    "models",
    "plans",
    "quality",
    "history",
    "analytics",
    "streaming",
    "graph",
    "matching",
    "sketches",
    "learning",
)

# Maps each supported job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "data_dir": ("--data", {"required": True, "help": "folder that holds the inputs"}),
    "output_dir": (
        "--output",
        {"help": "warehouse folder (default: a new one under spark.checkpoint.dir)"},
    ),
    "table_name": ("--table", {"help": "name of the table to replace"}),
    "page_table": (
        "--page-table",
        {"help": "stored table to take the pages from, such as page_log"},
    ),
    "models": ("--models", {"nargs": "+", "help": "models to build (default: all)"}),
    "live_table": (
        "--live-table",
        {"help": "name of the live table, in place of live_tracks"},
    ),
    "historic_table": (
        "--historic-table",
        {"help": "name of the historic table, in place of historic_tracks"},
    ),
    "candidate_table": (
        "--candidate-table",
        {"help": "name under which to store the newly polled rows"},
    ),
    "published_set": (
        "--published-set",
        {"help": "prefix of the models built from the present live table"},
    ),
    "candidate_set": (
        "--candidate-set",
        {"help": "prefix of the models built from the newly polled rows"},
    ),
    "hour": ("--hour", {"help": "the one UTC hour to redo, like 2025-04-30T18"}),
    "batches": (
        "--batches",
        {"type": int, "help": "number of batches to commit separately"},
    ),
}


def discover_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [
        importlib.import_module(f"trackmart.{package}.jobs") for package in packages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackmart", description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag, option_kwargs = _OPTIONS[parameter]
            job_parser.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **option_kwargs
            )
        job_parser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        job_parser.add_argument(
            "--legacy-calendar",
            action="store_true",
            help="write dates before 1582 as Spark 2 and Hive read them",
        )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trackmart").setLevel(logging.INFO)
    settings = LEGACY_CALENDAR if options.pop("legacy_calendar") else None
    result = job(
        build_session(f"trackmart {job.__name__}", settings=settings), **options
    )
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
