"""Command-line interface: ``python -m adtally JOB --data FOLDER [--output FOLDER] [job options]``.

Every ``run_<job>`` function in a job package is registered as a job, and its keyword-only arguments
become the job's command-line options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

import adtally
from adtally import (
    audience,
    ingest,
    maintenance,
    models,
    plans,
    quality,
    reports,
    streaming,
)
from adtally.session import create_session
from adtally.sources.tables import Store, Table

Job = Callable[..., DataFrame]
JOB_PREFIX = "run_"
JOB_PACKAGES = (
    audience,
    ingest,
    maintenance,
    models,
    plans,
    quality,
    reports,
    streaming,
)


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Discover the jobs in ``packages`` and return them keyed by name, in alphabetical order."""
    jobs = {
        name.removeprefix(JOB_PREFIX): member
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, member in vars(importlib.import_module(module.name)).items()
        if name.startswith(JOB_PREFIX)
    }
    return dict(sorted(jobs.items()))


def timestamp(text: str) -> datetime:
    """Parse an ISO timestamp such as ``2026-05-01`` or ``2026-05-01T12:00``, or ``now``."""
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


_OPTION_TYPES = {
    datetime: timestamp,
    date: date.fromisoformat,
    int: int,
    int | None: int,
    float: float,
}


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus one for table compaction."""
    parser = argparse.ArgumentParser(prog="adtally", description=adtally.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    compact_parser = subparsers.add_parser(
        "compact",
        help="Fold a table's writes into one folder and list the superseded folders.",
    )
    compact_parser.add_argument(
        "table", help="folder of a table that no job is writing to"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument(
            "--output",
            required=_writes_tables(job),
            help="folder for the output tables",
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_OPTION_TYPES.get(type_hints[option], str),
                default=default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run one job.

    If the job writes no tables itself and ``--output`` is given, its result is saved to a table
    named after the job.
    """
    jobs = find_jobs(packages)
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    spark = create_session(f"adtally {job_name}")
    if job_name == "compact":
        table = Table(spark, options["table"])
        table.compact()
        print(*table.superseded_folders(), sep="\n")
        return

    job = jobs[job_name]
    data_dir, output_dir, rows_to_show = map(options.pop, ("data", "output", "show"))
    if _writes_tables(job):
        result = job(spark, data_dir, output_dir, **options)
    else:
        result = job(spark, data_dir, **options)
        if output_dir:
            result = Store(spark, output_dir).table(job_name).replace(result)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)


def _writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
