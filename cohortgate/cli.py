"""Command-line interface: ``python -m cohortgate <job> <data folder> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
import warnings
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortgate import jobs
from cohortgate.plans.amendments import PurgeUnfinishedWarning
from cohortgate.plans.release import ReleaseRefusedWarning
from cohortgate.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

REFUSED, UNFINISHED = 3, 4
_WARNING_EXIT_CODES = {
    ReleaseRefusedWarning: REFUSED,
    PurgeUnfinishedWarning: UNFINISHED,
}

# Help text for a job's input, keyed by the name of its first parameter after the session.
_SOURCE_ARG_HELP = {
    "data_dir": "the folder that holds the Parquet tables",
    "folder": "the folder of received files",
    "path": "the received file",
}
# argparse settings for optional job parameters, keyed by annotation. Others are parsed as strings.
_OPTION_TYPES = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "Collection[str]": {"nargs": "*"},
}


def discover_jobs() -> Jobs:
    """Return the public functions of :mod:`cohortgate.jobs`, keyed by name."""
    modules = (
        importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(jobs.__path__)
        if not module_info.name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortgate", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        command.add_argument(source.name, help=_SOURCE_ARG_HELP[source.name])
        command.add_argument(
            "--result", help="store the job's result here instead of showing it"
        )
        for option in options:
            option_kwargs = _OPTION_TYPES.get(
                option.annotation.removesuffix(" | None"), {}
            )
            flag = "--" + option.name.replace("_", "-")
            command.add_argument(flag, default=option.default, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Run a job and return its exit code.

    The code is ``REFUSED`` for a blocked release and ``UNFINISHED`` for an incomplete purge.
    """
    arguments = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result")
    with warnings.catch_warnings(record=True) as caught_warnings:
        for category in _WARNING_EXIT_CODES:
            warnings.simplefilter("always", category)
        result = job(build_session(), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
    for warning in caught_warnings:
        print(warning.message, file=sys.stderr)
    return max(
        (_WARNING_EXIT_CODES.get(w.category, 0) for w in caught_warnings), default=0
    )
