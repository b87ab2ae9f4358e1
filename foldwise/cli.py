"""Command-line interface: ``python -m foldwise JOB --input FOLDER --output FOLDER [options]``.

Every job is a sub-command, and its keyword parameters are that sub-command's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from foldwise.plans import (
    comparisons,
    deliveries,
    folds,
    imports,
    ingest,
    linear,
    logs,
    neighbors,
    networks,
    panels,
    prepare,
    stored_models,
    studies,
    tuning,
)
from foldwise.session import build_session
from foldwise.sources.store import Outputs
from foldwise.streaming import jobs as streams

JOB_MODULES = (
    imports,
    ingest,
    prepare,
    panels,
    folds,
    neighbors,
    linear,
    networks,
    stored_models,
    tuning,
    deliveries,
    comparisons,
    studies,
    logs,
    streams,
)

DESCRIPTION = "Train, tune and compare learners on Spark tables."

_FOLDER_PARAMETERS = ("spark", "data_dir", "output_dir")

Jobs = Mapping[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs exported by the given modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOBS = collect_jobs(*JOB_MODULES)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an option for each job parameter typed as int, float, str or a sequence of those."""
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        arg_type = (get_args(hints[name]) or (hints[name],))[0]
        flag = "--" + name.replace("_", "-")
        if name not in _FOLDER_PARAMETERS and arg_type in (int, float, str):
            nargs = "+" if get_origin(hints[name]) is Sequence else None
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(
    jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("foldwise", description=description)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.add_argument(
            "--input", required=True, metavar="FOLDER", help="where the input lies"
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help=f"tables go to FOLDER/{name}",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--no-result",
            action="store_true",
            help="do not store what the job returns as a table",
        )
        _add_options(command, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> None:
    """Run one job, write its output to the ``result`` table, and print the first rows."""
    options = vars(build_parser(jobs, description).parse_args(argv))
    name, data_dir, output_dir, n_shown, no_result = map(
        options.pop, ("job", "input", "output", "show", "no_result")
    )
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = build_session(f"foldwise {name}")
    result = jobs[name](spark, data_dir, **options)
    if not no_result and name not in imports.__all__:
        table = Outputs.of_job(spark, name, output_dir).table("result")
        result = table.replace(result)
        print(f"Stored in {table.path}")
    result.show(n_shown, truncate=40)
