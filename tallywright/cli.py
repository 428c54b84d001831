"""Command-line interface: ``python -m tallywright JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tallywright.catalog import JOBS
from tallywright.session import build_session
from tallywright.sources.outputs import JobOutputs

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="tallywright", description="Run an analysis job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--output-dir", help="folder that keeps the job's outputs"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _COMMON_PARAMETERS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_argparse_type_kwargs(parameter.default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result.

    If an output directory is given and the job does not write its own outputs, the result is saved
    there as Parquet.
    """
    options = vars(build_parser().parse_args(argv))
    name, output_dir, num_rows = (
        options.pop(key) for key in ("job", "output_dir", "show")
    )
    job = JOBS[name]
    spark = build_session(f"tallywright {name}")
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    elif output_dir:
        result = JobOutputs(spark, output_dir).table(name, job(spark, **options))
    else:
        result = job(spark, **options)
    result.show(num_rows)


def _argparse_type_kwargs(default: object) -> dict[str, object]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if isinstance(default, date) else type(default)}
