"""Run a job from the command line: `python -m riskframes JOB DATA_DIR [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from riskframes.plans import (
    book_risk,
    closes,
    csv_drops,
    incremental,
    layers,
    margins,
    market_risk,
    modelling,
    physical_risk,
    portfolio_risk,
    portfolio_var,
    records,
    refresh,
)
from riskframes.session import build_session
from riskframes.streaming import replay

_MODULES = (
    refresh,
    layers,
    incremental,
    closes,
    records,
    csv_drops,
    margins,
    book_risk,
    physical_risk,
    market_risk,
    portfolio_risk,
    portfolio_var,
    modelling,
    replay,
)


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each additional job parameter."""
    parser = argparse.ArgumentParser(prog="riskframes")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            help="write the whole result to this new folder instead of showing its top",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type={date: date.fromisoformat, datetime: instant}.get(
                    arg_type, arg_type
                ),
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(build_session(job.__name__), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        (result.orderBy("row_rank") if "row_rank" in result.columns else result).show(
            truncate=40
        )


if __name__ == "__main__":
    main()
