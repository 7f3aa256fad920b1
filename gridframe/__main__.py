"""Run a job or report with `python -m gridframe NAME DATA_DIR [options]`, or by passing this file to `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from gridframe.plans.registry import entry_points
from gridframe.session import build_session


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return timedelta(hours=float(text))


# Parameters of other types, such as settings objects, can be set only from Python.
_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: instant,
    date: date.fromisoformat,
    timedelta: hours,
}
_METAVARS = {datetime: "ISO_TIME", date: "ISO_DATE", timedelta: "HOURS"}
_DIRECTORY_ARG_HELP = {
    "data_dir": "the folder of source tables",
    "warehouse": "the folder of written tables",
}


def _add_options(subparser: argparse.ArgumentParser, entry_point: Callable) -> None:
    for name, parameter in list(inspect.signature(entry_point).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        help_text = f"default: {parameter.default}".replace("%", "%%")
        for arg_type in (
            get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
        ):
            nargs = {Sequence: "+", tuple: len(get_args(arg_type))}.get(
                get_origin(arg_type)
            )
            arg_type = get_args(arg_type)[0] if nargs else arg_type
            if arg_type is bool:
                subparser.add_argument(flag, action="store_true")
            elif arg_type in _ARG_PARSERS:
                # A fixed default time is fine for a trial run, but scheduled runs would silently keep reusing it.
                is_required = (
                    arg_type in (datetime, date) and parameter.default is not None
                )
                help_kwargs = {
                    "metavar": _METAVARS.get(arg_type),
                    "help": None if is_required else help_text,
                }
                subparser.add_argument(
                    flag,
                    type=_ARG_PARSERS[arg_type],
                    nargs=nargs,
                    required=is_required,
                    **help_kwargs,
                )


def _get_commands() -> dict[str, Callable]:
    return entry_points() | entry_points("warehouse")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point and an option for each parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="gridframe", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, entry_point in sorted(_get_commands().items()):
        description = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        directory_arg = list(inspect.signature(entry_point).parameters)[1]
        subparser.add_argument(directory_arg, help=_DIRECTORY_ARG_HELP[directory_arg])
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        _add_options(subparser, entry_point)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected entry point."""
    options = vars(build_parser().parse_args(argv))
    entry_point = _get_commands()[options.pop("name")]
    output_dir = options.pop("output", None)
    result = entry_point(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
