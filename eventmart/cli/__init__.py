"""Run the warehouse's jobs from the command line.

Every public function of ``loading``, ``upkeep``, ``streams`` and ``analysis`` is a subcommand. Each takes the
SparkSession first; its other parameters become positional arguments, or options if they have a default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin

from eventmart.cli import analysis, loading, streams, upkeep
from eventmart.registry import discover_queries, get_public_functions
from eventmart.session import DEFAULT_SETTINGS, build_session, using_defaults

_CONVERTERS = {int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    if job := arguments.pop("job"):
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("eventmart").setLevel(logging.INFO)
        spark = build_session()
        with using_defaults(spark, DEFAULT_SETTINGS):
            job(spark, **arguments)
    else:
        for name, function in discover_queries().items():
            print(f"{name:30} {_get_docstring_summary(function)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventmart", description="A Spark warehouse for social interaction events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, upkeep, streams, analysis):
        for name, job in get_public_functions(module).items():
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=_get_docstring_summary(job),
                description=job.__doc__,
            )
            subparser.set_defaults(job=job)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_parameter(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    option = f"--{parameter.name.replace('_', '-')}"
    kwargs = (
        {"choices": get_args(annotation)}
        if get_origin(annotation) is Literal
        else {"type": _CONVERTERS.get(annotation, str)}
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(option, default=parameter.default, help=help_text, **kwargs)


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return function.__doc__.splitlines()[0]
