"""Command-line interface: ``python -m feedlake COMMAND ...``.

Each public function in ``feedlake.commands`` is a subcommand. Parameters without a default become
positional arguments, and the rest become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType
from typing import get_args

from pyspark.errors import AnalysisException

from feedlake import commands
from feedlake.plans.charts import queries as charts
from feedlake.plans.feed import queries as feed
from feedlake.plans.shop import queries as shop
from feedlake.plans.stations import queries as stations
from feedlake.plans.warehouse import queries as warehouse
from feedlake.session import build_session
from feedlake.streaming import queries as streaming

QUERY_MODULES = (feed, streaming, warehouse, stations, charts, shop)


def main(argv: Sequence[str] | None = None) -> None:
    kwargs = vars(build_parser().parse_args(argv))
    command = kwargs.pop("command")
    try:
        command(build_session(f"feedlake {command.__name__}"), **kwargs)
    except (AnalysisException, FileExistsError, ValueError) as error:
        raise SystemExit(f"feedlake: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlake",
        description=commands.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in get_public_functions(commands).items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.partition("\n")[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, param)
    return parser


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def named_query(name: str) -> commands.Query:
    queries = get_public_functions(*QUERY_MODULES)
    if name not in queries:
        choices = "".join(
            f"\n  {key}: {query.__doc__}" for key, query in queries.items()
        )
        raise argparse.ArgumentTypeError(f"{name} is none of these:{choices}")
    return queries[name]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    arg_type = (
        get_args(param.annotation)[0] if param.default is None else param.annotation
    )
    converters = {
        datetime: instant,
        date: date.fromisoformat,
        commands.Query: named_query,
    }
    converter = converters.get(arg_type, arg_type)
    option = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        parser.add_argument(param.name, type=converter)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = None if param.default is None else "default: %(default)s"
        parser.add_argument(
            option, type=converter, default=param.default, help=help_text
        )
