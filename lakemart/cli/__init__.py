"""The command line: one command per job, for a scheduler to call."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemart.cli.commands import COMMANDS
from lakemart.cli.named import named_queries
from lakemart.cli.options import QUERY_NAME, COMMON_OPTIONS
from lakemart.runtime import build_session, cached

__all__ = ["main", "named_queries"]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and show or save its result. Returns 1 if that result reports a problem."""
    given = _build_parser().parse_args(arguments)
    if given.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if given.command == "describe":
        print(inspect.getdoc(named_queries()[given.name]))
        return 0
    command = COMMANDS[given.command]
    settings = dict(setting.split("=", 1) for setting in given.conf)
    result = command.run(build_session(given.master, settings), given)
    if command.problem is None:
        _write_or_show(result, given)
        return 0
    with cached(result):
        _write_or_show(result, given)
        return 0 if result.where(command.problem).isEmpty() else 1


def _write_or_show(result: DataFrame, given: Namespace) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakemart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(name: str, purpose: str, options: dict[str, dict]) -> None:
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        for option, settings in options.items():
            subparser.add_argument(option, **settings)

    for name, command in COMMANDS.items():
        add(name, command.run.__doc__, command.options | COMMON_OPTIONS)
    add("list", "List the named queries.", {})
    add("describe", "Explain a named query.", QUERY_NAME)
    return parser
