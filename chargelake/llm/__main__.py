"""Run a predefined corpus query and write its result: ``python -m chargelake.llm NAME CORPUS OUTPUT``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from chargelake.llm import queries
from chargelake.session import get_spark


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = ArgumentParser(
        prog="python -m chargelake.llm", description="Run a query on a text corpus."
    )
    parser.add_argument("name", choices=registry)
    parser.add_argument("corpus", help="the folder with each table as <name>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    registry[args.name](get_spark(args.name), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
