"""Run one of the corpus queries and save its result: ``python -m panelrisk.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from panelrisk.llm import queries
from panelrisk.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="panelrisk.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument(
            "data_dir", help="a folder of tables, each as <name>.parquet"
        )
        subparser.add_argument("result", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
