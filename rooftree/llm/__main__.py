"""Command-line interface: `python -m rooftree.llm QUERY --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from rooftree.llm import queries
from rooftree.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="rooftree.llm", description="Run a text query and write it as Parquet."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="a folder for the result, which must not exist yet",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
