"""Command-line interface for the corpus queries: ``python -m viewmart.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from viewmart.llm import queries
from viewmart.session import build_session
from viewmart.sources.results import FORMATS, write_result


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="viewmart.llm",
        description="Run one operator on the whole corpus in a folder and write its result.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name:24}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("--input", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="folder to write into")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    args = parser.parse_args(argv)
    write_result(
        queries_by_name[args.name](build_session(), args.input),
        f"{args.output}/{args.name}",
        args.format,
    )


if __name__ == "__main__":
    main()
