"""`python -m feedloom.llm QUERY TABLES OUTPUT` runs one corpus query and writes its result."""

import argparse
import inspect
from collections.abc import Sequence

from feedloom.llm import queries
from feedloom.session import build_session
from feedloom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and clean up its intermediate results."""
    parser = argparse.ArgumentParser(prog="feedloom.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "folder"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("tables", help="folder of the corpus tables")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(
            build_session(f"feedloom-{args.query.__name__}"), args.tables
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
