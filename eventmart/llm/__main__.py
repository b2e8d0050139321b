"""Run one of this package's queries on a dataset folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from eventmart.llm import queries
from eventmart.registry import get_public_functions
from eventmart.session import DEFAULT_SETTINGS, build_session, using_defaults


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    available_queries = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="python -m eventmart.llm", description=__doc__
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "dataset", help="the folder with documents, pages or embeddings"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session()
    with using_defaults(spark, DEFAULT_SETTINGS):
        available_queries[args.query](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
