"""Run one query on an input folder and write its result as Parquet."""

import argparse

from leadmill.llm import queries
from leadmill.session import session_builder

QUERIES = (
    queries.page_main_texts,
    queries.url_verdicts,
    queries.quality_draw,
    queries.texts_without_repeats,
    queries.near_duplicate_components,
    queries.benchmark_leaks,
    queries.document_licenses,
    queries.secret_spans,
    queries.packed_pieces,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m leadmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    with session_builder(args.query.__name__).getOrCreate() as spark:
        args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
