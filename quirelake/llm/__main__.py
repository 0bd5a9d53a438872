"""Run a predefined corpus query: python -m quirelake.llm QUERY INPUT OUTPUT."""

import argparse
from collections.abc import Sequence

from quirelake.llm import queries
from quirelake.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.embedding_near_duplicates,
    queries.quality_scores,
    queries.pseudonymized_documents,
    queries.document_fingerprints,
    queries.jaccard_components,
    queries.frequent_line_removal,
    queries.reply_threads,
    queries.packed_pieces,
    queries.sentencepiece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="quirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "input", help="folder of input tables, each named <table>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"quirelake {args.query.__name__}")
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
