"""Command-line entry point for running one corpus query: ``python -m logweir.llm QUERY CORPUS OUTPUT``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweir.llm import queries

_QUERIES = (
    queries.license_scan,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.simhash_duplicates,
    queries.substring_dedup,
    queries.line_dedup,
    queries.sentence_piece_round_trip,
    queries.sequence_packing,
    queries.document_shards,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its full result as Parquet. Master and resources come from the Spark configuration."""
    parser = ArgumentParser(
        prog="python -m logweir.llm",
        description="Apply one operator to a whole corpus.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "corpus", help="the folder that holds the corpus's tables"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    args.query(
        SparkSession.getActiveSession() or builder.getOrCreate(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
