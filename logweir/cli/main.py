"""CLI entry point: parse the arguments and run a command in a Spark session."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweir.cli.arguments import build_parser
from logweir.cli.commands import list_queries
from logweir.session import settings
from logweir.sources.json_lines import BALANCED_READ_CONF


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. The master URL and resources come from the Spark configuration."""
    args = build_parser().parse_args(argv)
    if args.run is list_queries:
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_spark_session(args.command)
    try:
        with settings(spark, BALANCED_READ_CONF):
            args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"logweir {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _create_spark_session(command: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"logweir {command}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
