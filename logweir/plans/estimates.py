"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import sketches
from logweir.plans import inputs
from logweir.session import create_scratch_folder, settings
from logweir.sources.parquet import write_parquet


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per service, daily and across all days, without sorting.

    Each estimate is an observed value whose rank is within 0.2% of the target rank.
    """
    daily_sketches = sketches.build_latency_sketches(
        inputs.load_clean_logs(spark, data_dir, fill_missing=False)
    )
    return sketches.estimate_percentiles(_write_sketches(daily_sketches))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per service and day, per service and overall.

    Rollups are computed from the persisted daily sketches, so they remain available after the logs expire.
    """
    return sketches.estimate_distinct_hosts(
        _write_sketches(
            sketches.build_host_sketches(inputs.load_clean_logs(spark, data_dir))
        )
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with a frequency of about 1% or more, without counting every distinct message."""
    return sketches.find_frequent_messages(inputs.load_raw_logs(spark, data_dir))


def error_keeping_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample logs to reduce storage: keep all errors and 10% of the rest, weighted to estimate totals."""
    return sketches.downsample_non_errors(
        inputs.load_raw_logs(spark, data_dir).drop("received_at")
    )


def _write_sketches(daily_sketches: DataFrame) -> DataFrame:
    with settings(daily_sketches.sparkSession, sketches.SKETCH_AGG_CONF):
        return write_parquet(
            daily_sketches,
            create_scratch_folder(daily_sketches.sparkSession, "sketches"),
        )
