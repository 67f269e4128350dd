"""Detection of consecutive errors (gaps and islands) in one shuffle, regardless of streak or series length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.fields import is_error
from logweir.operators.chunking import CHUNK
from logweir.operators.series import ChunkedSeries, split_series
from logweir.schema import SLICE_KEYS


def find_error_streaks(clean_logs: DataFrame, min_errors: int = 3) -> DataFrame:
    """Find streaks of at least ``min_errors`` consecutive errors per slice, with their recovery timestamps.

    Streaks are first detected within each chunk. Only a chunk's first and last segments can belong to a longer
    streak, so only those are merged across the chunks of a slice.
    """
    logs = clean_logs.select(
        *SLICE_KEYS, "timestamp", "log_id", is_error().alias("failed")
    )
    meets_min_errors = F.col("errors") >= max(min_errors, 1)
    is_complete = (F.col("piece") > 0) & F.isnotnull("recovered_at")
    preceding_window = (
        Window.partitionBy(*SLICE_KEYS, "alone")
        .orderBy(CHUNK, "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_chunk_streaks(split_series(logs, SLICE_KEYS, ["timestamp", "log_id"]))
        .filter(meets_min_errors | ~is_complete)
        .withColumn("alone", F.when(is_complete, F.col("first.log_id")))
        .withColumn("streak", F.count("recovered_at").over(preceding_window))
        .groupBy(*SLICE_KEYS, "alone", "streak")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("errors").alias("errors"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .filter(meets_min_errors)
        .withColumns(
            {
                "first_log_id": F.col("first.log_id"),
                "started_at": F.col("first.timestamp"),
            }
        )
        .select(
            "first_log_id",
            *SLICE_KEYS,
            "started_at",
            "ended_at",
            "errors",
            "recovered_at"
        )
    )


def _find_chunk_streaks(series: ChunkedSeries) -> DataFrame:
    """Find the error streaks within each chunk.

    The grouping key is the count of preceding non-error logs, which a streak shares with its recovery log.
    """
    is_failed = F.col("failed")
    preceding_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        series.shuffled()
        .withColumns(
            {
                "piece": F.count_if(~is_failed).over(preceding_window),
                "may_end_run": F.lag(is_failed, default=True).over(series.window),
            }
        )
        .filter(is_failed | F.col("may_end_run"))
        .groupBy(*series.keys, CHUNK, "piece")
        .agg(
            F.min(F.struct("timestamp", "log_id")).alias("first"),
            F.max(F.when(is_failed, F.col("timestamp"))).alias("ended_at"),
            F.count_if(is_failed).alias("errors"),
            F.max(F.when(~is_failed, F.col("timestamp"))).alias("recovered_at"),
        )
    )
