"""Incremental anomaly rescoring, limited to the history that newly arrived logs can affect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, time_bucket
from logweir.operators.anomalies import (
    DEFAULT_RULE,
    RollingRule,
    is_anomaly,
    score_logs,
)
from logweir.schema import SLICE_KEYS

ANOMALY_COLUMNS = ("log_id", *SLICE_KEYS, "timestamp", "responseTime")


def count_logs_by_hour(logs: DataFrame) -> DataFrame:
    """Count ``logs`` per slice, ``date`` and ``hour``. The input must have a ``date`` column."""
    return logs.groupBy(
        *SLICE_KEYS, "date", time_bucket("timestamp", HOUR).alias("hour")
    ).agg(F.count("*").alias("logs"))


def find_hours_to_rescore(hourly_counts_df: DataFrame, lookback_rows: int) -> DataFrame:
    """Return the hours ``affected`` by new logs, plus the preceding hours needed for their baselines.

    Affected hours are within ``lookback_rows`` logs after a new log; baseline hours are within ``lookback_rows``
    logs before those. ``hourly_counts_df`` is the output of :func:`count_logs_by_hour`, with ``is_new`` flagging
    the counts of new logs.
    """
    asc_window = Window.partitionBy(*SLICE_KEYS).orderBy("hour")
    desc_window = Window.partitionBy(*SLICE_KEYS).orderBy(F.desc("hour"))
    end_offset = F.col("end")
    start_offset = end_offset - F.col("logs")
    rows_since_arrival = start_offset - F.max(
        F.when(F.col("has_arrival"), end_offset)
    ).over(asc_window)
    rows_until_affected = (
        F.min(F.when(F.col("affected"), start_offset)).over(desc_window) - end_offset
    )
    return (
        hourly_counts_df.repartition(*SLICE_KEYS)
        .groupBy(*SLICE_KEYS, "date", "hour")
        .agg(F.sum("logs").alias("logs"), F.bool_or("is_new").alias("has_arrival"))
        .withColumn("end", F.sum("logs").over(asc_window))
        .withColumn("affected", rows_since_arrival < lookback_rows)
        .withColumn("needed", rows_until_affected < lookback_rows)
        .filter("needed")
        .select(*SLICE_KEYS, "date", "hour", "affected")
    )


def find_anomaly_changes(
    anomalies_df: DataFrame,
    logs: DataFrame,
    hours_df: DataFrame,
    rule: RollingRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the changes to ``anomalies_df`` after rescoring the clean ``logs``, including those flagged ``is_new``.

    ``verdict`` is ``new`` for a newly arrived anomaly, ``raised`` for an existing log that became an anomaly and
    ``cleared`` for one that no longer is. A new log affects only the baselines of the few logs after it, so only
    the hours in ``hours_df``, from :func:`find_hours_to_rescore`, are shuffled and sorted.
    """

    def filter_to_hours(df: DataFrame, verdict: Column) -> DataFrame:
        bucketed_df = df.select(
            *ANOMALY_COLUMNS,
            time_bucket("timestamp", HOUR).alias("hour"),
            verdict.alias("verdict")
        )
        return bucketed_df.join(hours_df.drop("date"), [*SLICE_KEYS, "hour"])

    scored_df = score_logs(
        filter_to_hours(logs, F.when(F.col("is_new"), "new").otherwise("raised")),
        rule=rule,
    )
    previous_anomalies_df = filter_to_hours(anomalies_df, F.lit("cleared"))
    return (
        previous_anomalies_df.unionByName(
            scored_df.filter(is_anomaly()).select(*previous_anomalies_df.columns)
        )
        .filter("affected")
        .groupBy(*ANOMALY_COLUMNS)
        .agg(F.count("*").alias("sides"), F.max("verdict").alias("verdict"))
        .filter(F.col("sides") == 1)
        .drop("sides")
    )
