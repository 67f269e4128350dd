"""Streaming count aggregations. None of them uses a watermark, so late rows are always counted.

Per-slice counts are few and are kept in Spark's state store. Per-window counts would grow that state without
bound, so they are kept in a date-partitioned table, and each batch rewrites only the partitions it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import MINUTE, hour_start, add_duration, utc_date
from logweir.functions.fields import log_counts
from logweir.functions.numbers import percentage
from logweir.operators.cleaning import clean_logs
from logweir.operators.metrics import merge_totals, service_metrics
from logweir.operators.status import label_status
from logweir.schema import SLICE_KEYS
from logweir.session import observed, settings, staged
from logweir.streaming.sinks import (
    BatchTable,
    append_batch,
    read_appended_batches,
    start,
)


def track_metrics(
    logs: DataFrame, folder: str, state_partitions: int = 4, *, every: str | None = None
) -> StreamingQuery:
    """Maintain running metrics per slice over all clean logs. Each batch upserts the slices that changed.

    The state is one row per slice. Every state partition writes files in each batch, so keep ``state_partitions`` low.
    """
    table = BatchTable(logs.sparkSession, f"{folder}/metrics")

    def upsert(updates: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The state store only advances when the batch is evaluated, so run it even though it is already committed.
            updates.write.format("noop").mode("overwrite").save()
            return
        metrics_struct = F.struct(*updates.drop(*SLICE_KEYS).columns)
        latest_metrics = (
            table.union(updates)
            .groupBy(*SLICE_KEYS)
            .agg(F.max_by(metrics_struct, "totalLogs").alias("figures"))
        )
        table.commit_batch(latest_metrics.select(*SLICE_KEYS, "figures.*"), batch_id)

    writer = (
        service_metrics(clean_logs(logs))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    with settings(
        logs.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        return start(writer, folder, every)


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current metrics written by :func:`track_metrics`."""
    return BatchTable(spark, f"{folder}/metrics").read()


def alert_on_error_rate(
    logs: DataFrame,
    folder: str,
    period: str = "10 minutes",
    step: str = "5 minutes",
    min_errors: int = 3,
    min_share: float = 0.25,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each sliding window in which a slice has a high error rate.

    An alert requires at least ``min_errors`` errors and an error rate of at least ``min_share``. Late rows can
    raise or retract an alert.
    """
    counts_table, alerts_table = (
        BatchTable(logs.sparkSession, f"{folder}/{name}")
        for name in ("periods", "alerts")
    )
    keys = [*SLICE_KEYS, "period_start", "period_end", "date"]
    should_alert = (F.col("errors") >= min_errors) & (
        F.col("errors") >= min_share * F.col("logs")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        window_counts = (
            batch.groupBy(*SLICE_KEYS, F.window("timestamp", period, step))
            .agg(*log_counts())
            .withColumns(
                {
                    "period_start": F.col("window.start"),
                    "period_end": F.col("window.end"),
                }
            )
            .withColumn("date", utc_date("period_start"))
            .select(*keys, "logs", "errors")
        )
        affected_dates = _accumulate_counts(counts_table, window_counts, keys, batch_id)
        alerts = (
            counts_table.read(affected_dates)
            .filter(should_alert)
            .withColumn("error_pct", percentage("errors", "logs"))
        )
        alerts_table.commit_batch(alerts, batch_id, affected_dates)

    cleaned_logs = clean_logs(logs).select(*SLICE_KEYS, "timestamp", "level")
    return start(cleaned_logs.writeStream.foreachBatch(process_batch), folder, every)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current alerts written by :func:`alert_on_error_rate`."""
    return BatchTable(spark, f"{folder}/alerts").read().drop("date")


def count_statuses(
    logs: DataFrame,
    folder: str,
    lookup: DataFrame | None = None,
    patience: int = 10 * MINUTE,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Count on-time and late clean logs per hour, service and status label.

    A log is late if its arrival delay exceeds ``patience``. Late logs are also written in full to a side table.
    """
    counts_table = BatchTable(logs.sparkSession, f"{folder}/counts")
    is_late = F.col("received_at") > add_duration("timestamp", patience)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned_logs = clean_logs(batch)
        append_batch(cleaned_logs.filter(is_late), f"{folder}/late", batch_id)
        counts_by_code = cleaned_logs.groupBy(
            hour_start("timestamp").alias("hour_start"), "service", "statusCode"
        ).agg(
            F.count_if(~is_late).alias("on_time_logs"),
            F.count_if(is_late).alias("late_logs"),
        )
        labelled_counts = label_status(
            counts_by_code, lookup, "left", broadcast=False
        ).withColumn("date", utc_date("hour_start"))
        _accumulate_counts(
            counts_table,
            labelled_counts.drop("statusCode"),
            ["hour_start", "service", "statusLabel", "date"],
            batch_id,
        )

    return start(logs.writeStream.foreachBatch(process_batch), folder, every)


def read_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts written by :func:`count_statuses`."""
    return BatchTable(spark, f"{folder}/counts").read().drop("date")


def read_late_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late logs written by :func:`count_statuses`."""
    return read_appended_batches(spark, f"{folder}/late")


def _accumulate_counts(
    table: BatchTable, counts: DataFrame, keys: Sequence[str], batch_id: int
) -> list[str]:
    """Add a batch's counts to the stored totals, and return the affected dates."""
    counts, observation = observed(counts, dates=F.collect_set("date"))
    with staged(counts) as staged_counts:
        affected_dates = observation.get["dates"]
        table.commit_batch(
            merge_totals(table.union(staged_counts, affected_dates), keys),
            batch_id,
            affected_dates,
        )
    return affected_dates
