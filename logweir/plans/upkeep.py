"""Maintenance of stored logs and results: deduplication, incremental updates, compaction and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import log_store, refresh
from logweir.operators.deliveries import deduplicate
from logweir.operators.metrics import metric_columns
from logweir.plans import inputs
from logweir.schema import SLICE_KEYS
from logweir.session import create_scratch_folder
from logweir.sources.tables import read_table
from logweir.sources.versioned import VersionedTable


def deduplicate_resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each record's first arrival with its copy count, so duplicates do not inflate counts or baselines."""
    return deduplicate(inputs.load_raw_logs(spark, data_dir))


def upsert_incoming_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch into the log store and return every record with its merge outcome.

    The most recently received version of a record is kept; ties go to the stored version.
    """
    store = _create_table(spark, "logs")
    log_store.load(store, inputs.load_raw_logs(spark, data_dir))
    log_store.upsert(store, read_table(spark, data_dir, "incoming_logs"))
    return store.read().drop("date")


def merge_incoming_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update clean log metrics per slice by adding the incoming batch to the stored counts and sums."""
    aggregates = _create_table(spark, "tallies")
    refresh.update_aggregates(
        aggregates, inputs.load_raw_logs(spark, data_dir), "raw_logs"
    )
    refresh.update_aggregates(
        aggregates, inputs.load_new_logs(spark, data_dir), "incoming_logs"
    )
    metrics = aggregates.read().select(
        *SLICE_KEYS, "sumResponseTime", *metric_columns()
    )
    return metrics.select(
        *SLICE_KEYS,
        "totalLogs",
        "sumResponseTime",
        "errorCount",
        "avgResponseTime",
        "errorRate"
    )


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily log, error and host counts per service, rewriting only the dates that received new logs."""
    host_counts = _create_table(spark, "hosts")
    summary_path = create_scratch_folder(spark, "daily")
    refresh.build_daily_summary(
        host_counts, inputs.load_raw_logs(spark, data_dir), summary_path
    )
    refresh.backfill_daily_summary(
        host_counts,
        inputs.load_new_logs(spark, data_dir),
        summary_path,
        "incoming_logs",
    )
    return refresh.read_daily_summary(spark, summary_path)


def rescore_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with the incoming batch and return the anomalies that were added or cleared.

    A late-arriving log changes the baselines of subsequent logs, which can flip their anomaly flags.
    """
    store = refresh.AnomalyStore(spark, create_scratch_folder(spark, "anomalies"))
    store.build(inputs.load_raw_logs(spark, data_dir))
    return store.rescore(inputs.load_new_logs(spark, data_dir), "incoming_logs")


def compact_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from hourly loads and return row, ID and file statistics per date."""
    store = _create_table(spark, "logs")
    log_store.load(store, inputs.load_raw_logs(spark, data_dir), hourly=True)
    file_counts = log_store.compact(store)
    by_date = store.read().groupBy("date")
    row_stats = by_date.agg(
        F.count("*").alias("logs"),
        F.count_distinct("log_id").alias("distinct_ids"),
        F.min("log_id").alias("min_id"),
        F.max("log_id").alias("max_id"),
    )
    return row_stats.join(file_counts, "date")


def retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain two days of logs, downsample older logs to hourly aggregates, and return totals per slice."""
    store = _create_table(spark, "logs")
    summaries = _create_table(spark, "summaries")
    log_store.load(store, inputs.load_raw_logs(spark, data_dir))
    log_store.apply_retention(store, summaries)
    return log_store.retained_metrics(store, summaries)


def _create_table(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, name))
