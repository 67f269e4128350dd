"""Maintenance jobs for the collected log store, which is partitioned by UTC arrival date.

Every change is an atomic commit to a :class:`~logweir.sources.versioned.VersionedTable`, so an interrupted job
leaves either the old or the new state.
"""

import logging
import math
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import hour_start, utc_date, utc_hour
from logweir.operators.deliveries import apply_upserts, select_upserts
from logweir.operators.metrics import merge_totals, aggregate_totals
from logweir.schema import COLLECTED_SCHEMA, SLICE_KEYS
from logweir.session import create_local_df, observed, settings, staged
from logweir.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

_DATES_PER_COMMIT = 31


class PartitionStats(NamedTuple):
    """Row and file counts for one date partition."""

    rows: int
    files: int
    most_rows_in_a_file: int


def load(
    store: VersionedTable, collected_df: DataFrame, *, hourly: bool = False
) -> None:
    """Overwrite the store with ``collected_df``. With ``hourly``, write separate files for each arrival hour.

    Collectors write in arrival order, so each task sees few dates and no shuffle is needed.
    """
    dated_df = _with_date(collected_df.withColumn("outcome", F.lit("unchanged")))
    store.commit(
        dated_df,
        rebalance=False,
        subfolders={"hour": utc_hour("received_at")} if hourly else None,
    )


def upsert(store: VersionedTable, delivery_df: DataFrame) -> list[str]:
    """Idempotently insert a delivery's new records and replace amended ones.

    Rewrites only the partitions that gain or lose a record and returns their dates. Creates the store if missing.
    """
    if not store.exists():
        load(store, delivery_df.select(*COLLECTED_SCHEMA.names).limit(0))
    dates_expr = F.array_union(
        F.collect_set(utc_date("received_at")), F.collect_set(utc_date("replaces"))
    )
    upserts_df, observation = observed(
        select_upserts(delivery_df, store.read()), dates=dates_expr
    )
    with staged(upserts_df) as staged_df:
        dates = sorted(observation.get["dates"])
        if dates:
            store.commit(
                _with_date(apply_upserts(store.read(dates), staged_df)),
                dates=dates,
                rebalance=False,
            )
            store.prune()
    logger.info("Merged a delivery into %d dates", len(dates))
    return dates


def compact(store: VersionedTable, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrite partitions whose files are less than half full on average, or that have a file over ``max_rows`` rows.

    Returns ``files_before`` and ``files_after`` for each date.
    """
    stats_before = _get_partition_stats(store.read())
    to_compact = [
        (day, stats)
        for day, stats in sorted(stats_before.items())
        if stats.files > math.ceil(2 * stats.rows / max_rows)
        or stats.most_rows_in_a_file > max_rows
    ]
    stats_after = dict(stats_before)
    for batch in batched(to_compact, _DATES_PER_COMMIT):
        stats_after |= _compact_partitions(store, dict(batch), max_rows)
    store.prune()
    logger.info("Compacted %d of %d dates", len(to_compact), len(stats_before))
    file_counts = [
        (day, stats_before[day].files, stats_after[day].files) for day in stats_before
    ]
    return create_local_df(
        store.spark, file_counts, "date string, files_before bigint, files_after bigint"
    )


def apply_retention(
    store: VersionedTable, summaries: VersionedTable, retention_days: int = 2
) -> list[str]:
    """Replace logs that arrived before the store's last ``retention_days`` days with hourly aggregates per slice.

    The aggregates are committed before the logs are dropped, with a marker for the store state they were computed
    from. If the job fails in between, the next run sees the marker and only drops the logs. Retained partitions
    are not rewritten. Returns the expired dates.
    """
    if retention_days < 1:
        raise ValueError("Retention must keep at least the latest date.")
    dates = [date.fromisoformat(day) for day in store.dates()]
    expired = [
        day.isoformat() for day in dates if day + timedelta(retention_days) <= dates[-1]
    ]
    source_ids = {day: f"retention/{store.folder_of(day)}" for day in expired}
    pending = [day for day in expired if not summaries.has_applied(source_ids[day])]
    if pending or not summaries.exists():
        keys = ["date", "hour_start", *SLICE_KEYS]
        hourly_df = aggregate_totals(
            store.read(pending).withColumn("hour_start", hour_start("received_at")),
            keys,
        )
        markers = {source_ids[day]: 0 for day in pending}
        summaries.commit(
            merge_totals(summaries.union(hourly_df, pending), keys),
            dates=pending,
            applied=markers,
        )
    if expired:
        store.drop(expired)
        store.prune()
    logger.info("Replaced %d dates by hourly tallies", len(expired))
    return expired


def retained_metrics(store: VersionedTable, summaries: VersionedTable) -> DataFrame:
    """Return all-time totals per slice by combining retained logs with the aggregates of expired logs."""
    retained_df = aggregate_totals(store.read()).withColumn("is_summary", F.lit(False))
    is_summary = F.col("is_summary")
    return (
        retained_df.unionByName(
            summaries.read()
            .withColumn("is_summary", F.lit(True))
            .select(*retained_df.columns)
        )
        .groupBy(*SLICE_KEYS)
        .agg(
            F.sum(F.when(is_summary, 0).otherwise(F.col("totalLogs"))).alias(
                "kept_rows"
            ),
            F.count_if(is_summary).alias("summary_rows"),
            F.sum("totalLogs").alias("logs"),
            F.sum("errorCount").alias("errors"),
            F.try_divide(F.sum("sumResponseTime"), F.sum("measured")).alias("mean_rt"),
        )
    )


def _with_date(collected_df: DataFrame) -> DataFrame:
    return collected_df.withColumn("date", utc_date("received_at"))


def _get_partition_stats(df: DataFrame) -> dict[str, PartitionStats]:
    """Collect row and file counts per date. The result size depends on the number of dates, not the row count."""
    per_file_df = df.groupBy("date", "_metadata.file_path").count()
    per_date_df = per_file_df.groupBy("date").agg(
        F.sum("count"), F.count("*"), F.max("count")
    )
    return {day: PartitionStats(*counts) for day, *counts in per_date_df.collect()}


def _compact_partitions(
    store: VersionedTable, before: Mapping[str, PartitionStats], max_rows: int
) -> dict[str, PartitionStats]:
    """Compact the given date partitions without a shuffle, committing only if their row counts are unchanged.

    Each date gets one task per ``max_rows`` rows. A task fills every file except its last, so files are at least
    half full on average, regardless of skew between tasks.
    """
    after: dict[str, PartitionStats] = {}

    def validate(written_df: DataFrame) -> None:
        after.update(_get_partition_stats(written_df))
        expected, actual = (
            {day: stats.rows for day, stats in snapshot.items()}
            for snapshot in (before, after)
        )
        if actual != expected:
            raise RuntimeError(
                f"Compaction changed the row counts from {expected} to {actual}."
            )

    daily_dfs = (
        store.read([day]).coalesce(math.ceil(stats.rows / max_rows))
        for day, stats in before.items()
    )
    write_conf = {
        "spark.sql.files.maxRecordsPerFile": max_rows,
        # Spark would otherwise run a union of single-partition inputs as a single task.
        "spark.sql.unionOutputPartitioning": False,
    }
    with settings(store.spark, write_conf):
        store.commit(
            reduce(DataFrame.unionByName, daily_dfs),
            dates=before.keys(),
            check=validate,
            rebalance=False,
        )
    return after
