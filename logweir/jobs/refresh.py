"""Incremental updates that apply a delivery to stored results without a full recompute. Each step is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, format_epoch_day, time_bucket, utc_date
from logweir.functions.fields import log_counts
from logweir.operators.anomalies import (
    DEFAULT_RULE,
    RollingRule,
    is_anomaly,
    score_logs,
)
from logweir.operators.cleaning import clean_logs
from logweir.operators.joins import broadcast_if_small, size_in_bytes
from logweir.operators.metrics import merge_totals, aggregate_totals
from logweir.operators.rescoring import (
    ANOMALY_COLUMNS,
    find_anomaly_changes,
    count_logs_by_hour,
    find_hours_to_rescore,
)
from logweir.session import materialize_with_metrics, observed, staged
from logweir.sources.listing import batched_listing
from logweir.sources.parquet import read_partitioned, write_folders
from logweir.sources.versioned import VersionedTable

DAILY_SUMMARY_SCHEMA = "date string, service string, logs bigint, errors bigint, hosts bigint, rewritten boolean"

_SERIES_SCHEMA = "log_id bigint, service string, env string, timestamp timestamp, responseTime double, date string"
_COUNTS_SCHEMA = "service string, env string, date string, hour bigint, logs bigint"


def update_aggregates(
    totals: VersionedTable, logs: DataFrame, delivery_id: str
) -> None:
    """Clean and aggregate raw ``logs`` into the stored totals, unless the delivery was already applied."""
    if not totals.has_applied(delivery_id):
        totals.commit(
            merge_totals(totals.union(aggregate_totals(clean_logs(logs)))),
            applied={delivery_id: 0},
        )


def build_daily_summary(
    host_counts: VersionedTable, history_df: DataFrame, path: str
) -> None:
    """Write daily log, error and distinct host counts per service, partitioned by UTC date.

    Distinct counts are not additive, so counts per host and date are stored in ``host_counts``.
    """
    host_counts.commit(_host_counts(history_df))
    write_folders(
        _aggregate_daily_summary(host_counts.read(), rewritten=False), path, ["date"]
    )


def backfill_daily_summary(
    host_counts: VersionedTable, new_logs_df: DataFrame, path: str, delivery_id: str
) -> None:
    """Merge a delivery into the counts exactly once and update the summary, reading and writing only its dates."""
    counts_df, observation = observed(
        _host_counts(new_logs_df), dates=F.collect_set("date")
    )
    with staged(counts_df) as staged_df:
        dates = observation.get["dates"]
        if not host_counts.has_applied(delivery_id):
            merged_df = merge_totals(
                host_counts.union(staged_df, dates), ["date", "service", "host"]
            )
            host_counts.commit(merged_df, dates=dates, applied={delivery_id: 0})
            host_counts.prune()
    write_folders(
        _aggregate_daily_summary(host_counts.read(dates), rewritten=True),
        path,
        ["date"],
        keep_others=True,
    )


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily summary. ``rewritten`` marks the dates that a backfill has replaced or added."""
    return read_partitioned(spark, path, ["date"], DAILY_SUMMARY_SCHEMA)


class AnomalyStore:
    """Stores the ``anomalies`` of all deliveries, plus the state needed to score late logs without a full scan.

    The state holds every log's scoring columns, partitioned by date and delivery, and hourly counts per slice.
    The counts identify the hours a delivery can affect, so only the matching date partitions are read.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: RollingRule = DEFAULT_RULE
    ):
        self.anomalies = VersionedTable(spark, f"{path}/anomalies")
        self._spark = spark
        self._path = path
        self._rule = rule

    def build(self, history_df: DataFrame) -> None:
        """Rebuild the store from the raw logs in ``history_df``."""
        self._file(history_df, "history", keep_others=False)
        scored_df = score_logs(
            self._read("series", _SERIES_SCHEMA).select(*ANOMALY_COLUMNS),
            rule=self._rule,
        )
        self.anomalies.commit(
            _with_date(scored_df.filter(is_anomaly()).select(*ANOMALY_COLUMNS))
        )

    def rescore(self, new_logs_df: DataFrame, delivery_id: str) -> DataFrame:
        """Update the anomalies with the raw logs in ``new_logs_df`` and return the changes with their ``verdict``.

        Retry an interrupted delivery before processing the next one. Replaying a completed delivery changes nothing.
        """
        delivery = f"late-{delivery_id}"
        self._file(new_logs_df, delivery, keep_others=True)
        is_new = {"is_new": F.col("delivery") == delivery}
        hours_df = find_hours_to_rescore(
            self._read("counts", _COUNTS_SCHEMA).withColumns(is_new),
            self._rule.preceding,
        )
        hours_df, metrics = materialize_with_metrics(
            hours_df, size=size_in_bytes(hours_df), dates=F.collect_set("date")
        )
        logs = (
            self._read("series", _SERIES_SCHEMA)
            .filter(F.col("date").isin(metrics["dates"]))
            .withColumns(is_new)
        )
        hours_df = broadcast_if_small(hours_df, metrics["size"])
        changes_df = find_anomaly_changes(
            self.anomalies.read(metrics["dates"]), logs, hours_df, self._rule
        )
        changes_df, change_metrics = materialize_with_metrics(
            _with_date(changes_df), dates=F.collect_set("date")
        )
        if change_metrics["dates"]:
            unchanged_df = self.anomalies.read(change_metrics["dates"]).join(
                changes_df, "log_id", "left_anti"
            )
            added_df = changes_df.filter(F.col("verdict") != "cleared").drop("verdict")
            self.anomalies.commit(
                unchanged_df.unionByName(added_df), dates=change_metrics["dates"]
            )
            self.anomalies.prune()
        return changes_df.drop("date")

    def _file(self, logs: DataFrame, delivery: str, *, keep_others: bool) -> None:
        """Write a delivery's series and hourly counts, overwriting any output from an earlier attempt."""
        series_df = _with_date(clean_logs(logs).select(*ANOMALY_COLUMNS)).withColumn(
            "delivery", F.lit(delivery)
        )
        write_folders(
            series_df,
            f"{self._path}/series",
            ["date", "delivery"],
            keep_others=keep_others,
        )
        counts_df = count_logs_by_hour(
            self._read("series", _SERIES_SCHEMA).filter(F.col("delivery") == delivery)
        )
        counts_df = counts_df.withColumn("delivery", F.lit(delivery))
        write_folders(
            counts_df,
            f"{self._path}/counts",
            ["delivery"],
            keep_others=keep_others,
            rebalance=False,
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        with batched_listing(self._spark):
            return self._spark.read.schema(f"{schema}, delivery string").parquet(
                f"{self._path}/{table}"
            )


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", utc_date("timestamp"))


def _host_counts(logs: DataFrame) -> DataFrame:
    counts_df = (
        clean_logs(logs)
        .groupBy(time_bucket("timestamp", DAY).alias("day"), "service", "host")
        .agg(*log_counts())
    )
    return counts_df.select(
        format_epoch_day("day").alias("date"), "service", "host", "logs", "errors"
    )


def _aggregate_daily_summary(
    host_counts_df: DataFrame, *, rewritten: bool
) -> DataFrame:
    agg_exprs = [
        F.sum("logs").alias("logs"),
        F.sum("errors").alias("errors"),
        F.count("host").alias("hosts"),
    ]
    return (
        host_counts_df.groupBy("date", "service")
        .agg(*agg_exprs)
        .withColumn("rewritten", F.lit(rewritten))
    )
