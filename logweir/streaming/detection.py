"""Streaming detection of anomalies, spikes and error bursts.

Spark's stateful operators would send all rows of a skewed slice or host to a single task. These jobs keep their
state in a table instead, and run the batch operators on the union of that state and each micro-batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import DAY, time_bucket, utc_date
from logweir.operators.anomalies import DEFAULT_RULE, RollingRule, is_anomaly, is_spike
from logweir.operators.cleaning import clean_logs
from logweir.operators.layout import cached
from logweir.operators.reliability import BURST_GAP, build_error_spans, merge_bursts
from logweir.operators.series import with_window_columns
from logweir.schema import SLICE_KEYS
from logweir.session import observed, staged
from logweir.streaming.sinks import (
    BatchTable,
    append_batch,
    read_appended_batches,
    start,
)

_OUTPUT_COLUMNS = ("log_id", *SLICE_KEYS, "timestamp", "responseTime")
_EPOCH = date(1970, 1, 1)


def flag_arrivals(
    logs: DataFrame,
    folder: str,
    rule: RollingRule = DEFAULT_RULE,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append each clean log that is an anomaly or a spike relative to the logs that arrived just before it.

    Batches must be in arrival order. Flags are never revised.
    """
    state_table = BatchTable(logs.sparkSession, f"{folder}/recent")
    is_flagged = F.col("is_new") & (is_anomaly() | is_spike())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        combined_logs = state_table.union(
            clean_logs(batch).select(*batch.columns, F.lit(True).alias("is_new"))
        )
        with cached(
            _score_in_arrival_order(combined_logs, rule).filter(
                is_flagged | F.col("is_recent")
            )
        ) as scored_logs:
            flagged_logs = scored_logs.filter(is_flagged).select(
                *_OUTPUT_COLUMNS, "z_score", "delta", "is_anomaly", "is_spike"
            )
            append_batch(flagged_logs, f"{folder}/flagged", batch_id)
            next_state = scored_logs.filter("is_recent").select(
                *batch.columns, F.lit(False).alias("is_new")
            )
            state_table.commit_batch(next_state, batch_id)

    return start(
        logs.select(*_OUTPUT_COLUMNS, "received_at").writeStream.foreachBatch(
            process_batch
        ),
        folder,
        every,
    )


def read_flagged_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logs flagged by :func:`flag_arrivals`."""
    return read_appended_batches(spark, f"{folder}/flagged")


def track_bursts(
    logs: DataFrame, folder: str, gap: int = BURST_GAP, *, every: str | None = None
) -> StreamingQuery:
    """Sessionize each host's errors into bursts, with at most ``gap`` between consecutive errors.

    A late error can extend a burst or merge two, so isolated errors are stored too. Bursts are partitioned by start
    date, and the commit metadata records the last day that each partition's bursts cover. A batch reads and rewrites
    only the partitions that cover a day within ``gap`` of one of its errors.
    """
    table = BatchTable(logs.sparkSession, f"{folder}/bursts")

    def covers_day(partition_date: str, day: int) -> bool:
        return (
            (date.fromisoformat(partition_date) - _EPOCH).days
            <= day
            <= table.mark(f"reach/{partition_date}", default=day)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spans, observation = observed(
            build_error_spans(batch, gap).withColumn("date", utc_date("started_at")),
            dates=F.collect_set("date"),
            near_days=F.array_distinct(F.flatten(F.collect_set(_get_day_slots(gap)))),
        )
        with staged(spans) as staged_spans:
            near_days = observation.get["near_days"]
            overlapping_dates = [
                partition_date
                for partition_date in table.dates()
                if any(covers_day(partition_date, day) for day in near_days)
            ]
            affected_dates = sorted({*overlapping_dates, *observation.get["dates"]})
            merged = merge_bursts(
                table.union(staged_spans, affected_dates), gap
            ).withColumn("date", utc_date("started_at"))
            with cached(merged) as bursts:
                last_days = (
                    bursts.groupBy("date")
                    .agg(F.max(time_bucket("ended_at", DAY)))
                    .collect()
                )
                table.commit_batch(
                    bursts,
                    batch_id,
                    affected_dates,
                    {
                        f"reach/{partition_date}": day
                        for partition_date, day in last_days
                    },
                )

    errors = clean_logs(logs.filter(F.col("level") == "ERROR")).select(
        "service", "host", "timestamp", "level"
    )
    return start(errors.writeStream.foreachBatch(process_batch), folder, every)


def read_bursts(spark: SparkSession, folder: str, min_errors: int = 2) -> DataFrame:
    """Read the current bursts written by :func:`track_bursts` that have at least ``min_errors`` errors."""
    return (
        BatchTable(spark, f"{folder}/bursts")
        .read()
        .filter(F.col("errors") >= min_errors)
        .drop("date")
    )


def _score_in_arrival_order(logs: DataFrame, rule: RollingRule) -> DataFrame:
    """Add the rule's scores and flags, and ``is_recent`` for the logs that the next batch's baselines will need."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_recent = F.isnull(F.lead("log_id", rule.preceding).over(window))
        return {**rule.baseline("responseTime", window), "is_recent": is_recent}

    order_by = ["received_at", "log_id"]
    windowed_logs = with_window_columns(
        logs,
        SLICE_KEYS,
        order_by,
        build_window_columns,
        before=rule.preceding,
        after=rule.preceding,
    )
    scored_logs = windowed_logs.select(
        *logs.columns, "is_recent", *rule.verdicts("responseTime")
    )
    return scored_logs.drop("mean_rt", "std_rt", "prev_rt")


def _get_day_slots(margin: int) -> Column:
    """Return the day buckets that a burst overlaps when padded by ``margin`` at both ends."""
    return F.sequence(
        time_bucket("started_at", DAY, -margin), time_bucket("ended_at", DAY, margin)
    )
