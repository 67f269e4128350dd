"""Service traffic analysis: throughput, concurrency, drops, surges and logging gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    date_and_hour,
    elapsed,
    hour_start,
    time_bucket,
    time_bucket_start,
)
from logweir.functions.fields import log_counts
from logweir.operators.chunking import CHUNK
from logweir.operators.series import split_series
from logweir.operators.sessions import build_spans
from logweir.schema import SLICE_KEYS

# Response times below one microsecond or above one day do not give a meaningful in-flight interval.
_PLAUSIBLE_RANGE_MS = (0.001, 86_400_000)


def compute_hourly_throughput(clean_logs: DataFrame) -> DataFrame:
    """Compute log and error counts, mean and peak logs per second, and mean latency per slice and UTC hour."""
    per_second = clean_logs.groupBy(
        *SLICE_KEYS, time_bucket("timestamp", SECOND).alias("second")
    ).agg(
        *log_counts(),
        F.sum("responseTime").alias("total_rt"),
        F.count("responseTime").alias("measured"),
    )
    agg_exprs = {
        "logs": F.sum("logs"),
        "logs_per_second": F.sum("logs") / (HOUR / SECOND),
        "peak_second_logs": F.max("logs"),
        "errors": F.sum("errors"),
        "mean_rt": F.try_divide(F.sum("total_rt"), F.sum("measured")),
    }
    return (
        per_second.withColumn("second", time_bucket_start("second", SECOND))
        .groupBy(*SLICE_KEYS, hour_start("second").alias("hour_start"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(*SLICE_KEYS, *date_and_hour("hour_start"), *agg_exprs)
    )


def compute_peak_concurrency(clean_logs: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent requests per slice and the time it was first reached.

    A request is in flight during ``[timestamp - responseTime, timestamp)``. A sweep over the start and end events
    gives each chunk's net change and maximum running sum, which are then combined across chunks.
    """
    end = F.unix_micros("timestamp")
    start = end - F.floor(F.col("responseTime") * 1000 + 0.5)
    deltas = [
        F.struct(event_time.alias("at"), F.lit(delta).alias("step"))
        for event_time, delta in ((start, 1), (end, -1))
    ]
    events = clean_logs.filter(
        F.col("responseTime").between(*_PLAUSIBLE_RANGE_MS)
    ).select(*SLICE_KEYS, "log_id", F.inline(F.array(*deltas)))
    # End events sort before start events with the same timestamp, so back-to-back requests do not overlap.
    series = split_series(events, SLICE_KEYS, ["at", "step", "log_id"])
    running_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = F.max(F.struct("in_flight", "earliness")).alias("best")
    return (
        series.shuffled()
        .withColumns(
            {"in_flight": F.sum("step").over(running_window), "earliness": -F.col("at")}
        )
        .groupBy(*SLICE_KEYS, CHUNK)
        .agg(
            F.count_if(F.col("step") == 1).alias("requests"),
            F.sum("step").alias("net"),
            peak,
        )
        .select("*", "best.*")
        .withColumn(
            "in_flight",
            F.col("in_flight") + F.sum("net").over(series.across_chunks) - F.col("net"),
        )
        .groupBy(*SLICE_KEYS)
        .agg(F.sum("requests").alias("requests"), peak)
        .select(
            *SLICE_KEYS,
            "requests",
            F.col("best.in_flight").alias("peak_in_flight"),
            F.timestamp_micros(-F.col("best.earliness")).alias("peak_at"),
        )
    )


def detect_drops_and_surges(clean_logs: DataFrame, factor: int = 3) -> DataFrame:
    """Detect hours in which a service's log volume is at least ``factor`` times above or below its baseline.

    The baseline is the median for the same hour over the previous three days. Each hourly count is exploded
    to the later hours it is compared with, so zero-volume hours get a row without a cross join of services and
    hours. Hours with no logs from any service are treated as missing data and excluded.
    """
    lagged_counts = [
        F.sum(F.when(F.col("age") == lag_days, F.col("count")).otherwise(0))
        for lag_days in range(4)
    ]
    log_count = F.col("logs")
    baseline = F.col("usual_logs")
    kind = F.when(log_count >= factor * baseline, "surge").when(
        factor * log_count <= baseline, "drop"
    )
    return (
        clean_logs.groupBy("service", time_bucket("timestamp", HOUR).alias("hour"))
        .count()
        .withColumn("age", F.explode(F.lit(list(range(len(lagged_counts))))))
        .groupBy("service", (F.col("hour") + 24 * F.col("age")).alias("hour"))
        .agg(
            lagged_counts[0].alias("logs"),
            F.sort_array(F.array(*lagged_counts[1:]))[1].alias("usual_logs"),
        )
        .withColumns(
            {
                "observed": F.max(log_count).over(Window.partitionBy("hour")) > 0,
                "kind": kind,
            }
        )
        .filter(F.col("observed") & (baseline > 0) & F.col("kind").isNotNull())
        .select(
            "service",
            time_bucket_start("hour", HOUR).alias("hour_start"),
            log_count,
            baseline,
            "kind",
        )
    )


def find_log_gaps(clean_logs: DataFrame, gap_threshold: int = 30 * MINUTE) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a service's consecutive logs."""
    gap = elapsed("last_seen", "next_seen")
    return (
        build_spans(clean_logs, ["service"], gap_threshold)
        .select(
            "service",
            F.lag("ended_at")
            .over(Window.partitionBy("service").orderBy("started_at"))
            .alias("last_seen"),
            F.col("started_at").alias("next_seen"),
        )
        .filter(gap > gap_threshold)
        .withColumn("silent_seconds", gap / SECOND)
    )
