"""Reports on logs scored by :func:`logweir.operators.anomalies.score_logs`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import (
    MINUTE,
    date_and_hour,
    hour_start,
    add_duration,
    time_bucket,
)
from logweir.functions.fields import is_error
from logweir.functions.numbers import as_flag
from logweir.operators.anomalies import is_anomaly, is_spike
from logweir.operators.joins import as_lookup, join_null_safe, join_lookup
from logweir.operators.metrics import merge_totals
from logweir.operators.ranking import get_top_n_per_group
from logweir.operators.series import split_series
from logweir.operators.sessions import with_session_start
from logweir.operators.status import label_status
from logweir.schema import SLICE_KEYS
from logweir.session import materialize

# Probe rows sort before errors with the same timestamp, so their running aggregates exclude those errors.
_OPENING, _CLOSING, _ERROR = 0, 1, 2


def flags_per_hour(scored_df: DataFrame) -> DataFrame:
    """Count logs, anomalies and spikes per slice and UTC hour."""
    hourly_df = scored_df.groupBy(
        *SLICE_KEYS, hour_start("timestamp").alias("hour_start")
    ).agg(*_flag_count_aggs())
    return hourly_df.select(
        *SLICE_KEYS, *date_and_hour("hour_start"), "logs", "anomalies", "spikes"
    )


def count_flags_by_status_label(scored_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count logs, anomalies, spikes and logs with both flags per service and status label."""
    both_flags = F.count_if(is_anomaly() & is_spike()).alias("both_flags")
    counts_df = scored_df.groupBy("service", "statusCode").agg(
        *_flag_count_aggs(), both_flags
    )
    labelled_df = label_status(counts_df, lookup, "left", broadcast=False)
    return merge_totals(labelled_df.drop("statusCode"), ["service", "statusLabel"])


def get_top_anomalies(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each service's top anomalies by absolute z-score, breaking ties at six decimals by ``log_id``."""
    order_by = [F.round(F.abs("z_score"), 6).desc(), F.asc("log_id")]
    return get_top_n_per_group(
        scored_df.filter(is_anomaly()), ["service"], order_by, top_n
    )


def merge_anomaly_episodes(scored_df: DataFrame, gap: int = 10 * MINUTE) -> DataFrame:
    """Sessionize each slice's anomalies, merging those at most ``gap`` apart into one row per episode."""
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    by_host_df = materialize(
        scored_df.filter(is_anomaly())
        .groupBy(*SLICE_KEYS, time_bucket("timestamp", gap).alias("slot"), "host")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("anomalies"),
            F.max("responseTime").alias("max_rt"),
        )
    )
    slots_df = with_session_start(
        by_host_df.groupBy(*SLICE_KEYS, "slot").agg(*time_range_aggs), SLICE_KEYS, gap
    )
    return (
        join_null_safe(
            by_host_df,
            slots_df.select(*SLICE_KEYS, "slot", "session_start"),
            [*SLICE_KEYS, "slot"],
        )
        .groupBy(*SLICE_KEYS, "session_start")
        .agg(
            *time_range_aggs,
            F.sum("anomalies").alias("anomalies"),
            F.count_distinct("host").alias("hosts"),
            F.max("max_rt").alias("max_rt"),
        )
        .drop("session_start")
    )


def add_error_context(
    scored_df: DataFrame, logs_df: DataFrame, lookback: int = 5 * MINUTE
) -> DataFrame:
    """For each anomaly, return its slice's error count over ``lookback`` and the latest prior error of any age.

    To avoid a range join, each anomaly adds a probe row at each end of its lookback window to the sorted errors.
    The error count is the difference between the running counts at the two probes. Messages are kept out of
    the sort; the few that are needed are joined from ``logs_df`` at the end.
    """
    kind = F.col("kind")
    events_df = split_series(
        _union_errors_and_probes(scored_df, lookback),
        SLICE_KEYS,
        ["at", "kind", "log_id"],
    ).running(
        sums={"seen": as_flag(kind == _ERROR)},
        maxima={"last": F.when(kind == _ERROR, F.struct("at", "log_id"))},
    )
    context_df = materialize(
        events_df.filter(kind != _ERROR)
        .groupBy("log_id", *SLICE_KEYS)
        .agg(
            F.max("at").alias("timestamp"),
            (F.max("seen") - F.min("seen")).alias("recent_errors"),
            F.max_by("last.log_id", kind).alias("last_error_id"),
            F.max_by("last.at", kind).alias("last_error_at"),
        )
    )
    messages_df = (
        logs_df.filter(is_error())
        .select("log_id", "message")
        .toDF("last_error_id", "last_error_message")
    )
    matched_df = messages_df.join(
        as_lookup(context_df.select("last_error_id").distinct()),
        "last_error_id",
        "left_semi",
    )
    return join_lookup(context_df, matched_df, "last_error_id").select(
        *context_df.columns, "last_error_message"
    )


def _union_errors_and_probes(scored_df: DataFrame, lookback: int) -> DataFrame:
    """Return one row per error and two probe rows per anomaly, with event type ``kind`` and event time ``at``."""
    filtered_df = materialize(
        scored_df.filter(is_anomaly() | is_error()).select(
            "log_id", *SLICE_KEYS, "timestamp", "level", "is_anomaly"
        )
    )
    kinds = F.array(
        F.when(is_anomaly(), _OPENING),
        F.when(is_anomaly(), _CLOSING),
        F.when(is_error(), _ERROR),
    )
    event_time = F.when(
        F.col("kind") == _OPENING, add_duration("timestamp", -lookback)
    ).otherwise(F.col("timestamp"))
    events_df = filtered_df.withColumn("kind", F.explode(kinds)).filter(
        F.isnotnull("kind")
    )
    return events_df.select("log_id", *SLICE_KEYS, "kind", event_time.alias("at"))


def _flag_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("logs"),
        F.count_if(is_anomaly()).alias("anomalies"),
        F.count_if(is_spike()).alias("spikes"),
    ]
