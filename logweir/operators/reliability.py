"""Reliability analysis: error budget burn rates, error bursts and failing hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, MINUTE, time_bucket, time_bucket_start
from logweir.functions.fields import is_error, log_counts
from logweir.operators.joins import as_lookup
from logweir.operators.metrics import merge_totals, aggregate_totals
from logweir.operators.sessions import build_spans, with_session_start
from logweir.session import materialize

BURST_GAP = 5 * MINUTE

_HOST_KEYS = ("service", "host")


def compute_error_budget_burn(clean_logs: DataFrame, budget: float = 0.05) -> DataFrame:
    """Compute error budget burn rates and cumulative budget usage per service and hour.

    ``budget`` is the fraction of logs allowed to be errors, and a burn rate of 1 consumes exactly that budget.
    ``burn_6h`` covers six clock hours, including hours without logs.
    """
    service_window = Window.partitionBy("service")
    cumulative_window = service_window.orderBy("hour")
    six_hour_window = cumulative_window.rangeBetween(-5, 0)
    return (
        clean_logs.groupBy("service", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(*log_counts())
        .select(
            "service",
            time_bucket_start("hour", HOUR).alias("hour_start"),
            "logs",
            "errors",
            (F.col("errors") / F.col("logs") / budget).alias("burn_1h"),
            (
                F.sum("errors").over(six_hour_window)
                / F.sum("logs").over(six_hour_window)
                / budget
            ).alias("burn_6h"),
            (
                F.sum("errors").over(cumulative_window)
                / (budget * F.sum("logs").over(service_window))
            ).alias("budget_used"),
        )
    )


def build_error_spans(clean_logs: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Aggregate each host's errors into time spans for :func:`merge_bursts` to merge."""
    error_logs = clean_logs.filter(is_error() & F.col("host").isNotNull())
    return build_spans(error_logs, _HOST_KEYS, gap, F.count("*").alias("errors"))


def merge_bursts(spans_df: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Merge each host's error spans or existing bursts that are at most ``gap`` apart."""
    return (
        with_session_start(spans_df, _HOST_KEYS, gap)
        .groupBy(*_HOST_KEYS, F.col("session_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("errors").alias("errors"))
    )


def compare_hosts_to_peers(
    logs: DataFrame, min_logs: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Compare each host's error rate and mean response time to those of the service's other hosts.

    A host is ``failing`` if it has at least ``min_logs`` logs and its error rate exceeds its peers' by more than
    ``sigmas`` binomial standard errors. Peer totals are the service totals minus the host's, which avoids a
    pairwise self-join.
    """
    hosts_df = materialize(
        aggregate_totals(logs.dropna(subset=list(_HOST_KEYS)), _HOST_KEYS).fillna(
            0, ["sumResponseTime"]
        )
    )
    # Exclude the host with the largest sum from the service totals, so subtracting it cannot lose floating-point precision.
    largest_host = F.max_by(F.struct("*"), F.abs("sumResponseTime")).alias("heaviest")
    hosts_df = hosts_df.join(
        as_lookup(hosts_df.groupBy("service").agg(largest_host)), "service"
    )
    is_largest_host = F.col("host") == F.col("heaviest.host")
    remaining_totals_df = as_lookup(
        merge_totals(
            hosts_df.filter(~is_largest_host).drop("host", "heaviest"), ["service"]
        )
    )

    def get_peer_total(name: str) -> Column:
        remaining_total = F.col("lighter")[name]
        return F.when(is_largest_host, remaining_total).otherwise(
            remaining_total - F.col(name) + F.col("heaviest")[name]
        )

    log_count = F.col("totalLogs")
    error_rate = F.col("errorCount") / log_count
    peer_error_rate = F.try_divide(
        get_peer_total("errorCount"), get_peer_total("totalLogs")
    )
    standard_error = F.sqrt(peer_error_rate * (1 - peer_error_rate) / log_count)
    is_failing = (
        (log_count >= min_logs)
        & (standard_error > 0)
        & (error_rate - peer_error_rate > sigmas * standard_error)
    )
    return hosts_df.join(
        remaining_totals_df.select("service", F.struct("*").alias("lighter")),
        "service",
        "left",
    ).select(
        *_HOST_KEYS,
        log_count.alias("logs"),
        error_rate.alias("error_share"),
        peer_error_rate.alias("peer_error_share"),
        F.try_divide("sumResponseTime", "measured").alias("mean_rt"),
        F.try_divide(
            get_peer_total("sumResponseTime"), get_peer_total("measured")
        ).alias("peer_mean_rt"),
        F.coalesce(is_failing, F.lit(False)).alias("failing"),
    )
