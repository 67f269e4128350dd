"""Service volume, response time and error rate metrics.

Every report starts with a map-side partial aggregation, so skew in the number of rows per service does not
affect shuffle partition sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, format_epoch_day, time_bucket
from logweir.functions.fields import is_error, log_counts
from logweir.functions.numbers import percentage, round_two_decimals
from logweir.operators.ranking import get_top_n_per_group
from logweir.schema import SLICE_KEYS

_ADDITIVE_COLUMNS = ("totalLogs", "errorCount", "measured", "sumResponseTime")


def aggregate_totals(
    logs: DataFrame, keys: Sequence[str] = SLICE_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Compute counts and sums per group. Unlike means and rates, these totals are additive across loads."""
    return logs.groupBy(*keys).agg(
        F.count("*").alias("totalLogs"),
        F.count_if(is_error()).alias("errorCount"),
        F.count("responseTime").alias("measured"),
        F.sum("responseTime").alias("sumResponseTime"),
        *extra_aggs,
    )


def merge_totals(totals_df: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Sum partial totals per group. Every non-key column must be a count or a sum."""
    return totals_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals_df.columns if name not in keys)
    )


def metric_columns() -> list[Column]:
    """Return the metric columns to select from the output of :func:`aggregate_totals`.

    These are ``totalLogs``, ``avgResponseTime``, ``errorCount`` and ``errorRate`` (percent).
    """
    return [
        F.col("totalLogs"),
        round_two_decimals(F.try_divide("sumResponseTime", "measured")).alias(
            "avgResponseTime"
        ),
        F.col("errorCount"),
        round_two_decimals(percentage("errorCount", "totalLogs")).alias("errorRate"),
    ]


def service_metrics(logs: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Compute log count, mean response time, error count and error rate per group, for raw or clean logs."""
    return aggregate_totals(logs, keys).select(*keys, *metric_columns())


def worst_first(metrics_df: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Sort metrics by descending error rate."""
    return metrics_df.orderBy(F.desc("errorRate"), *keys)


def roll_up_metrics(logs: DataFrame) -> DataFrame:
    """Roll up metrics per slice, per service and overall. ``grain`` identifies the aggregation level."""
    grain = F.when(F.grouping("service") == 1, "all").when(
        F.grouping("env") == 1, "service"
    )
    return (
        aggregate_totals(logs)
        .rollup(*SLICE_KEYS)
        .agg(
            grain.otherwise("service_env").alias("grain"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        )
        .select("grain", *SLICE_KEYS, *metric_columns())
    )


def summarize_envs(logs: DataFrame) -> DataFrame:
    """Compute response time and error rate per environment, both traffic-weighted and with services weighted equally."""
    return (
        aggregate_totals(logs)
        .groupBy("env")
        .agg(
            F.sum("totalLogs").alias("logs"),
            F.count("*").alias("services"),
            F.try_divide(F.sum("sumResponseTime"), F.sum("measured")).alias("mean_rt"),
            (F.sum("errorCount") * 100.0 / F.sum("totalLogs")).alias("error_pct"),
            F.avg(F.try_divide("sumResponseTime", "measured")).alias("service_mean_rt"),
            F.avg(percentage("errorCount", "totalLogs")).alias("service_error_pct"),
        )
    )


def compare_envs(
    logs: DataFrame, baseline: str = "prod", candidate: str = "staging"
) -> DataFrame:
    """Compare each service's volume, response time and error rate between two environments."""
    env_filters = {env: F.col("env") == env for env in (baseline, candidate)}
    error_pct = F.when(is_error(), 100.0).otherwise(0.0)
    return (
        logs.filter(F.col("service").isNotNull() & F.col("env").isin(*env_filters))
        .groupBy("service")
        .agg(
            *(
                F.count_if(in_env).alias(f"{env}_logs")
                for env, in_env in env_filters.items()
            ),
            *(
                F.avg(F.when(in_env, F.col("responseTime"))).alias(f"{env}_mean_rt")
                for env, in_env in env_filters.items()
            ),
            *(
                F.avg(F.when(in_env, error_pct)).alias(f"{env}_error_pct")
                for env, in_env in env_filters.items()
            ),
        )
        .withColumn(
            "rt_ratio", F.try_divide(f"{candidate}_mean_rt", f"{baseline}_mean_rt")
        )
    )


def compare_day_over_day(clean_logs: DataFrame) -> DataFrame:
    """Compare each slice's daily metrics to the previous calendar day. Comparisons are null if that day has no logs."""
    prev_day_window = (
        Window.partitionBy(*SLICE_KEYS).orderBy("day").rangeBetween(-1, -1)
    )
    return _aggregate_daily(clean_logs).select(
        *SLICE_KEYS,
        "date",
        "logs",
        "mean_rt",
        "error_pct",
        F.try_divide("logs", F.max("logs").over(prev_day_window)).alias("logs_ratio"),
        F.try_divide("mean_rt", F.max("mean_rt").over(prev_day_window)).alias(
            "rt_ratio"
        ),
        F.max("error_pct").over(prev_day_window).alias("prev_error_pct"),
    )


def rank_services_by_error_rate(
    clean_logs: DataFrame, top: int = 5, min_logs: int = 10
) -> DataFrame:
    """Return the ``top`` services by error rate per day and environment, among those with at least ``min_logs`` logs."""
    # With billions of logs, different rates can round to the same double; 25 decimal places avoid false ties.
    error_rate = F.col("errors").cast("decimal(13,0)") / F.col("logs").cast(
        "decimal(24,0)"
    )
    eligible_df = _aggregate_daily(clean_logs).filter(
        (F.col("logs") >= min_logs) & (F.col("errors") > 0)
    )
    ranked_df = get_top_n_per_group(
        eligible_df,
        ["date", "env"],
        [error_rate.desc(), F.desc("errors"), F.asc("service")],
        top,
    )
    return ranked_df.select(
        "date", "env", "position", "service", "logs", "errors", "error_pct"
    )


def _aggregate_daily(clean_logs: DataFrame) -> DataFrame:
    """Compute log count, error count, error percentage and mean response time per slice and UTC day."""
    return (
        clean_logs.groupBy(*SLICE_KEYS, time_bucket("timestamp", DAY).alias("day"))
        .agg(*log_counts(), F.avg("responseTime").alias("mean_rt"))
        .withColumns(
            {"date": format_epoch_day("day"), "error_pct": percentage("errors", "logs")}
        )
    )
