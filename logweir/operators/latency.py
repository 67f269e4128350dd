"""Response time distributions and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, format_epoch_day, time_bucket
from logweir.functions.fields import is_error
from logweir.functions.numbers import hash_bucket
from logweir.operators.joins import as_lookup, join_null_safe
from logweir.operators.quantiles import (
    compute_medians,
    nearest_rank,
    compute_order_statistics,
)
from logweir.operators.ranking import get_top_n_per_group
from logweir.schema import SLICE_KEYS

BUCKET_BOUNDS_MS = (10, 25, 50, 100, 250, 500, 1000, 2000, 5000)

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

_SAMPLE_ONE_IN = 64


def compute_percentiles(
    measured_logs: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    keys: Sequence[str] = SLICE_KEYS,
) -> DataFrame:
    """Compute exact response time percentiles and the maximum per group, by nearest rank (no interpolation)."""
    ranks = {f"p{percent}": nearest_rank(percent) for percent in percents} | {
        "max_rt": nearest_rank(100)
    }
    return compute_order_statistics(measured_logs, keys, F.col("responseTime"), ranks)


def compute_histogram(
    measured_logs: DataFrame, bounds: Sequence[int] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Compute a response time histogram per service, including empty buckets and a final unbounded bucket."""
    cumulative_counts = [F.count_if(F.col("responseTime") <= bound) for bound in bounds]
    cumulative = F.col("cumulative")
    index = F.col("index")
    return (
        measured_logs.groupBy("service")
        .agg(
            F.array(F.lit(0), *cumulative_counts, F.count("responseTime")).alias(
                "cumulative"
            )
        )
        .select("*", F.posexplode(F.lit([*bounds, None])).alias("index", "upper_ms"))
        .select(
            "service",
            (index + 1).alias("bucket"),
            "upper_ms",
            (cumulative[index + 1] - cumulative[index]).alias("logs"),
            F.try_divide(cumulative[index + 1], cumulative[len(bounds) + 1]).alias(
                "cumulative_share"
            ),
        )
    )


def compute_distribution_drift(
    before: DataFrame, after: DataFrame, bounds: Sequence[int] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Measure the drift in :func:`compute_histogram` results for each service present in both DataFrames.

    ``psi`` is the population stability index: below 0.1 usually means stable, above 0.25 means drift. Bucket
    counts are smoothed by adding 0.5, so an empty bucket does not make it infinite. ``max_gap`` is the largest
    absolute difference between the two cumulative distributions.
    """

    def compute_bucket_shares(measured_logs: DataFrame, alias: str) -> DataFrame:
        total = F.sum("logs").over(Window.partitionBy("service"))
        share = (F.col("logs") + 0.5) / (total + 0.5 * (len(bounds) + 1))
        stats = F.struct(total.alias("logs"), share.alias("share"), "cumulative_share")
        return compute_histogram(measured_logs, bounds).select(
            "service", "bucket", stats.alias(alias)
        )

    old, new = F.col("before"), F.col("after")
    return (
        compute_bucket_shares(before, "before")
        .join(compute_bucket_shares(after, "after"), ["service", "bucket"])
        .groupBy(
            "service", old["logs"].alias("logs_before"), new["logs"].alias("logs_after")
        )
        .agg(
            F.sum(
                (new["share"] - old["share"]) * F.log(new["share"] / old["share"])
            ).alias("psi"),
            F.max(F.abs(new["cumulative_share"] - old["cumulative_share"])).alias(
                "max_gap"
            ),
        )
    )


def compute_apdex(clean_logs: DataFrame, target_ms: float = 500.0) -> DataFrame:
    """Compute the Application Performance Index (Apdex) per slice and UTC date, from 0 (worst) to 1 (best).

    A request is satisfied if it completes within the target, and tolerated (half weight) within four times the
    target. Errors are neither satisfied nor tolerated. Requests without a response time are excluded.
    """
    non_error_rt = F.when(~is_error(), F.col("responseTime"))
    return (
        clean_logs.filter(F.isnotnull("responseTime"))
        .groupBy(*SLICE_KEYS, time_bucket("timestamp", DAY).alias("date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(non_error_rt <= target_ms).alias("satisfied"),
            F.count_if(
                (non_error_rt > target_ms) & (non_error_rt <= 4 * target_ms)
            ).alias("tolerated"),
        )
        .withColumn("date", format_epoch_day("date"))
        .withColumn(
            "apdex", (F.col("satisfied") + F.col("tolerated") / 2) / F.col("requests")
        )
    )


def detect_robust_outliers(
    measured_logs: DataFrame, threshold: float = 3.5, keys: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Return logs whose absolute modified z-score (Iglewicz and Hoaglin, 1993) exceeds the threshold.

    The score uses the median and the median absolute deviation (MAD), which are robust to heavy tails. A
    group with a MAD of zero has no outliers.
    """
    deviation = F.col("responseTime") - F.col("median_rt")
    medians_df = as_lookup(
        compute_medians(measured_logs, keys, F.col("responseTime"), "median_rt")
    )
    mad_df = compute_medians(
        join_null_safe(measured_logs, medians_df, keys),
        [*keys, "median_rt"],
        F.abs(deviation),
        "mad_rt",
    )
    return (
        join_null_safe(measured_logs, as_lookup(mad_df), keys)
        .withColumn("score", F.try_divide(_NORMAL_MAD * deviation, "mad_rt"))
        .filter(F.abs("score") > threshold)
    )


def get_slowest_requests(
    clean_logs: DataFrame, top: int = 100, keys: Sequence[str] = ("env",)
) -> DataFrame:
    """Return the ``top`` slowest requests per group with their ``position``, breaking ties by earliest timestamp.

    A request faster than ``top`` others cannot be in the result, so ranking a sample gives a safe cutoff. Only
    logs at or above that cutoff are sorted.
    """
    order_by = [F.desc("responseTime"), F.asc("timestamp"), F.asc("log_id")]
    measured_logs = clean_logs.filter(F.col("responseTime").isNotNull())
    sample_top_df = get_top_n_per_group(
        measured_logs.filter(hash_bucket(_SAMPLE_ONE_IN, "log_id") == 0),
        keys,
        order_by,
        top,
    )
    cutoffs_df = sample_top_df.filter(F.col("position") == top).select(
        *keys, F.col("responseTime").alias("bar")
    )
    meets_cutoff = F.col("bar").isNull() | (F.col("responseTime") >= F.col("bar"))
    candidates_df = (
        join_null_safe(measured_logs, as_lookup(cutoffs_df), keys, "left")
        .filter(meets_cutoff)
        .drop("bar")
    )
    return get_top_n_per_group(candidates_df, keys, order_by, top)
