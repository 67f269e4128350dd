"""Sketch-based approximations and sampling for queries that are too expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, format_epoch_day, time_bucket
from logweir.functions.fields import is_error
from logweir.functions.numbers import hash_bucket

# Session config for jobs that build sketches. By default, a task with over 128 groups falls back to
# sort-based aggregation and sorts its entire input.
SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2048}

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.07% at 99% confidence.
_KLL_SIZE = 4096
# A HyperLogLog sketch with 2**14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14
_TRACKED_PER_REPORTED = 20
_SKETCH_MERGE_BUCKETS = 256


def build_latency_sketches(clean_logs: DataFrame) -> DataFrame:
    """Count non-null response times and build a mergeable KLL ``sketch`` of them per service and date."""
    return (
        clean_logs.filter(F.isnotnull("responseTime"))
        .groupBy("service", time_bucket("timestamp", DAY).alias("day"), _merge_bucket())
        .agg(
            F.count("*").alias("measured"),
            F.kll_sketch_agg_double("responseTime", _KLL_SIZE).alias("sketch"),
        )
        .groupBy("service", format_epoch_day("day").alias("date"))
        .agg(*_latency_merge_aggs())
    )


def estimate_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per service and date, and per service (null date).

    Requires only the output of :func:`build_latency_sketches`.
    """
    merged = sketches.groupingSets(
        [["service", "date"], ["service"]], "service", "date"
    ).agg(*_latency_merge_aggs())
    quantiles = {
        f"p{p}": F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))
        for p in percentiles
    }
    return merged.withColumns(quantiles).drop("sketch")


def build_host_sketches(clean_logs: DataFrame) -> DataFrame:
    """Count logs with a non-null host and build a mergeable HLL ``sketch`` of the hosts per service and date."""
    return (
        clean_logs.filter(F.col("host").isNotNull())
        .groupBy("service", time_bucket("timestamp", DAY).alias("day"))
        # Hash the host first: the sketch ignores empty strings, which must count as a distinct host.
        .agg(
            F.count("*").alias("logs"),
            F.hll_sketch_agg(F.xxhash64("host"), _HLL_BITS).alias("sketch"),
        )
        .select("service", format_epoch_day("day").alias("date"), "logs", "sketch")
    )


def estimate_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct host counts per service and date, per service and overall.

    Requires only the output of :func:`build_host_sketches`.
    """
    grain = F.when(F.grouping("service") == 1, "all").when(
        F.grouping("date") == 1, "service"
    )
    return (
        sketches.rollup("service", "date")
        .agg(
            grain.otherwise("service_date").alias("grain"),
            F.sum("logs").alias("logs"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts"),
        )
        .select("grain", "service", "date", "logs", "hosts")
    )


def build_message_sketches(logs: DataFrame, max_items_tracked: int) -> DataFrame:
    """Build a mergeable top-k message sketch per merge bucket, with its input row count in ``logs``.

    The sketches store digests, so their size is independent of message length.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", _message_digest(), F.lit(max_items_tracked)
    )
    logs_with_message = logs.filter(F.col("message").isNotNull())
    return logs_with_message.groupBy(_merge_bucket()).agg(
        F.count("*").alias("logs"), sketch.alias("sketch")
    )


def find_frequent_messages(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every message with a share of at least ``min_share``, and none below half of that.

    Each task maintains a fixed-size frequent-items sketch with an error below a tenth of ``min_share``.
    A second scan looks up the text of the heavy hitters, of which there are at most ``2 / min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = top_k * _TRACKED_PER_REPORTED
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    heavy_hitters = (
        build_message_sketches(logs, max_items_tracked)
        .groupBy(F.lit(True))
        .agg(F.sum("logs").alias("total_logs"), merged.alias("sketch"))
        .select(
            "total_logs",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_logs"))
    )
    messages = logs.select("message").join(
        F.broadcast(heavy_hitters), _message_digest().eqNullSafe(F.col("item"))
    )
    return messages.select(
        "message", F.col("count").alias("logs"), "total_logs"
    ).distinct()


def downsample_non_errors(
    logs: DataFrame, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Keep all errors and sample other logs at a rate of ``1 / downsample_factor``.

    ``weight`` is the number of logs that each row represents. Sampling depends only on ``log_id`` and ``seed``,
    so it is deterministic across reruns and independent of row order.
    """
    is_sampled = hash_bucket(downsample_factor, "log_id", F.lit(seed)) == 0
    return logs.filter(is_error() | is_sampled).withColumn(
        "weight", F.when(is_error(), 1).otherwise(downsample_factor)
    )


def _message_digest() -> Column:
    return F.sha2("message", 256)


def _merge_bucket() -> Column:
    """Return the grouping key for a first-stage merge, so no task receives a large sketch from every other task."""
    return (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("_merger")


def _latency_merge_aggs() -> list[Column]:
    return [
        F.sum("measured").alias("measured"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    ]
