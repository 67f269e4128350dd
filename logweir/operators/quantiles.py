"""Exact order statistics for groups of any size, without a full sort or shuffle of the values.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module uses a histogram to
locate the bin containing each target rank, subdivides oversized bins, and sorts only the values in the final bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import log_bin
from logweir.operators.joins import broadcast_if_small, join_null_safe, size_in_bytes
from logweir.session import materialize_with_metrics

MAX_SORTED_VALUES = 1_000_000

_INITIAL_RESOLUTION = 32
_SUBDIVISIONS = 4096


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    ranks: Mapping[str, Callable[[Column], Column]],
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group with its non-null value count (``measured``) and a column for each entry in ``ranks``.

    Each function in ``ranks`` maps the value count to a 1-based rank in ascending order. No task sorts more
    than ``max_sorted`` values per rank.
    """
    values_df = df.select(*keys, value.alias("value")).filter(
        F.col("value").isNotNull()
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    target_keys = [*keys, "measured", "name"]
    value_count = F.col("measured")
    target_ranks = (
        F.struct(F.lit(name).alias("name"), rank_fn(value_count).alias("rank"))
        for name, rank_fn in ranks.items()
    )
    bins_df = (
        _compute_histogram(values_df, keys, log_bin(value, _INITIAL_RESOLUTION))
        .withColumn("measured", F.sum("size").over(Window.partitionBy(*keys)))
        .select("*", F.inline(F.array(*target_ranks)))
    )
    pivot_aggs = [
        F.max(F.when(F.col("name") == name, low)).alias(name) for name in ranks
    ]
    has_oversized_bin = True
    while has_oversized_bin:
        target_bins_df = _find_target_bins(bins_df, target_keys)
        # A bin with low == high holds a single distinct value, so it is resolved regardless of its size.
        target_bins_df, metrics = materialize_with_metrics(
            target_bins_df,
            bytes=size_in_bytes(target_bins_df),
            largest_open=F.max(F.when(low < high, F.col("size"))),
        )
        if metrics["largest_open"] is None:
            return target_bins_df.groupBy(*keys, "measured").agg(*pivot_aggs)
        has_oversized_bin = metrics["largest_open"] > max_sorted
        candidates_df = join_null_safe(
            values_df, broadcast_if_small(target_bins_df, metrics["bytes"]), keys
        ).filter(value.between(low, high))
        sub_bin = (
            F.floor(F.try_divide(value - low, high - low) * _SUBDIVISIONS)
            if has_oversized_bin
            else value
        )
        bins_df = _compute_histogram(candidates_df, [*target_keys, "rank"], sub_bin)
    return (
        _find_target_bins(bins_df, target_keys)
        .groupBy(*keys, "measured")
        .agg(*pivot_aggs)
    )


def nearest_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function that computes a percentile's rank, ``ceil(percent * n / 100)``, in integer arithmetic."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, averaging the two middle values for even counts."""
    middle_ranks = {
        "lower": nearest_rank(50),
        "upper": lambda n: n + 1 - nearest_rank(50)(n),
    }
    stats_df = compute_order_statistics(df, keys, value, middle_ranks)
    return stats_df.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias(output_col)
    )


def _compute_histogram(
    values_df: DataFrame, keys: Sequence[str], bin_number: Column
) -> DataFrame:
    """Compute each bin's row count (``size``) and its observed minimum (``low``) and maximum (``high``)."""
    return values_df.groupBy(*keys, bin_number.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_target_bins(bins_df: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Keep the bin containing each target rank, and make the rank relative to the start of that bin."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*target_keys).orderBy("low")
    ) - F.col("size")
    return bins_df.withColumn("rank", F.col("rank") - preceding_count).filter(
        F.col("rank").between(1, F.col("size"))
    )
