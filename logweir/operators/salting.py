"""Key salting and two-phase aggregation for skewed keys.

Salts are derived from a hash of the row rather than a random number: a task retried after executor loss must
send every row to the same partition as the original attempt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import hash_bucket
from logweir.operators.metrics import merge_totals


def with_salt(
    df: DataFrame, num_buckets: int = 8, source: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``salt`` column in ``[0, num_buckets)`` by hashing the ``source`` columns (default: all columns)."""
    return df.withColumn("salt", hash_bucket(num_buckets, *(source or df.columns)))


def aggregate_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    num_buckets: int = 8,
    source: Sequence[str] | None = None,
) -> DataFrame:
    """Compute counts or sums per key in two phases: first by key and salt, then by key."""
    partial_aggs = (
        with_salt(df, num_buckets, source).groupBy(*keys, "salt").agg(*agg_exprs)
    )
    return merge_totals(partial_aggs.drop("salt"), keys)


def compute_salt_distribution(
    df: DataFrame,
    key: str = "service",
    num_buckets: int = 8,
    source: Sequence[str] | None = None,
) -> DataFrame:
    """Count rows per key and salt, including empty salt buckets, alongside each key's total row count."""
    return (
        with_salt(df, num_buckets, source)
        .groupBy(key, "salt")
        .count()
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("salt", "count"))).alias(
                "by_salt"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .select(
            key,
            "salt",
            F.concat(key, F.lit("_"), F.col("salt").cast("string")).alias("salted_key"),
            F.coalesce(F.try_element_at("by_salt", "salt"), F.lit(0)).alias(
                "salt_logs"
            ),
            F.col("total").alias(f"{key}_logs"),
        )
    )
