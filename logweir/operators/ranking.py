"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PRE_RANK_BUCKETS = 256


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], top: int
) -> DataFrame:
    """Return the first ``top`` rows of each group by ``order_by``, with their 1-based ``position``.

    Spark keeps only each task's top rows before the shuffle. These are pre-ranked in a fixed number of buckets,
    so the final ranking processes a bounded number of rows per group regardless of the number of input tasks.
    """

    def filter_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            F.col("position") <= top
        )

    bucketed_df = df.withColumn("_heat", F.spark_partition_id() % _PRE_RANK_BUCKETS)
    return filter_top_n(filter_top_n(bucketed_df, *keys, "_heat").drop("_heat"), *keys)
