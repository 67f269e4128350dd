"""Partition skew diagnostics and DataFrame caching."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.salting import with_salt
from logweir.session import settings


def count_rows_per_partition(rows: DataFrame) -> DataFrame:
    """Count the ``rows`` in each non-empty ``partition``. Uneven counts indicate task skew."""
    return rows.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*").alias("rows")
    )


def predict_partition_balance(
    rows: DataFrame,
    key: str,
    num_partitions: int = 8,
    num_salts: int = 8,
    salt_source: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each partition's ``rows`` and ``share`` after a shuffle by ``key``, with and without salting.

    Partition IDs are computed with the same hash as ``repartition``, so the input rows need not be shuffled.
    """
    layout_hashes = {"plain": F.hash(key), "salted": F.hash(key, "salt")}
    partition_ids = [
        F.pmod(key_hash, F.lit(num_partitions)).alias(layout)
        for layout, key_hash in layout_hashes.items()
    ]
    return (
        with_salt(rows, num_salts, salt_source)
        .unpivot([], partition_ids, "layout", "partition")
        .groupBy("layout", "partition")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("layout"))
        )
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``rows`` at the given storage level for the ``with`` block, and unpersist on exit.

    Spark ignores a new storage level for an already cached DataFrame, so it is unpersisted first. Lineage is
    preserved, so partitions on a lost executor are recomputed.
    """
    # Without this setting, small shuffle outputs are cached without coalescing their partitions.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.unpersist().persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
