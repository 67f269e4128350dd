"""Staging tables for the intermediate results of multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import observed, settings, staging_folder

_STEP_SETTINGS = {
    # Split skewed join partitions across tasks, even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Use a shuffled hash join when all partitions on one side are small, to avoid sorting the text on the other.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each step's result is written to storage, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}


class Workspace:
    """Parquet staging tables in the shared folder, which truncate lineage and survive executor loss.

    Operators also stage aggregates before joining them to enable skew handling: adaptive query execution can only
    split a skewed key when both sides of the join are plain shuffles, which an aggregate is not.
    """

    def __init__(self, spark: SparkSession, staging_dir: str):
        self._spark = spark
        self._paths = (f"{staging_dir}/step-{step}" for step in count())

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging table and return a DataFrame that reads it back."""
        return self.store_by(df)

    def store_by(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like :meth:`store`, but partition by ``columns`` so that filters on them can prune partitions."""
        path = next(self._paths)
        # Most columns are hashes, so attempting dictionary encoding is wasted work.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, partitionBy=list(columns) or None
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def store_counted(
        self, df: DataFrame, weight: str | None = None
    ) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also count the rows, or sum the ``weight`` column, in the same pass."""
        observed_df, observation = observed(
            df, total=F.sum(weight) if weight else F.count("*")
        )
        return self.store(observed_df), observation.get["total"] or 0


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit. Checkpoint any result needed after the ``with`` block."""
    with staging_folder(spark, purpose) as staging_dir, settings(spark, _STEP_SETTINGS):
        yield Workspace(spark, staging_dir)
