"""File listing for datasets with many directories."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from logweir.session import settings


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which readers list files with one task per core instead of one per directory."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # Otherwise Spark looks for streaming sink metadata under a glob path and logs a stack trace if there is none.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": True,
    }
    return settings(spark, listing_conf)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")
