"""Replay of stored rows through a streaming job, for backfills or for testing against historical traffic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.session import PARQUET_TIMESTAMP_CONF, settings, staging_folder
from logweir.sources import filesystem
from logweir.sources.parquet import CONCURRENT_WRITE_CONF

# A row group is the smallest unit that a task can read, so small row groups let even a small batch use every core.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    df: DataFrame,
    arrival: Column,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through a job in ``num_batches`` equal ranges of ``arrival``, a number that increases with time.

    Each batch is written in parallel and then moved into the stream's source directory. The job is started once
    per batch and stops after processing the available data, as it would under a scheduler, so every batch after
    the first resumes from the checkpoint.
    """
    spark = df.sparkSession
    with staging_folder(spark, "waiting") as pending_folder, staging_folder(
        spark, "arrived"
    ) as source_folder:
        for batch_index in _write_batches(df, arrival, num_batches, pending_folder):
            filesystem.move(
                spark,
                f"{pending_folder}/stretch={batch_index}",
                f"{source_folder}/{batch_index}",
            )
            job(
                spark.readStream.schema(df.schema).parquet(f"{source_folder}/*")
            ).awaitTermination()


def _write_batches(
    df: DataFrame, arrival: Column, num_batches: int, folder: str
) -> list[int]:
    """Write one partition per non-empty batch, or a single empty one, and return the sorted batch indices."""
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        df.write.parquet(f"{folder}/stretch=0")
        return [0]
    batch_index = F.floor(
        (arrival.cast("double") - min_arrival)
        / float(max_arrival - min_arrival + 1)
        * num_batches
    )
    writer = df.withColumn("stretch", batch_index).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with settings(df.sparkSession, PARQUET_TIMESTAMP_CONF | CONCURRENT_WRITE_CONF):
        writer.mode("append").partitionBy("stretch").parquet(folder)
    partition_names = filesystem.list_matching_names(
        df.sparkSession, f"{folder}/stretch=*"
    )
    return sorted(int(name.removeprefix("stretch=")) for name in partition_names)
