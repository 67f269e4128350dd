"""Exactly-once micro-batch sinks. Spark can rerun the last batch after a restart, so writes must be idempotent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.sources.parquet import read_parquet, write_parquet
from logweir.sources.versioned import VersionedTable

_STREAM_KEY = "stream"


class BatchTable(VersionedTable):
    """A versioned table that accepts at most one commit per micro-batch."""

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self.has_applied(_STREAM_KEY, batch_id)

    def commit_batch(
        self,
        df: DataFrame,
        batch_id: int,
        dates: list[str] | None = None,
        metadata: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the table, or only ``dates``, and record ``metadata``. Skip batches that are already committed."""
        if not self.has_batch(batch_id):
            # Prune before committing, so that the replaced files stay readable for one more batch.
            self.prune()
            self.commit(
                df, dates=dates, applied={_STREAM_KEY: batch_id, **(metadata or {})}
            )


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed under ``folder``, with trigger interval ``every``, or ``availableNow`` if unset."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch idempotently by writing it to its own partition, which a retry overwrites."""
    write_parquet(df, f"{path}/batch={batch_id}")


def read_appended_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`."""
    return read_parquet(spark, path).drop("batch")
