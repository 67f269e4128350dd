"""Streaming ingestion: parsing and cleaning lines, and deduplicating resent records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import HOUR, add_duration
from logweir.operators.cleaning import clean_logs
from logweir.schema import COLLECTED_SCHEMA, LOG_FIELDS
from logweir.session import PARQUET_TIMESTAMP_CONF, settings
from logweir.sources.json_records import parse_lines
from logweir.sources.parquet import read_parquet
from logweir.streaming.sinks import (
    BatchTable,
    append_batch,
    read_appended_batches,
    start,
)

# Merge sessions locally before the shuffle, so a heavily duplicated record shuffles only one row per task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def ingest_clean(
    lines: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Parse and clean ``line_text``, and append the records to a Parquet sink. Other input columns are preserved."""
    records = clean_logs(parse_lines(lines).drop("line_text", "is_object"))
    with settings(lines.sparkSession, PARQUET_TIMESTAMP_CONF):
        return start(
            records.writeStream.format("parquet").option("path", f"{folder}/clean"),
            folder,
            every,
        )


def read_clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records committed by :func:`ingest_clean`."""
    return read_parquet(spark, f"{folder}/clean")


def suppress_resends(
    logs: DataFrame, folder: str, memory: int = HOUR, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate logs, dropping a record if a duplicate (emitted or not) arrived at most ``memory`` before it.

    Batches must be in arrival order. Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary
    duplicate from a batch rather than the first, and dropped duplicates do not extend the state's expiry. Instead,
    duplicates are grouped into session windows, and arrivals within the last ``memory`` are kept as state.
    """
    state_table = BatchTable(logs.sparkSession, f"{folder}/recent")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        # A state row has a null log_id and comes first in its session, so that whole session is filtered out.
        combined_logs = state_table.union(batch)
        session_window = F.session_window("received_at", f"{memory} microseconds")
        deduplicated_logs = (
            combined_logs.groupBy(F.xxhash64(*LOG_FIELDS), *LOG_FIELDS, session_window)
            .agg(F.min(F.struct("received_at", "log_id")).alias("first"))
            .select("first.log_id", *LOG_FIELDS, "first.received_at")
            .filter(F.col("log_id").isNotNull())
        )
        with settings(batch.sparkSession, _LOCAL_SESSION_MERGE_CONF):
            append_batch(deduplicated_logs, f"{folder}/passed", batch_id)
        retention_cutoff = combined_logs.agg(
            add_duration(F.max("received_at"), -memory)
        ).scalar()
        next_state = (
            combined_logs.filter(F.col("received_at") >= retention_cutoff)
            .groupBy(*LOG_FIELDS)
            .agg(
                F.max("received_at").alias("received_at"),
                F.lit(None).cast("long").alias("log_id"),
            )
        )
        state_table.commit_batch(next_state, batch_id)

    return start(
        logs.select(*COLLECTED_SCHEMA.names).writeStream.foreachBatch(process_batch),
        folder,
        every,
    )


def read_deduplicated_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated records written by :func:`suppress_resends`."""
    return read_appended_batches(spark, f"{folder}/passed")
