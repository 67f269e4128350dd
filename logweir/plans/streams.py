"""Streaming plans. Each replays a full table through a streaming job and returns the job's final stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.plans import inputs
from logweir.schema import SLICE_KEYS
from logweir.session import create_scratch_folder
from logweir.sources.json_lines import filter_record_lines
from logweir.sources.tables import read_table
from logweir.streaming import counts, detection, ingest
from logweir.streaming.replay import replay


def stream_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean all log lines as a stream and return the stored clean logs."""
    folder = create_scratch_folder(spark, "stream")

    def start_ingest(lines: DataFrame) -> StreamingQuery:
        return ingest.ingest_clean(filter_record_lines(lines).drop("file_name"), folder)

    replay(read_table(spark, data_dir, "log_lines"), F.col("line_id"), start_ingest)
    return ingest.read_clean_logs(spark, folder)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent logs within a one-hour window and return the remaining logs."""
    return ingest.read_deduplicated_logs(
        spark,
        _replay_logs(inputs.load_raw_logs(spark, data_dir), ingest.suppress_resends),
    )


def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's metrics table, updated on every micro-batch."""
    logs = inputs.load_raw_logs(spark, data_dir).select(
        *SLICE_KEYS, "timestamp", "level", "responseTime", "received_at"
    )
    return counts.read_metrics(spark, _replay_logs(logs, counts.track_metrics))


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on ten-minute sliding windows where a slice has at least three errors and an error rate of 25% or more."""
    logs = inputs.load_raw_logs(spark, data_dir).select(
        *SLICE_KEYS, "timestamp", "level", "received_at"
    )
    return counts.read_alerts(spark, _replay_logs(logs, counts.alert_on_error_rate))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time logs and logs over ten minutes late per hour, service and status label."""
    job = partial(
        counts.count_statuses, lookup=read_table(spark, data_dir, "status_lookup")
    )
    return counts.read_status_counts(
        spark, _replay_logs(inputs.load_raw_logs(spark, data_dir), job)
    )


def stream_rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs flagged on arrival as anomalies or spikes against their slice's rolling baseline."""
    logs = inputs.load_raw_logs(spark, data_dir).select(
        "log_id", *SLICE_KEYS, "timestamp", "responseTime", "received_at"
    )
    return detection.read_flagged_logs(
        spark, _replay_logs(logs, detection.flag_arrivals)
    )


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of two or more errors per service and host. A gap of over five minutes ends a burst."""
    logs = inputs.load_raw_logs(spark, data_dir).select(
        *SLICE_KEYS, "timestamp", "level", "host", "received_at"
    )
    return detection.read_bursts(spark, _replay_logs(logs, detection.track_bursts))


def _replay_logs(
    logs: DataFrame, job: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Replay the logs through a streaming job in arrival order and return its output folder."""
    folder = create_scratch_folder(logs.sparkSession, "stream")
    replay(logs, F.unix_micros("received_at"), lambda stream: job(stream, folder))
    return folder
