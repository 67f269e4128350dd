"""Anomaly and spike detection queries over clean logs, and the reports derived from them.

Logs are ordered by time within each slice. An *anomaly* is more than three standard deviations from the rolling
mean of the current and 20 preceding logs. A *spike* has a response time more than 50% above the previous log's.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import anomalies, anomaly_reports
from logweir.plans import inputs
from logweir.schema import SLICE_KEYS
from logweir.sources.tables import read_table


def enriched_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean logs with their rolling baseline and anomaly and spike flags, for charting response times."""
    return anomalies.score_logs(
        inputs.load_clean_logs(spark, data_dir).select(
            "log_id", *SLICE_KEYS, "timestamp", "responseTime"
        )
    )


def clean_latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response-time anomalies, both fast and slow, with their host and baseline statistics."""
    anomalous_logs = inputs.load_scored_logs(spark, data_dir).filter(
        anomalies.is_anomaly()
    )
    return anomalous_logs.select(
        "log_id",
        *SLICE_KEYS,
        "timestamp",
        "host",
        "responseTime",
        "mean_rt",
        "std_rt",
        "z_score"
    )


def latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency spikes with the previous response time and the relative increase."""
    spikes = inputs.load_scored_logs(spark, data_dir).filter(anomalies.is_spike())
    return spikes.select(
        "log_id", *SLICE_KEYS, "timestamp", "responseTime", "prev_rt", "delta"
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's top ten anomalies by absolute z-score, across environments, for triage."""
    ranked_anomalies = anomaly_reports.get_top_anomalies(
        inputs.load_scored_logs(spark, data_dir)
    )
    return ranked_anomalies.select(
        "service", "position", "log_id", "env", "timestamp", "responseTime", "z_score"
    )


def anomalies_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs, anomalies and spikes per slice and UTC hour. Baselines span hour and day boundaries."""
    return anomaly_reports.flags_per_hour(inputs.load_scored_logs(spark, data_dir))


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous hours per slice by applying the rolling z-score rule to hourly error rates."""
    return anomalies.error_rate_anomalies(inputs.load_clean_logs(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomalies at most ten minutes apart into episodes, so that each incident raises a single alert."""
    return anomaly_reports.merge_anomaly_episodes(
        inputs.load_scored_logs(spark, data_dir)
    )


def anomaly_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with the error count for the preceding five minutes and the last error message."""
    return anomaly_reports.add_error_context(
        inputs.load_scored_logs(spark, data_dir), inputs.load_raw_logs(spark, data_dir)
    )


def flags_by_status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies, spikes and logs flagged as both, per service and status label."""
    return anomaly_reports.count_flags_by_status_label(
        inputs.load_scored_logs(spark, data_dir),
        read_table(spark, data_dir, "status_lookup"),
    )
