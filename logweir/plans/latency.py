"""Latency queries: response time distributions, baselines and outliers."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import latency
from logweir.operators.change_points import find_stable_periods
from logweir.operators.cleaning import filter_measured_logs
from logweir.operators.clipping import sigma_clip
from logweir.operators.smoothing import add_ewma
from logweir.operators.trailing import detect_trailing_anomalies
from logweir.plans import inputs
from logweir.schema import SLICE_KEYS


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95, p99 and maximum response time per slice, exposing tail latency that a mean hides."""
    return latency.compute_percentiles(inputs.load_measured_logs(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's response time histogram over ten fixed buckets, with cumulative shares."""
    return latency.compute_histogram(inputs.load_measured_logs(spark, data_dir))


def latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each service's response time distribution between historical logs and the incoming batch.

    Large drift means that baselines and models fitted on the historical logs are no longer valid.
    """
    return latency.compute_distribution_drift(
        inputs.load_measured_logs(spark, data_dir),
        filter_measured_logs(inputs.load_new_logs(spark, data_dir)),
    )


def apdex_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's daily Apdex for a 500 ms target, combining latency and errors in a score from 0 to 1."""
    return latency.compute_apdex(
        inputs.load_clean_logs(spark, data_dir, fill_missing=False)
    )


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 slowest requests per environment, with host, status and message for debugging."""
    return latency.get_slowest_requests(
        inputs.load_clean_logs(spark, data_dir, fill_missing=False)
    ).select(
        "env",
        "position",
        "log_id",
        "service",
        "host",
        "timestamp",
        "statusCode",
        "responseTime",
        "message",
    )


def robust_latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latency outliers per slice using the median absolute deviation (MAD), which is robust to heavy tails."""
    return latency.detect_robust_outliers(
        inputs.load_measured_logs(spark, data_dir).select(
            "log_id", *SLICE_KEYS, "responseTime"
        )
    )


def trailing_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs whose response time is over three standard deviations from their slice's trailing 24-hour mean.

    This suits high-traffic services, where a 20-row window covers very little time.
    """
    return detect_trailing_anomalies(inputs.load_clean_logs(spark, data_dir))


def smoothed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the slice's exponentially weighted moving average (EWMA) latency to each log to show gradual drift."""
    logs = inputs.load_clean_logs(spark, data_dir, fill_missing=False)
    return add_ewma(logs.select("log_id", *SLICE_KEYS, "timestamp", "responseTime"))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's baseline response time by repeating 3-sigma clipping until no outliers remain."""
    return sigma_clip(inputs.load_measured_logs(spark, data_dir))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each production service's stable latency periods, exposing level shifts that rolling baselines absorb."""
    return find_stable_periods(inputs.load_production_logs(spark, data_dir))
