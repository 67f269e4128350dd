"""Data quality reports on the logs: field values, storage volume and arrival delays."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import arrivals, quality
from logweir.plans import inputs


def env_allow_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per environment name and show whether cleaning keeps the name or maps it to ``unknown``.

    By default ``staging`` also maps to ``unknown``; this shows what extending the allow-list would recover.
    """
    return quality.audit_envs(inputs.load_raw_logs(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of null, empty, distinct and unexpected values for each of the eight log fields."""
    return quality.profile_fields(inputs.load_raw_logs(spark, data_dir))


def log_volume_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum message bytes per service and level to show what uses the most storage."""
    return quality.compute_volume_by_level(inputs.load_raw_logs(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per service to help choose reporting delays and backfill lookback windows."""
    return arrivals.profile_arrival_delays(inputs.load_clean_logs(spark, data_dir))


def host_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that have had clock skew, which assigns their logs to the wrong hours and baselines."""
    return arrivals.audit_clock_skew(inputs.load_clean_logs(spark, data_dir))
