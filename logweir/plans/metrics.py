"""Service metrics: log volume, response time, error rate and status codes."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import layout, metrics, salting, status
from logweir.plans import inputs
from logweir.schema import SLICE_KEYS
from logweir.sources.tables import read_table


def clean_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean response time and error rate per slice of the clean logs, highest error rate first."""
    return metrics.worst_first(
        metrics.service_metrics(inputs.load_clean_logs(spark, data_dir))
    )


def service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean response time and error rate per service from the raw logs, across all environments.

    Partial aggregation runs before the shuffle, so a skewed service key needs no salting here.
    """
    return metrics.service_metrics(inputs.load_raw_logs(spark, data_dir), ["service"])


def env_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize response time and error rate per environment from the raw logs.

    Traffic-weighted means reflect user experience; unweighted means across services keep a busy one from dominating.
    """
    return metrics.summarize_envs(inputs.load_raw_logs(spark, data_dir))


def insights_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean log metrics by slice, by service and overall, without averaging averages."""
    return metrics.roll_up_metrics(inputs.load_clean_logs(spark, data_dir))


def worst_services_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five services with the highest error rate for each day and environment.

    A service needs at least ten logs in the group to be ranked, so a single failed request cannot put it first.
    """
    return metrics.rank_services_by_error_rate(inputs.load_clean_logs(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slice's daily traffic, response time and error rate with the previous day to spot regressions."""
    return metrics.compare_day_over_day(inputs.load_clean_logs(spark, data_dir))


def prod_vs_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging with production per service to show whether a release candidate is slower or fails more."""
    return metrics.compare_envs(inputs.load_raw_logs(spark, data_dir))


def label_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a status label to each log, dropping logs whose status code is not in the lookup table."""
    logs = inputs.load_raw_logs(spark, data_dir).select(
        "log_id", *SLICE_KEYS, "responseTime", "statusCode", "level", "timestamp"
    )
    return status.label_status(logs, read_table(spark, data_dir, "status_lookup"))


def status_label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each slice's clean logs by status code and label, keeping codes missing from the lookup table."""
    return status.compute_status_breakdown(
        inputs.load_clean_logs(spark, data_dir),
        read_table(spark, data_dir, "status_lookup"),
    )


def salted_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each service's logs evenly over eight salted keys and return their counts with the service total."""
    return salting.compute_salt_distribution(
        inputs.load_raw_logs(spark, data_dir), source=["log_id"]
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sizes of eight partitions in a shuffle by service, to show whether salting would help."""
    return layout.predict_partition_balance(
        inputs.load_raw_logs(spark, data_dir), "service", salt_source=["log_id"]
    )
