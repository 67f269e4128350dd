"""Service health queries: traffic, errors and correlated failures."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import dependencies, reliability, streaks, traffic
from logweir.plans import inputs


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak logs per second, error count and mean response time per cleaned slice and UTC hour."""
    return traffic.compute_hourly_throughput(inputs.load_clean_logs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's peak number of concurrent requests and when it occurred, for capacity planning."""
    return traffic.compute_peak_concurrency(
        inputs.load_clean_logs(spark, data_dir, fill_missing=False)
    )


def traffic_drops_and_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a service's traffic was at most a third of its baseline (including zero) or at least triple."""
    return traffic.detect_drops_and_surges(inputs.load_clean_logs(spark, data_dir))


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes in each production service's logs, which error counts cannot reveal."""
    return traffic.find_log_gaps(inputs.load_production_logs(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production service's hourly burn rate against a 5% error budget."""
    return reliability.compute_error_budget_burn(
        inputs.load_production_logs(spark, data_dir)
    )


def error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each slice's outages, defined as three or more consecutive errors, and when it recovered."""
    return streaks.find_error_streaks(inputs.load_clean_logs(spark, data_dir))


def host_health_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host with the other hosts of its service to identify elevated error rates or latency."""
    return reliability.compare_hosts_to_peers(inputs.load_raw_logs(spark, data_dir))


def service_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly error rates between production services to surface possible hidden dependencies."""
    return dependencies.compute_error_correlations(
        inputs.load_production_logs(spark, data_dir)
    )


def co_failing_service_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely failure domains: connected components of production services that repeatedly fail together."""
    return dependencies.find_failure_domains(
        inputs.load_production_logs(spark, data_dir)
    )
