"""Queries that analyse log message text."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import mentions, messages, precursors
from logweir.plans import inputs
from logweir.sources.tables import read_table


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per service and message template, with numbers and IDs masked."""
    return messages.count_by_template(inputs.load_raw_logs(spark, data_dir))


def new_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error templates in the incoming batch that are new for their service, e.g. after a bad release."""
    return messages.find_new_error_templates(
        inputs.load_raw_logs(spark, data_dir),
        read_table(spark, data_dir, "incoming_logs"),
    )


def endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, errors and response time per HTTP route to identify slow or failing endpoints."""
    return messages.compute_endpoint_metrics(inputs.load_raw_logs(spark, data_dir))


def trace_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each frame in a service's error stack traces to find the code that fails most often."""
    return messages.find_trace_hotspots(inputs.load_raw_logs(spark, data_dir))


def search_with_context(
    spark: SparkSession, data_dir: str, phrase: str = "timed out"
) -> DataFrame:
    """Return each log whose message contains ``phrase``, with the two logs before and after it on the same host."""
    logs = inputs.load_clean_logs(spark, data_dir).select(
        "log_id", "service", "host", "timestamp", "level", "message"
    )
    return messages.search_with_context(logs, phrase)


def service_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map direct and transitive service dependencies to show the blast radius of an outage.

    A service depends directly on every other service mentioned in its messages.
    """
    return mentions.build_dependency_map(inputs.load_raw_logs(spark, data_dir))


def error_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find early warnings by how often an error follows each message template on the same host within a minute."""
    return precursors.find_error_precursors(inputs.load_clean_logs(spark, data_dir))
