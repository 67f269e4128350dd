"""Log message analysis: templates, endpoints, stack traces and text search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.fields import prevent_pushdown, is_error, log_counts
from logweir.functions.numbers import percentage
from logweir.functions.text import (
    contains_phrase,
    http_method,
    http_route,
    message_template,
    trace_frames,
)
from logweir.operators.joins import as_lookup
from logweir.operators.series import with_window_columns


def count_by_template(logs: DataFrame) -> DataFrame:
    """Count logs, errors and distinct messages per service and template, with the minimum ``log_id`` as an example.

    Identical messages are pre-aggregated, so the regex runs once per distinct message instead of once per log.
    """
    return (
        logs.dropna(subset=["service", "message"])
        .groupBy("service", "message")
        .agg(*log_counts(), F.min("log_id").alias("log_id"))
        .groupBy("service", message_template(F.col("message")).alias("template"))
        .agg(
            F.sum("logs").alias("logs"),
            F.sum("errors").alias("errors"),
            F.count("*").alias("variants"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def find_new_error_templates(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return error templates in the ``delivery`` batch that the same service never logged as errors in ``history``."""

    def extract_error_templates(logs: DataFrame) -> DataFrame:
        error_logs = logs.filter(is_error()).dropna(subset=["service", "message"])
        return error_logs.withColumn("template", message_template(F.col("message")))

    template_keys = ["service", "template"]
    batch_templates_df = (
        extract_error_templates(delivery)
        .groupBy(*template_keys)
        .agg(
            F.count_distinct("log_id").alias("logs"),
            F.count_distinct("host").alias("hosts"),
            F.min("received_at").alias("first_received"),
        )
    )
    return batch_templates_df.join(
        extract_error_templates(history).select(*template_keys).distinct(),
        template_keys,
        "left_anti",
    )


def compute_endpoint_metrics(logs: DataFrame) -> DataFrame:
    """Compute volume, errors and response time per service, method and route from messages with an HTTP request."""
    message = F.col("message")
    return (
        logs.filter(F.isnotnull("service") & message.contains(" /"))
        .withColumn("method", prevent_pushdown(http_method(message)))
        .filter(F.col("method") != "")
        .groupBy("service", "method", http_route(message).alias("route"))
        .agg(
            *log_counts(),
            F.avg("responseTime").alias("mean_rt"),
            F.max("responseTime").alias("max_rt")
        )
        .withColumn("error_pct", percentage("errors", "logs"))
    )


def find_trace_hotspots(logs: DataFrame) -> DataFrame:
    """Count errors, top-of-stack occurrences and distinct hosts per service and stack trace frame."""
    message = F.col("message")
    return (
        logs.filter(is_error() & F.isnotnull("service") & message.contains("\n"))
        .select(
            "service",
            "host",
            F.posexplode(trace_frames(message)).alias("depth", "frame"),
        )
        .groupBy("service", "frame")
        .agg(
            F.count("*").alias("errors"),
            F.count_if(F.col("depth") == 0).alias("on_top"),
            F.count_distinct("host").alias("hosts"),
        )
    )


def search_with_context(clean: DataFrame, phrase: str, lines: int = 2) -> DataFrame:
    """Return each log containing ``phrase``, plus ``lines`` logs before and after it from the same service and host.

    Each row has the ``hit_log_id`` of its match and its ``distance`` from that match. The window that finds nearby
    matches carries only IDs; messages are joined back afterwards for the returned rows.
    """
    offsets = range(-lines, lines + 1)
    partition_cols = ["service", "host"]
    order_cols = ["timestamp", "log_id"]
    match_id = F.when(contains_phrase(F.col("message"), phrase), F.col("log_id"))
    windowed_df = with_window_columns(
        clean.filter(F.col("host").isNotNull()).select(
            *partition_cols, *order_cols, match_id.alias("hit")
        ),
        partition_cols,
        order_cols,
        lambda window: {
            "hits": F.array(*(F.lag("hit", offset).over(window) for offset in offsets))
        },
        before=lines,
        after=lines,
    )
    context_ids_df = (
        windowed_df.filter(F.isnotnull(F.array_max("hits")))
        .select("log_id", F.posexplode("hits").alias("index", "hit_log_id"))
        .filter(F.col("hit_log_id").isNotNull())
    )
    distance = (F.col("index") - lines).alias("distance")
    return clean.join(as_lookup(context_ids_df), "log_id").select(
        "hit_log_id", distance, *clean.columns
    )
