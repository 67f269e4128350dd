"""Error precursors: message templates that are soon followed by an error on the same host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import MINUTE, SECOND
from logweir.functions.fields import is_error
from logweir.functions.text import message_template
from logweir.operators.joins import as_lookup
from logweir.operators.series import split_series
from logweir.session import materialize


def find_error_precursors(clean_logs: DataFrame, horizon: int = MINUTE) -> DataFrame:
    """Count non-error logs followed by an error, with their mean lead time, per service and template.

    A log counts as followed if the first strictly later error on its service and host occurs within ``horizon``.
    Multiple logs can match the same error. ``lift`` is the template's share of followed logs divided by the
    service-wide share, or null if the service has no followed logs. Logs without a host are excluded.
    """
    host_logs = clean_logs.filter(
        F.isnotnull("host") & (is_error() | F.isnotnull("message"))
    )
    events_df = host_logs.withColumn(
        "template", F.when(~is_error(), message_template(F.col("message")))
    )
    # Carry a fixed-size digest through the sort, since a template can be as long as a full message.
    digest = F.unhex(F.sha2("template", 256))
    template_stats_df = materialize(
        events_df.filter(~is_error())
        .groupBy("service", "template")
        .agg(F.count("*").alias("logs"))
        .withColumn("digest", digest)
        .join(
            _aggregate_logs_preceding_errors(
                events_df.withColumn("digest", digest), horizon
            ),
            ["service", "digest"],
            "left",
        )
        .select("service", "template", "logs", "followed_logs", "mean_lead_seconds")
        .fillna(0, ["followed_logs"])
    )
    baseline_df = template_stats_df.groupBy("service").agg(
        (F.sum("followed_logs") / F.sum("logs")).alias("usual_share")
    )
    lift = F.try_divide(F.col("followed_logs") / F.col("logs"), "usual_share")
    return template_stats_df.join(as_lookup(baseline_df), "service").select(
        *template_stats_df.columns, lift.alias("lift")
    )


def _aggregate_logs_preceding_errors(events_df: DataFrame, horizon: int) -> DataFrame:
    """Compute ``followed_logs`` and ``mean_lead_seconds`` per service and template digest.

    Each host's logs are scanned in reverse chronological order, so the last error seen is the next one in time.
    Errors sort last on timestamp ties, so a log never matches an error with the same timestamp.
    """
    negated_micros = F.col("backwards")
    error_flag = F.col("failed")
    partition_cols = ["service", "host"]
    order_cols = ["backwards", "failed", "log_id"]
    flagged_df = events_df.withColumns(
        {"backwards": -F.unix_micros("timestamp"), "failed": is_error()}
    )
    series = split_series(
        flagged_df.select(*partition_cols, *order_cols, "digest"),
        partition_cols,
        order_cols,
    )
    lead_time = negated_micros - F.col("next_error")
    return (
        series.running({}, {"next_error": F.when(error_flag, negated_micros)})
        .filter(~error_flag & (lead_time <= horizon))
        .groupBy("service", "digest")
        .agg(
            F.count("*").alias("followed_logs"),
            (F.avg(lead_time) / SECOND).alias("mean_lead_seconds"),
        )
    )
