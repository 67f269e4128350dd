"""Join logs to reported incidents to measure impact and anomaly detection performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import SECOND, elapsed
from logweir.functions.fields import is_error, log_counts
from logweir.operators.anomalies import is_anomaly
from logweir.operators.joins import as_lookup, broadcast_if_small
from logweir.operators.ranking import get_top_n_per_group
from logweir.session import materialize

SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
ERROR_ATTRIBUTES = ("env", "host", "statusCode")


def join_incidents(
    clean_df: DataFrame, incidents_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each log to every matching incident, adding ``incident_id``.

    Logs match on service and a timestamp in ``[started_at, ended_at)``. Open incidents have no upper bound.
    """
    periods_df = incidents_df.select(
        "incident_id", F.col("service").alias("reported"), "started_at", "ended_at"
    )
    join_condition = (
        (F.col("service") == F.col("reported"))
        & (F.col("timestamp") >= F.col("started_at"))
        & is_before_incident_end(F.col("timestamp"))
    )
    return clean_df.join(broadcast_if_small(periods_df), join_condition, how).select(
        *clean_df.columns, "incident_id"
    )


def is_before_incident_end(timestamp: Column) -> Column:
    """Return whether ``timestamp`` is before the incident's end. Always true for an open incident."""
    return F.col("ended_at").isNull() | (timestamp < F.col("ended_at"))


def compute_incident_impact(clean_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Compute each incident's log, error and failing host counts, mean response time and first error time."""
    impact_df = (
        join_incidents(clean_df, incidents_df)
        .groupBy("incident_id")
        .agg(
            *log_counts(),
            F.count_distinct(F.when(is_error(), F.col("host"))).alias("error_hosts"),
            F.avg("responseTime").alias("mean_rt"),
            F.min(F.when(is_error(), F.col("timestamp"))).alias("first_error_at"),
        )
    )
    all_incidents_df = incidents_df.select("incident_id", "service").join(
        impact_df, "incident_id", "left"
    )
    return all_incidents_df.fillna(0, ["logs", "errors", "error_hosts"])


def compute_detection_delays(
    scored_df: DataFrame, incidents_df: DataFrame
) -> DataFrame:
    """Compute each incident's anomaly count and the delay from its reported start to its first anomaly."""
    detections_df = (
        join_incidents(scored_df.filter(is_anomaly()), incidents_df)
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("anomalies"),
            F.min("timestamp").alias("first_anomaly_at"),
        )
    )
    return (
        incidents_df.select("incident_id", "service", "started_at")
        .join(detections_df, "incident_id", "left")
        .fillna(0, ["anomalies"])
        .withColumn("delay_seconds", elapsed("started_at", "first_anomaly_at") / SECOND)
    )


def rank_error_attributes(
    clean_df: DataFrame,
    incidents_df: DataFrame,
    attributes: Sequence[str] = ERROR_ATTRIBUTES,
    top_n: int = 3,
    min_errors: int = 3,
) -> DataFrame:
    """Return the values of ``attributes`` that are most overrepresented in each incident's errors.

    Values are ranked by their ``share`` of the incident's errors minus their ``usual_share`` of all the service's
    errors. A value needs at least ``min_errors`` errors in the incident to qualify.
    """
    errors_df = clean_df.filter(is_error())

    def compute_shares(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        attribute_cols = [
            F.col(attribute).cast("string").alias(attribute) for attribute in attributes
        ]
        unpivoted_df = df.unpivot(group_cols, attribute_cols, "trait", "value")
        counts_df = materialize(
            unpivoted_df.groupBy(*group_cols, "trait", "value").count()
        )
        totals_df = as_lookup(
            counts_df.groupBy(*group_cols, "trait").agg(F.sum("count").alias("total"))
        )
        return counts_df.join(totals_df, [*group_cols, "trait"]).withColumn(
            "share", F.col("count") / F.col("total")
        )

    baseline_df = compute_shares(errors_df, ["service"]).select(
        "service", "trait", "value", F.col("share").alias("usual_share")
    )
    excess_share = F.col("share") - F.col("usual_share")
    candidates_df = (
        compute_shares(
            join_incidents(errors_df, incidents_df), ["incident_id", "service"]
        )
        .join(baseline_df, ["service", "trait", "value"])
        .filter((F.col("count") >= min_errors) & (excess_share > 0))
    )
    ranked_df = get_top_n_per_group(
        candidates_df,
        ["incident_id"],
        [excess_share.desc(), F.asc("trait"), F.asc("value")],
        top_n,
    )
    return ranked_df.select(
        "incident_id",
        "position",
        "service",
        "trait",
        "value",
        F.col("count").alias("errors"),
        "share",
        "usual_share",
    )


def sweep_thresholds(
    scored_df: DataFrame,
    incidents_df: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count alerts, alerts within an incident and incidents with an alert for each z-score threshold.

    The logs are scored once. Each alert and each incident is reduced to its maximum absolute z-score, and
    the counts for all thresholds are computed from those in a single aggregation.
    """
    alerts_df = scored_df.select(
        "log_id", "service", "timestamp", F.abs("z_score").alias("strength")
    )
    max_scores_df = (
        join_incidents(
            alerts_df.filter(F.col("strength") > min(thresholds)), incidents_df, "left"
        )
        .withColumn("covered", F.col("incident_id").isNotNull())
        .groupingSets([["log_id"], ["incident_id"]], "log_id", "incident_id")
        .agg(F.max("strength").alias("strength"), F.bool_or("covered").alias("covered"))
    )

    def count_at_threshold(threshold: float) -> Column:
        exceeds_threshold = F.col("strength") > threshold
        is_flagged = exceeds_threshold & F.col("log_id").isNotNull()
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & F.col("covered")).alias("flagged_in_incident"),
            F.count_if(exceeds_threshold & F.col("incident_id").isNotNull()).alias(
                "incidents_caught"
            ),
        )

    return max_scores_df.agg(
        F.array(*map(count_at_threshold, thresholds)).alias("sweep")
    ).select(F.inline("sweep"))
