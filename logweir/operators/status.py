"""Human-readable labels for HTTP status codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.fields import log_counts
from logweir.operators.joins import broadcast_if_small
from logweir.schema import SLICE_KEYS, STATUS_LABELS
from logweir.session import create_local_df


def build_default_lookup(spark: SparkSession) -> DataFrame:
    """Build a ``statusCode`` to ``statusLabel`` lookup table for the most common codes."""
    return create_local_df(
        spark, STATUS_LABELS.items(), "statusCode int, statusLabel string"
    )


def label_status(
    logs: DataFrame,
    lookup: DataFrame | None = None,
    how: str = "inner",
    *,
    broadcast: bool = True
) -> DataFrame:
    """Add ``statusLabel`` from the lookup table. Unmatched logs are dropped unless ``how`` is ``left``.

    Most logs share one status code, so a shuffle on this join key is heavily skewed. The lookup table is
    therefore broadcast if it passes a size check. With ``broadcast=False``, Spark chooses the join strategy.
    """
    if lookup is None:
        lookup = build_default_lookup(logs.sparkSession)
    labels = lookup.select("statusCode", "statusLabel")
    labelled = logs.join(
        broadcast_if_small(labels) if broadcast else labels, "statusCode", how
    )
    return labelled.select(*logs.columns, "statusLabel")


def compute_status_breakdown(clean_logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count logs and errors per slice and status code, with each code's share. Unmatched codes get a null label."""
    counts = clean_logs.groupBy(*SLICE_KEYS, "statusCode").agg(*log_counts())
    share = F.col("logs") / F.sum("logs").over(Window.partitionBy(*SLICE_KEYS))
    labelled = label_status(counts, lookup, "left", broadcast=False)
    return labelled.select(
        *SLICE_KEYS, "statusCode", "statusLabel", "logs", "errors", share.alias("share")
    )
