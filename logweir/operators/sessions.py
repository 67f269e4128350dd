"""Gap-based sessionization of events.

Events in the same time bucket always share a session when the bucket width equals the maximum gap, so they are
pre-aggregated into one *span* per bucket. A series then has at most one row per bucket regardless of its event
volume, which makes a regular window over the spans safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import add_duration, time_bucket


def build_spans(
    events: DataFrame, keys: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate events per key and time bucket into ``started_at``, ``ended_at`` and any ``agg_exprs``."""
    return (
        events.groupBy(*keys, time_bucket("timestamp", max_gap).alias("_slot"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            *agg_exprs
        )
        .drop("_slot")
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``session_start``. Consecutive spans that overlap or are at most ``max_gap`` apart share a session."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    session_expiry = add_duration(
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        max_gap,
    )
    new_session_start = F.when(F.col("started_at") <= session_expiry, None).otherwise(
        F.col("started_at")
    )
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
