"""Arrival delay and clock skew reports that compare ingestion time with event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, HOUR, MINUTE, SECOND, elapsed

DELAY_BOUNDS = {"1m": MINUTE, "10m": 10 * MINUTE, "1h": HOUR, "1d": DAY}

# A log cannot arrive before it is written, and shippers do not buffer logs for more than a week. Delays outside
# these bounds indicate clock skew on the host.
MAX_LEAD = MINUTE
MAX_DELAY = 7 * DAY


def profile_arrival_delays(clean_df: DataFrame) -> DataFrame:
    """Return the fraction of each service's logs arriving within each of ``DELAY_BOUNDS``, and the maximum delay.

    Logs from skewed clocks are counted separately because their delays are not meaningful.
    """
    delay = elapsed("timestamp", "received_at")
    valid_delay = F.when(delay.between(-MAX_LEAD, MAX_DELAY), delay)
    return (
        clean_df.withColumn("delay", valid_delay)
        .groupBy("service")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(F.isnull("delay")).alias("wrong_clock_logs"),
            *(
                F.try_divide(
                    F.count_if(F.col("delay") <= bound), F.count("delay")
                ).alias(f"within_{name}")
                for name, bound in DELAY_BOUNDS.items()
            ),
            (F.max("delay") / SECOND).alias("max_delay_seconds"),
        )
    )


def audit_clock_skew(clean_df: DataFrame) -> DataFrame:
    """Return hosts with event times too far ahead of or behind arrival, and when the skew was first and last seen."""
    delay = elapsed("timestamp", "received_at")
    is_ahead = delay < -MAX_LEAD
    is_behind = delay > MAX_DELAY
    skewed_received_at = F.when(is_ahead | is_behind, F.col("received_at"))
    return (
        clean_df.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_ahead).alias("ahead_logs"),
            F.count_if(is_behind).alias("behind_logs"),
            F.min(skewed_received_at).alias("first_wrong_at"),
            F.max(skewed_received_at).alias("last_wrong_at"),
        )
        .filter(F.isnotnull("first_wrong_at"))
    )
