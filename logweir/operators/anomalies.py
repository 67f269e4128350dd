"""Anomaly and spike detection, comparing each value with the preceding rows in its series."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.clock import hour_start
from logweir.functions.fields import log_counts
from logweir.functions.numbers import as_flag, percentage
from logweir.operators.series import with_window_columns
from logweir.schema import SLICE_KEYS


@dataclass(frozen=True)
class RollingRule:
    """Rolling window size and thresholds for detecting anomalies and spikes.

    An anomaly is more than ``threshold`` sample standard deviations from the mean of itself and up to
    ``preceding`` earlier values. A spike exceeds the previous value by more than ``spike_rise`` times that
    value. A null value, zero variance or a previous value of zero leaves the affected flag unset.
    """

    preceding: int = 20
    threshold: float = 3.0
    spike_rise: float = 0.5

    def __post_init__(self):
        if self.preceding < 1:
            raise ValueError("A baseline needs at least one preceding row.")
        # The baseline includes the current value, which bounds its z-score.
        max_z = self.preceding / math.sqrt(self.preceding + 1)
        if not 0 < self.threshold < max_z:
            raise ValueError(
                f"With {self.preceding} preceding rows the threshold must be between 0 and {max_z:.3f}."
            )

    def baseline(self, metric_col: str, window: WindowSpec) -> dict[str, Column]:
        """Return the window expressions for ``mean_rt``, ``std_rt`` and ``prev_rt``."""
        rolling_window = window.rowsBetween(-self.preceding, Window.currentRow)
        return {
            "mean_rt": F.avg(metric_col).over(rolling_window),
            "std_rt": F.stddev_samp(metric_col).over(rolling_window),
            "prev_rt": F.lag(metric_col).over(window),
        }

    def verdicts(self, metric_col: str) -> list[Column | str]:
        """Return the baseline columns plus the derived ``z_score``, ``delta``, ``is_anomaly`` and ``is_spike``."""
        value = F.col(metric_col)
        z_score = F.try_divide(value - F.col("mean_rt"), "std_rt")
        delta = F.try_divide(value - F.col("prev_rt"), "prev_rt")
        return [
            "mean_rt",
            "std_rt",
            z_score.alias("z_score"),
            as_flag(F.abs(z_score) > self.threshold).alias("is_anomaly"),
            "prev_rt",
            delta.alias("delta"),
            as_flag(delta > self.spike_rise).alias("is_spike"),
        ]


DEFAULT_RULE = RollingRule()


def score_logs(
    logs_df: DataFrame,
    time_col: str = "timestamp",
    metric_col: str = "responseTime",
    *,
    tie_breakers: Sequence[str] | None = None,
    keys: Sequence[str] = SLICE_KEYS,
    rule: RollingRule = DEFAULT_RULE,
) -> DataFrame:
    """Add the rule's anomaly and spike columns to every log. Both detectors share one shuffle and one sort.

    ``tie_breakers`` order logs with equal timestamps and default to ``log_id``, or the metric if that is absent.
    A large run of identical logs can only be split across tasks if the last tie-breaker is unique per row.
    """
    if tie_breakers is None:
        tie_breakers = ["log_id" if "log_id" in logs_df.columns else metric_col]
    baseline_df = with_window_columns(
        logs_df,
        keys,
        [time_col, *tie_breakers],
        lambda window: rule.baseline(metric_col, window),
        before=rule.preceding,
    )
    return baseline_df.select(*logs_df.columns, *rule.verdicts(metric_col))


def is_anomaly() -> Column:
    """Return a predicate matching scored logs flagged as anomalies."""
    return F.col("is_anomaly") == 1


def is_spike() -> Column:
    """Return a predicate matching scored logs flagged as spikes."""
    return F.col("is_spike") == 1


def error_rate_anomalies(
    clean_df: DataFrame, rule: RollingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the hours in which a slice's error rate is anomalous relative to its recent non-empty hours."""
    hourly_df = (
        clean_df.groupBy(*SLICE_KEYS, hour_start("timestamp").alias("hour_start"))
        .agg(*log_counts())
        .withColumn("error_pct", percentage("errors", "logs"))
    )
    # Each slice has one row per hour regardless of traffic, so a plain window is safe from skew.
    baseline = rule.baseline(
        "error_pct", Window.partitionBy(*SLICE_KEYS).orderBy("hour_start")
    )
    base_cols = [*SLICE_KEYS, "hour_start", "logs", "error_pct"]
    return (
        hourly_df.withColumns(baseline)
        .select(*base_cols, *rule.verdicts("error_pct"))
        .filter(is_anomaly())
        .select(
            *base_cols,
            F.col("mean_rt").alias("mean_pct"),
            F.col("std_rt").alias("std_pct"),
            "z_score",
        )
    )
