"""Anomalies against all of the previous day, for series whose last 20 rows span only moments.

A time-range frame would put a whole series in one task and add up a day of rows for each row. Instead:

1. Hourly summaries prove nearly all logs normal. Only the remaining *suspects* need an exact baseline.
2. A baseline is the end of one calendar day and the start of the next. Each suspect drops a *probe* into the
   ordered logs at either end of its baseline, and running summaries tell each probe what lies on its side.

Summaries are merged and never subtracted, so an outlier that has left a baseline leaves no rounding error
behind. For a baseline of another length, "day" stands for a period of that length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, add_duration, time_bucket
from logweir.functions.moments import merge_moments, moments
from logweir.operators.joins import as_lookup, join_null_safe
from logweir.operators.series import ChunkedSeries, split_series
from logweir.schema import SLICE_KEYS
from logweir.session import materialize

# Probes sort before the logs of the same instant: a baseline includes its first instant, not its last.
_OPENING, _CLOSING, _LOG = 0, 1, 2
_ROUNDING_MARGIN = 0.999


def detect_trailing_anomalies(
    clean: DataFrame,
    hours: int = 24,
    threshold: float = 3.0,
    min_logs: int = 10,
    keys: Sequence[str] = SLICE_KEYS,
) -> DataFrame:
    """The logs more than ``threshold`` deviations from the mean of the ``hours`` strictly before them.

    A baseline needs at least ``min_logs`` logs, not all equal.
    """
    if hours < 2:
        raise ValueError("A trailing baseline must cover at least two hours.")
    logs = clean.filter(F.isnotnull("responseTime")).select(
        "log_id", *keys, "timestamp", "responseTime"
    )
    events = _build_logs_and_probes(logs, keys, hours, threshold).withColumn(
        "day", time_bucket("at", hours * HOUR)
    )
    probes = _summarize_probes(
        split_series(events, [*keys, "day"], ["at", "kind", "log_id"])
    )
    return (
        probes.groupBy("log_id", *keys, "responseTime")
        .agg(
            F.max("at").alias("timestamp"),
            F.flatten(F.collect_list("parts")).alias("parts"),
        )
        .select(*logs.columns, F.inline(F.array(merge_moments("parts"))))
        .select(
            *logs.columns,
            F.col("n").alias("baseline_logs"),
            F.col("mean").alias("mean_rt"),
            F.sqrt(F.try_divide("squares", F.col("n") - 1)).alias("std_rt"),
        )
        .withColumn(
            "z_score", F.try_divide(F.col("responseTime") - F.col("mean_rt"), "std_rt")
        )
        .filter((F.col("baseline_logs") >= min_logs) & (F.abs("z_score") > threshold))
    )


def _build_logs_and_probes(
    logs: DataFrame, keys: Sequence[str], hours: int, threshold: float
) -> DataFrame:
    """A row for every log and two more for every suspect, each with its ``kind`` and the instant it is ``at``."""
    placed = logs.withColumn("hour", time_bucket("timestamp", HOUR))
    ranges = as_lookup(_compute_normal_ranges(placed, keys, hours, threshold))
    normal = F.abs(F.col("responseTime") - F.col("centre")) < F.col("radius")
    kinds = F.when(normal, F.lit([_LOG])).otherwise(F.lit([_OPENING, _CLOSING, _LOG]))
    at = F.when(
        F.col("kind") == _OPENING, add_duration("timestamp", -hours * HOUR)
    ).otherwise(F.col("timestamp"))
    return (
        join_null_safe(placed, ranges, [*keys, "hour"])
        .withColumn("kind", F.explode(kinds))
        .select("log_id", *keys, "responseTime", "kind", at.alias("at"))
    )


def _compute_normal_ranges(
    placed: DataFrame, keys: Sequence[str], hours: int, threshold: float
) -> DataFrame:
    """For each hour, the ``centre`` and ``radius`` of the values that are normal at any instant of it.

    Every such baseline has the same *core* of whole hours, and two partial ones. If those move the mean a
    distance d from the core's, the variance is at least ``(squares + n * d**2) / most``, where ``most`` counts
    the partial hours in full. An anomaly thus lies more than ``threshold * sqrt(that) - d`` from the core's
    mean, and the minimum of this over d is ``sqrt(squares * (threshold**2 / most - 1 / n))``. Leaving the spread
    between the hours out of ``squares`` only narrows the range.
    """
    hourly = (
        placed.groupBy(*keys, "hour")
        .agg(moments("responseTime").alias("part"))
        .select("*", "part.*")
    )
    by_hour = Window.partitionBy(*keys).orderBy("hour")
    core = by_hour.rangeBetween(1 - hours, -1)
    n = F.sum("n").over(core)
    most = F.sum("n").over(by_hour.rangeBetween(-hours, 0))
    slack = F.greatest(threshold**2 / most - 1 / n, F.lit(0.0))
    return hourly.select(
        *keys,
        "hour",
        (F.sum(F.col("n") * F.col("mean")).over(core) / n).alias("centre"),
        F.sqrt(F.sum("squares").over(core) * slack * _ROUNDING_MARGIN).alias("radius"),
    )


def _summarize_probes(series: ChunkedSeries) -> DataFrame:
    """The probes, each with ``parts``: summaries of its day's logs that lie on the baseline's side of it."""
    kind = F.col("kind")
    # Both frames grow from the start of their window; one that shrinks would be added up anew for each row.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    backwards = series.window.orderBy(*map(F.desc, series.order))
    # Looking ahead, the first row of a chunk sees all of it, so it is kept as the chunk's summary.
    measured = materialize(
        series.shuffled()
        .withColumn("value", F.when(kind == _LOG, F.col("responseTime")))
        .withColumns(
            {
                "before": moments("value", series.window.rowsBetween(*so_far)),
                "row": F.row_number().over(series.window),
            }
        )
        .withColumn("after", moments("value", backwards.rowsBetween(*so_far)))
        .filter((kind != _LOG) | (F.col("row") == 1))
    )
    probes = measured.filter(kind != _LOG)
    before = F.array("before")
    after = F.array("after")
    if series.chunks > 1:
        probes = _with_other_chunk_summaries(
            series, probes, measured.filter(F.col("row") == 1)
        )
        before = F.array("before", "earlier")
        after = F.array("after", "later")
    return probes.withColumn("parts", F.when(kind == _OPENING, after).otherwise(before))


def _with_other_chunk_summaries(
    series: ChunkedSeries, probes: DataFrame, first_rows: DataFrame
) -> DataFrame:
    """Add summaries of the ``earlier`` and the ``later`` chunks of each probe's day."""

    def chunks(start: int, end: int) -> Column:
        return F.collect_list("after").over(
            series.across_chunks.rowsBetween(start, end)
        )

    sides = {
        "earlier": chunks(Window.unboundedPreceding, -1),
        "later": chunks(1, Window.unboundedFollowing),
    }
    return series.join_carried(
        probes,
        first_rows.withColumns(sides),
        {name: merge_moments(name) for name in sides},
    )
