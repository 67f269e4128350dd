"""Change point detection for sustained response time shifts, which a rolling baseline absorbs within a few requests."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, time_bucket, time_bucket_start

_TIE_TOLERANCE = 1e-12


def find_stable_periods(
    clean_df: DataFrame, min_hours: int = 6, min_reduction: float = 3.0
) -> DataFrame:
    """Split each service's hourly mean of ``log(responseTime)`` into stable periods using binary segmentation.

    A split must leave at least ``min_hours`` points on each side and reduce the squared error by more than
    ``min_reduction``. Logs are first aggregated to one point per hour, so the length of the series in each
    task depends on the time range rather than the log volume.
    """

    def segment_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        series_pdf = series_pdf.sort_values("hour")
        service = series_pdf["service"].iloc[0]
        hours = series_pdf["hour"].to_numpy()
        points = series_pdf["point"].to_numpy()
        return pd.DataFrame(
            (
                service,
                hours[start],
                hours[stop - 1],
                stop - start,
                points[start:stop].mean(),
            )
            for start, stop in _find_segments(points, min_hours, min_reduction)
        )

    return (
        clean_df.where(F.col("responseTime") > 0)
        .groupBy("service", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(F.avg(F.log("responseTime")).alias("point"))
        .groupBy("service")
        .applyInPandas(
            segment_series,
            "service string, first bigint, last bigint, hours bigint, mean double",
        )
        .select(
            "service",
            time_bucket_start("first", HOUR).alias("first_hour"),
            time_bucket_start("last", HOUR).alias("last_hour"),
            "hours",
            F.exp("mean").alias("typical_rt"),
        )
    )


def _find_segments(
    points: np.ndarray, min_size: int, min_reduction: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and stop index of each segment that has no further qualifying split."""
    pending = [(0, len(points))]
    while pending:
        start, stop = pending.pop()
        split_index = _find_best_split(points[start:stop], min_size, min_reduction)
        if split_index is None:
            yield start, stop
        else:
            pending += [(start, start + split_index), (start + split_index, stop)]


def _find_best_split(
    points: np.ndarray, min_size: int, min_reduction: float
) -> int | None:
    """Return the split index that most reduces squared error (the earliest on ties), or None if none qualifies."""
    size = len(points)
    left_sizes = np.arange(min_size, size - min_size + 1)
    reductions = (
        np.cumsum(points - points.mean())[left_sizes - 1] ** 2
        * size
        / (left_sizes * (size - left_sizes))
    )
    best = reductions.max(initial=0.0)
    return (
        int(left_sizes[np.argmax(reductions >= best * (1 - _TIE_TOLERANCE))])
        if best > min_reduction
        else None
    )
