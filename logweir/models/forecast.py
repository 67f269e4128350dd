"""Next-day forecast of hourly log volume per service."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, HOUR, time_bucket, time_bucket_start

_NEIGHBOURING_HOURS = (0, 1, 2, 3)
_FOLDS = 8

# Hyperbolic decay: a day this old has half the weight of the latest day, one twice as old a third, and so on.
_HALF_WEIGHT_DAYS = 14

# Pseudo-count (in logs) added to daily totals. Smaller totals give an unreliable weekend-to-weekday ratio.
_HALF_LIFE_DAYS = 24


@dataclass(frozen=True)
class History:
    """The inclusive training range, as UTC day bucket numbers. The forecast covers the day after ``last_day``."""

    first_day: int
    last_day: int

    @classmethod
    def of(cls, collected_df: DataFrame) -> "History":
        """Return the range of ingestion days. Event timestamps are not used because source clocks can be wrong."""
        day = time_bucket("received_at", DAY)
        return cls(*collected_df.agg(F.min(day), F.max(day)).fillna(0).first())


def forecast_traffic(clean_df: DataFrame, history: History) -> DataFrame:
    """Return ``forecast_logs`` for each service and hour of the day after ``history``.

    The forecast is the median of past counts around that hour, weighted by recency and rescaled between weekends
    and weekdays. The median is robust to bursts and outages. The number of neighbouring hours is chosen per
    service by cross-validation over the days: many for sparse or smooth traffic, none for a nightly job.
    """
    days = np.arange(history.first_day, history.last_day + 1)
    hours = np.arange(days[0] * 24, (days[-1] + 1) * 24)

    def forecast_service(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = (
            pdf.set_index("hour")["count"]
            .reindex(hours, fill_value=0)
            .to_numpy()
            .reshape(-1, 24)
        )
        return pd.DataFrame(
            {
                "service": pdf["service"].iloc[0],
                "hour": hours[-24:] + 24,
                "forecast_logs": _forecast_next_day(counts, days),
            }
        )

    return (
        _hourly_counts(clean_df)
        .groupBy("service")
        .applyInPandas(
            forecast_service, "service string, hour bigint, forecast_logs double"
        )
        .select(
            "service",
            time_bucket_start("hour", HOUR).alias("hour_start"),
            "forecast_logs",
        )
    )


def with_actuals(forecast_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Add the observed log count, ``actual_logs``, to each forecast row."""
    actuals_df = _hourly_counts(clean_df).withColumn(
        "hour_start", time_bucket_start("hour", HOUR)
    )
    return forecast_df.join(actuals_df, ["service", "hour_start"], "left").select(
        "service",
        "hour_start",
        F.coalesce("count", F.lit(0)).alias("actual_logs"),
        "forecast_logs",
    )


def _hourly_counts(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy(
        "service", time_bucket("timestamp", HOUR).alias("hour")
    ).count()


def _forecast_next_day(counts: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Forecast the 24 hourly counts of the day after ``days`` from a matrix of shape ``(len(days), 24)``."""
    same_type = _is_weekend(days) == _is_weekend(days[-1] + 1)
    if same_type.any() and not same_type.all():
        totals = counts.sum(axis=1) + _HALF_LIFE_DAYS
        counts = (
            counts
            * np.where(
                same_type,
                1.0,
                np.median(totals[same_type]) / np.median(totals[~same_type]),
            )[:, None]
        )

    weights = 1 / (1 + (days[-1] - days) / _HALF_WEIGHT_DAYS)
    folds = [days % _FOLDS == fold for fold in np.unique(days % _FOLDS)]

    def compute_cv_error(radius: int) -> float:
        errors = (
            (
                mask,
                np.abs(
                    _median_daily_profile(counts[~mask], weights[~mask], radius)
                    - counts[mask]
                ),
            )
            for mask in folds
        )
        return sum(weights[mask] @ error.sum(axis=1) for mask, error in errors)

    return _median_daily_profile(
        counts,
        weights,
        min(_NEIGHBOURING_HOURS, key=compute_cv_error) if len(counts) > 1 else 0,
    )


def _median_daily_profile(
    counts: np.ndarray, weights: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each hour, the weighted median of all days' counts within ``radius`` hours of it."""
    samples = np.vstack(
        [np.roll(counts, shift, axis=1) for shift in range(-radius, radius + 1)]
    )
    weights = np.tile(weights, 2 * radius + 1)
    return np.array(
        [_weighted_median(hour_samples, weights) for hour_samples in samples.T]
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    return np.interp(weights.sum() / 2, midpoints, values[order])


def _is_weekend(day: np.ndarray) -> np.ndarray:
    return ~np.is_busday(day.astype("datetime64[D]"))
