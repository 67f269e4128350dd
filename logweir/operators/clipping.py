"""Sigma clipping: iteratively remove each group's outliers until none remain.

Heavy-tailed data needs dozens of iterations, too many to scan the logs for each. The retained values always form
an interval, so one scan aggregates each group into a histogram, and iterations run on that histogram while the
clipping bounds fall between bins. When a bound falls inside a bin, the next scan applies it. That scan also
uses an estimate of the final bounds to collapse the expected inliers into one bin and bin the tails at a higher
resolution. Every scan advances each group by at least one iteration; two or three scans usually converge.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.moments import moments
from logweir.operators.joins import broadcast_if_small, join_null_safe, size_in_bytes
from logweir.schema import SLICE_KEYS
from logweir.session import materialize_with_metrics

# Number of bins per factor of e in the distance from a group's centre. These bound the histogram size.
_INITIAL_RESOLUTION = 256
_TAIL_RESOLUTION = 2**17

# Per-group state before the first scan. Values between lowest and highest are retained, and those within radius
# of centre are expected never to be clipped.
_INITIAL_STATE = {
    "measured": 0,
    "rounds": 0,
    "lowest": float("-inf"),
    "highest": float("inf"),
    "centre": 0.0,
    "radius": 1.0,
}
_STATE_SCHEMA = (
    "measured bigint, rounds int, lowest double, highest double, centre double, radius double, "
    "settled boolean, kept bigint, mean_rt double, std_rt double, max_rt double"
)


def sigma_clip(
    measured_df: DataFrame, sigmas: float = 3.0, keys: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Sigma-clip response times per group, returning input and inlier counts, ``rounds`` and inlier statistics."""
    if sigmas < 1:
        raise ValueError("With sigmas below 1 a step could remove every value.")
    value = F.col("responseTime")
    values_df = measured_df.where(value.isNotNull()).select(*keys, value)
    schema = StructType(
        [*values_df.select(*keys).schema, *StructType.fromDDL(_STATE_SCHEMA)]
    )
    scaled_offset = (value - F.col("centre")) / F.col("radius")
    signed_log_distance = F.signum(scaled_offset) * F.log(
        F.greatest(F.abs(scaled_offset), F.lit(1.0))
    )

    def clip_group(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            histogram_pdf[list(keys)]
            .head(1)
            .assign(**_clip_histogram(histogram_pdf, sigmas))
        )

    active_df = values_df.withColumns(
        {name: F.lit(initial_value) for name, initial_value in _INITIAL_STATE.items()}
    )
    resolution, result_df = _INITIAL_RESOLUTION, None
    while True:
        state_df = (
            active_df.where(value.between(F.col("lowest"), F.col("highest")))
            .groupBy(*keys, *_INITIAL_STATE, F.floor(signed_log_distance * resolution))
            .agg(
                moments("responseTime").alias("cell"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
            .select(*keys, *_INITIAL_STATE, "cell.*", "low", "high")
            .groupBy(*keys)
            .applyInPandas(clip_group, schema)
        )
        state_df, metrics = materialize_with_metrics(
            state_df,
            size=size_in_bytes(state_df),
            unsettled=F.count_if(~F.col("settled")),
        )
        converged_df = state_df.where("settled")
        result_df = (
            converged_df if result_df is None else result_df.unionByName(converged_df)
        )
        if not metrics["unsettled"]:
            return result_df.select(
                *keys, "measured", "kept", "rounds", "mean_rt", "std_rt", "max_rt"
            )
        active_df = join_null_safe(
            values_df,
            broadcast_if_small(state_df.where(~F.col("settled")), metrics["size"]),
            keys,
        )
        resolution = _TAIL_RESOLUTION


def _clip_histogram(histogram_pdf: pd.DataFrame, sigmas: float) -> dict:
    """Run exact clipping iterations on one group's histogram until it converges or a bound falls inside a bin."""
    state = {name: histogram_pdf[name].iloc[0] for name in _INITIAL_STATE}
    bins = histogram_pdf[["n", "mean", "squares", "low", "high"]].to_records(
        index=False
    )
    state["measured"] = state["measured"] or bins["n"].sum()
    while True:
        n, mean, std = _compute_statistics(bins)
        lower_bound = mean - sigmas * std
        upper_bound = mean + sigmas * std
        is_inside = (bins["low"] >= lower_bound) & (bins["high"] <= upper_bound)
        is_outside = (bins["high"] < lower_bound) | (bins["low"] > upper_bound)
        if is_inside.all():
            break
        state["rounds"] += 1
        state["lowest"], state["highest"] = max(state["lowest"], lower_bound), min(
            state["highest"], upper_bound
        )
        if not (is_inside | is_outside).all():
            state["centre"], state["radius"] = _estimate_inlier_range(bins, sigmas)
            break
        bins = bins[is_inside]
    return state | {
        "settled": is_inside.all(),
        "kept": n,
        "mean_rt": mean,
        "std_rt": std if n > 1 else None,
        "max_rt": bins["high"].max(),
    }


def _estimate_inlier_range(bins: np.ndarray, sigmas: float) -> tuple[float, float]:
    """Estimate the centre and radius of the likely inliers by clipping whole bins by their means."""
    initial_std = _compute_statistics(bins)[2]
    while True:
        _, mean, std = _compute_statistics(bins)
        is_inlier = np.abs(bins["mean"] - mean) <= sigmas * std
        if is_inlier.all():
            return mean, max(0.9 * sigmas * std, 1e-6 * initial_std)
        bins = bins[is_inlier]


def _compute_statistics(bins: np.ndarray) -> tuple[int, float, float]:
    """Return the count, mean and sample standard deviation of the values in the bins."""
    n = bins["n"].sum()
    mean = (
        bins["mean"][0]
        if len(bins) == 1
        else np.average(bins["mean"], weights=bins["n"])
    )
    sum_squared_deviations = (
        bins["squares"] + bins["n"] * (bins["mean"] - mean) ** 2
    ).sum()
    return n, mean, np.sqrt(sum_squared_deviations / max(n - 1, 1))
