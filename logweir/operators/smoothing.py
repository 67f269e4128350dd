"""Exponentially weighted moving averages (EWMA) over series of any length.

The EWMA follows the linear recurrence ``y[i] = decay * y[i - 1] + gain``. Consecutive steps compose into one
step of the same form, so each chunk of a series is reduced to a single step. A prefix scan over those steps
gives each chunk's initial value, and all chunks are then evaluated in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from logweir.operators.chunking import CHUNK
from logweir.operators.series import ChunkedSeries, split_series
from logweir.schema import SLICE_KEYS


def add_ewma(
    logs: DataFrame,
    alpha: float = 0.1,
    keys: Sequence[str] = SLICE_KEYS,
    order_by: Sequence[str] = ("timestamp", "log_id"),
) -> DataFrame:
    """Add ``smoothed_rt``, the EWMA of response time with smoothing factor ``alpha``.

    Logs with a null response time are dropped. Each series is initialized to its first value and never resets.
    """
    value = F.col("responseTime")
    series = split_series(logs.filter(value.isNotNull()), keys, order_by)
    df = series.shuffled().withColumn("_opens", F.row_number().over(series.window) == 1)
    initial_value = value
    if series.chunks > 1:
        carry_exprs = {"_carried": F.lag("closing").over(series.across_chunks)}
        df = series.join_carried(
            df, _compute_chunk_end_values(series, alpha), carry_exprs
        )
        initial_value = F.coalesce(
            alpha * value + (1 - alpha) * F.col("_carried"), value
        )
    return _apply_recurrence(
        df.sortWithinPartitions(*keys, CHUNK, *order_by),
        logs.columns,
        decay=F.when(F.col("_opens"), 0.0).otherwise(1 - alpha),
        goal=F.when(F.col("_opens"), initial_value).otherwise(value),
        name="smoothed_rt",
    )


def _compute_chunk_end_values(series: ChunkedSeries, alpha: float) -> DataFrame:
    """Compute the EWMA at the end of each chunk of each series."""
    chunk_keys = [*series.keys, CHUNK]
    value = F.col("responseTime")
    row_number = F.col("place")
    chunk_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coefficients = (
        series.shuffled()
        .withColumns(
            {
                "place": F.row_number().over(series.window),
                "size": F.count("*").over(chunk_window),
            }
        )
        .groupBy(*chunk_keys)
        .agg(
            F.pow(F.lit(1 - alpha), F.count("*")).alias("decay"),
            F.sum(
                alpha * value * F.pow(F.lit(1 - alpha), F.col("size") - row_number)
            ).alias("gain"),
            F.max(F.when(row_number == 1, value)).alias("first"),
        )
        .withColumn("opens", F.row_number().over(series.across_chunks) == 1)
    )
    is_first_chunk = F.col("opens")
    decay = F.col("decay")
    gain = F.col("gain")
    return _apply_recurrence(
        coefficients.sortWithinPartitions(*chunk_keys),
        chunk_keys,
        decay=F.when(is_first_chunk, 0.0).otherwise(decay),
        goal=F.when(is_first_chunk, gain + decay * F.col("first")).otherwise(
            gain / (1 - decay)
        ),
        name="closing",
    )


def _apply_recurrence(
    sorted_df: DataFrame, columns: Sequence[str], decay: Column, goal: Column, name: str
) -> DataFrame:
    """Evaluate ``y[i] = decay * y[i - 1] + (1 - decay) * goal`` per partition. A decay of 0 resets the state."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = 0.0
        for batch in filter(len, batches):
            values = _solve_recurrence(
                batch["_decay"].to_numpy(), batch["_goal"].to_numpy(), previous
            )
            previous = values[-1]
            yield batch.select(columns).append_column(name, pa.array(values))

    schema = StructType(
        [*sorted_df.select(*columns).schema, StructField(name, DoubleType())]
    )
    return sorted_df.select(
        *columns, decay.alias("_decay"), goal.alias("_goal")
    ).mapInArrow(process_batches, schema)


def _solve_recurrence(
    decay: np.ndarray, goal: np.ndarray, previous: float
) -> np.ndarray:
    """Solve the recurrence by recursive doubling.

    Operating on residuals from ``goal`` avoids floating-point drift in a constant series.
    """
    cumulative_decay = decay.copy()
    residual = -decay * np.diff(goal, prepend=previous)
    stride = 1
    while stride < len(goal):
        residual[stride:] += cumulative_decay[stride:] * residual[:-stride]
        cumulative_decay[stride:] = (
            cumulative_decay[stride:] * cumulative_decay[:-stride]
        )
        stride *= 2
    return goal + residual
