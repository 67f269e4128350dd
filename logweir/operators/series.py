"""Window functions over series that are too large for a single task.

``Window.partitionBy("service", "env")`` sends all logs of a high-volume service to one task. This module splits
the rows into evenly sized chunks (see :mod:`logweir.operators.chunking`) and runs one task per chunk, with
results identical to those of a regular window:

* Bounded frames (:func:`with_window_columns`) replicate the rows adjacent to each chunk boundary.
* Unbounded frames (:meth:`ChunkedSeries.running`) carry over the aggregates of the preceding chunks.

Rows are shuffled once. The input is sampled first, so it must be deterministic across reads.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.operators.chunking import (
    CHUNK,
    OWNER_CHUNK,
    ChunkBoundaries,
    find_chunk_boundaries,
)
from logweir.operators.joins import broadcast_if_small, join_null_safe

# Conservative estimate of the broadcast size of one carry-over value.
_CARRIED_BYTES = 128


@dataclass(frozen=True)
class ChunkedSeries:
    """Rows tagged with a chunk ID in ``CHUNK``. Chunk IDs are non-decreasing within a series."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: ChunkBoundaries

    @property
    def chunks(self) -> int:
        """The number of chunks."""
        return self.cuts.chunks

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one series within one chunk."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)

    @property
    def across_chunks(self) -> WindowSpec:
        """The window over an entire series, for DataFrames with one summary row per series and chunk."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK)

    def shuffled(self) -> DataFrame:
        """Repartition the rows by chunk ID so that :attr:`window` needs no additional shuffle."""
        return (
            self.rows.repartitionById(self.chunks, CHUNK)
            if self.chunks > 1
            else self.rows
        )

    def join_carried(
        self, df: DataFrame, summaries: DataFrame, carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Evaluate the ``carry_exprs`` window expressions on the chunk summaries and join the results to ``df``.

        The new columns are null for single-chunk series. Values must be fixed-width: numbers, timestamps or
        structs of those.
        """
        carry_values = (
            summaries.withColumns(
                {
                    **carry_exprs,
                    "_parts": F.count("*").over(Window.partitionBy(*self.keys)),
                }
            )
            .filter(F.col("_parts") > 1)
            .select(*self.keys, CHUNK, *carry_exprs)
        )
        # Each boundary splits at most one series and contains its keys, so it contributes at most two rows.
        size_bytes = 2 * sum(
            len(start.encode()) + _CARRIED_BYTES * len(carry_exprs)
            for start in self.cuts.starts
        )
        return join_null_safe(
            df,
            broadcast_if_small(carry_values, size_bytes),
            [*self.keys, CHUNK],
            "left",
        )

    def running(
        self, sums: Mapping[str, Column], maxima: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add cumulative sums and maxima per series, up to and including the current row."""
        agg_exprs = {name: F.sum(value) for name, value in sums.items()}
        agg_exprs |= {name: F.max(value) for name, value in (maxima or {}).items()}
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_chunk = self.shuffled().withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        if self.chunks == 1:
            return within_chunk.drop(CHUNK)

        summaries = self.rows.groupBy(*self.keys, CHUNK).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        preceding_window = self.across_chunks.rowsBetween(Window.unboundedPreceding, -1)
        carry_exprs, combined_exprs = {}, {}
        for name in agg_exprs:
            agg_fn, combine_fn = (
                (F.sum, _add_ignoring_nulls) if name in sums else (F.max, F.greatest)
            )
            carry_exprs[f"_earlier_{name}"] = agg_fn(name).over(preceding_window)
            combined_exprs[name] = combine_fn(name, f"_earlier_{name}")
        return (
            self.join_carried(within_chunk, summaries, carry_exprs)
            .withColumns(combined_exprs)
            .drop(CHUNK, *carry_exprs)
        )


def split_series(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> ChunkedSeries:
    """Split the series identified by ``keys`` into chunks, ordered by ``order_by`` (ascending, nulls first).

    The last ``order_by`` column should uniquely identify a row.
    """
    boundaries = find_chunk_boundaries(df, [*keys, *order_by])
    return ChunkedSeries(boundaries.assign(df), keys, order_by, boundaries)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows."""
    boundaries = find_chunk_boundaries(df, [*keys, *order_by], before, after)
    if boundaries.chunks == 1:
        return df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )
    series = ChunkedSeries(
        boundaries.assign_overlapping(df), keys, order_by, boundaries
    )
    windowed = series.shuffled().withColumns(build_columns(series.window))
    return windowed.filter(F.col(OWNER_CHUNK) == F.col(CHUNK)).drop(OWNER_CHUNK, CHUNK)


def _add_ignoring_nulls(left: str, right: str) -> Column:
    """Add two columns, ignoring nulls as the ``sum`` aggregate does."""
    return F.coalesce(F.col(left) + F.col(right), left, right)
