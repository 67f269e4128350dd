"""Range partitioning of a table into chunks of roughly equal size, without a global sort.

Chunk boundaries are sort keys sampled from the rows. A key includes every sort column, down to the row id, so
chunks stay balanced even when the data is skewed towards one service, hour, timestamp or duplicated record.

Because the sample is a subset of the rows, the range from the 20th sampled key before a boundary up to that
boundary contains at least 20 rows. This gives adjacent chunks enough overlap without ranking the input. Sampling
only affects how work is distributed: every row is assigned to a chunk, and results do not depend on the boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampType

from logweir.functions.numbers import as_flag
from logweir.operators.layout import cached

CHUNK = "_chunk"
OWNER_CHUNK = "_home_chunk"

# Session config for rows per chunk. If unset, the size is derived from the input size and cluster parallelism.
CHUNK_ROWS_SETTING = "spark.logweir.chunkRows"

# Every task holds all the boundaries, so cap the chunk count. Larger inputs get larger chunks instead.
MAX_CHUNKS = 16_384

# Up to this many rows, sorting in a single task is faster than computing boundaries.
_MAX_UNCHUNKED_ROWS = 250_000
_MIN_CHUNK_ROWS = 30_000
_TARGET_CHUNK_ROWS = 1_000_000
_SAMPLES_PER_CHUNK = 512
_MAX_SAMPLES = 2**21
_INITIAL_SAMPLE_ONE_IN = 64

_SORT_KEY = "_sort_key"


@dataclass(frozen=True)
class ChunkBoundaries:
    """JSON-encoded start keys for every chunk after the first, and the keys that bound each overlap.

    ``key`` is the sort key expression. Rows between a lead-in key (inclusive) and its boundary are replicated to
    the next chunk. Rows between a boundary and its lead-out key (exclusive) are replicated to the previous chunk.
    """

    key: Column
    key_type: DataType
    starts: Sequence[str] = ()
    lead_ins: Sequence[str] = ()
    lead_outs: Sequence[str] = ()

    @property
    def chunks(self) -> int:
        """The number of chunks."""
        return len(self.starts) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``CHUNK`` column with each row's chunk index."""
        return self._search(rows, CHUNK).drop(_SORT_KEY)

    def assign_overlapping(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every ``CHUNK`` that overlaps it. ``OWNER_CHUNK`` is the chunk that owns the row."""
        key, owner = F.col(_SORT_KEY), F.col(OWNER_CHUNK)
        first = (
            owner - as_flag(key < self._element(self.lead_outs, owner - 1))
            if self.lead_outs
            else owner
        )
        last = (
            owner + as_flag(key >= self._element(self.lead_ins, owner))
            if self.lead_ins
            else owner
        )
        return (
            self._search(rows, OWNER_CHUNK)
            .withColumn(CHUNK, F.explode(F.sequence(first, last)))
            .drop(_SORT_KEY)
        )

    def _search(self, rows: DataFrame, name: str) -> DataFrame:
        """Find each row's chunk by binary search. Each projection computes one bit of the chunk index."""
        key, chunk_index = F.col(_SORT_KEY), F.col(name)
        rows = rows.withColumns({_SORT_KEY: self.key, name: F.lit(0)})
        for bit in reversed(range(len(self.starts).bit_length())):
            midpoints = self.starts[2**bit - 1 :: 2 ** (bit + 1)]
            rows = rows.withColumn(
                name,
                chunk_index * 2 + as_flag(key >= self._element(midpoints, chunk_index)),
            )
        return rows

    def _element(self, keys: Sequence[str], index: Column) -> Column:
        """Return ``keys[index]``, or null if out of bounds. The optimizer constant-folds the JSON into an array."""
        return F.get(
            F.from_json(F.lit(f"[{','.join(keys)}]"), ArrayType(self.key_type)), index
        )


def find_chunk_boundaries(
    rows: DataFrame, columns: Sequence[str], before: int = 0, after: int = 0
) -> ChunkBoundaries:
    """Compute chunk boundaries for ``rows`` ordered by ``columns`` (ascending, nulls first) in one scan of them.

    Each chunk overlaps at least ``before`` preceding rows and ``after`` following rows. The last column is hashed
    for sampling and should be unique; if it is not, the boundaries are still valid but chunks may be skewed.
    """
    spark = rows.sparkSession
    key = _sort_key(rows, columns)
    keys_df = rows.select(key.alias("key"), F.xxhash64(columns[-1]).alias("draw"))
    single_chunk = ChunkBoundaries(key, keys_df.schema["key"].dataType)
    if chunk_rows := spark.conf.get(CHUNK_ROWS_SETTING, None):
        one_in = math.ceil(int(chunk_rows) / _SAMPLES_PER_CHUNK)
        return _select_boundaries_from_sample(
            single_chunk,
            _sample_keys(keys_df, one_in),
            int(chunk_rows) // one_in,
            before,
            after,
        )

    # Estimate the input size from a cached initial sample, then downsample it to suit that size.
    with cached(_sample_keys(keys_df, _INITIAL_SAMPLE_ONE_IN)) as initial_sample_df:
        sample_count = initial_sample_df.count()
        num_chunks = _choose_num_chunks(
            sample_count * _INITIAL_SAMPLE_ONE_IN, spark.sparkContext.defaultParallelism
        )
        if num_chunks == 1:
            return single_chunk
        downsample_factor = math.ceil(
            sample_count / min(num_chunks * _SAMPLES_PER_CHUNK, _MAX_SAMPLES)
        )
        sample_df = _sample_keys(
            initial_sample_df, _INITIAL_SAMPLE_ONE_IN * downsample_factor
        )
        return _select_boundaries_from_sample(
            single_chunk,
            sample_df,
            math.ceil(sample_count / downsample_factor / num_chunks),
            before,
            after,
        )


def _choose_num_chunks(rows: int, cores: int) -> int:
    """Choose a chunk count for an estimated row count, aiming for full waves of moderately sized tasks."""
    if rows <= _MAX_UNCHUNKED_ROWS:
        return 1
    num_waves = max(2, math.ceil(rows / _TARGET_CHUNK_ROWS / cores))
    # The row count is an estimate, so leave headroom below MAX_CHUNKS.
    return min(num_waves * cores, rows // _MIN_CHUNK_ROWS, MAX_CHUNKS * 9 // 10)


def _sample_keys(keys: DataFrame, one_in: int) -> DataFrame:
    """Sample about one in ``one_in`` keys by hash, so the sample is deterministic across task retries."""
    return keys.filter(F.col("draw") % one_in == 0)


def _select_boundaries_from_sample(
    single_chunk: ChunkBoundaries,
    sample_df: DataFrame,
    spacing: int,
    before: int,
    after: int,
) -> ChunkBoundaries:
    """Place a boundary every ``spacing`` distinct sampled keys, or further apart to stay within ``MAX_CHUNKS``.

    At most three keys per boundary are collected to the driver.
    """
    # If the sample is too large for one task, downsample by key hash so it still covers the full key range.
    capped_df = (
        sample_df.select("key")
        .distinct()
        .orderBy(F.xxhash64("key"))
        .limit(2 * _MAX_SAMPLES)
    )
    min_spacing = F.ceil(F.count("*").over(Window.partitionBy(F.lit(0))) / MAX_CHUNKS)
    spaced_df = capped_df.coalesce(1).withColumn(
        "spacing", F.greatest(min_spacing, F.lit(max(spacing, before, after)))
    )
    ranked_df = spaced_df.sortWithinPartitions("key").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    remainders = (
        (F.col("rank") + offset) % F.col("spacing") for offset in (0, before, -after)
    )
    boundary_rows = (
        ranked_df.filter(F.lit(0).isin(*remainders))
        .select("spacing", "rank", F.to_json("key"))
        .collect()
    )
    keys_by_rank = {rank: key for _, rank, key in boundary_rows}
    spacing = boundary_rows[0]["spacing"] if boundary_rows else spacing
    boundary_ranks = range(spacing, max(keys_by_rank, default=0) - after + 1, spacing)
    return replace(
        single_chunk,
        starts=[keys_by_rank[rank] for rank in boundary_ranks],
        lead_ins=(
            [keys_by_rank[rank - before] for rank in boundary_ranks] if before else ()
        ),
        lead_outs=(
            [keys_by_rank[rank + after] for rank in boundary_ranks] if after else ()
        ),
    )


def _sort_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct sort key. Timestamps become epoch microseconds because JSON truncates them to milliseconds."""
    fields = rows.select(*columns).schema
    return F.struct(
        *(
            (
                F.unix_micros(field.name).alias(field.name)
                if field.dataType == TimestampType()
                else field.name
            )
            for field in fields
        )
    )
