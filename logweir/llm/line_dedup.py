"""Remove exact and near-duplicate lines across a corpus, such as menus, footers and cookie notices.

Two lines that differ in every fifth character may share no longer a substring than unrelated lines do, so hashing
cannot group all similar lines. Instead, distinct lines are packed into *strips*: bounded-size blocks of lines of
similar length. Each strip is compared with every strip of compatible length, using an index of short chunks to prune
most dissimilar pairs. This has no false negatives, but the cost is still quadratic in the number of distinct lines.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.buckets import tile_load
from logweir.llm.components import connected_components
from logweir.llm.documents import DOC_KEY, extract_spans, keyed_texts, remove_spans
from logweir.llm.kernels.rare_chunks import Memo, screened_links
from logweir.llm.kernels.texts import LINE_BYTE_MASK, TextBatch
from logweir.llm.repeats import (
    UNIT_SCHEMA,
    build_unit_result,
    distinct_units,
    find_duplicate_spans,
)
from logweir.llm.workspace import Workspace, workspace
from logweir.session import settings

# Map digits to 0 and all other non-letter ASCII characters to spaces.
_NORMALISATION_TABLE = bytes(
    (
        value
        if value > 127 or chr(value).isalpha()
        else ord("0" if chr(value).isdigit() else " ")
    )
    for value in range(256)
)
_SPACES = re.compile(b"  +")

_STRIP_KEY = ["band", "share"]

# Line lengths within a strip differ by less than this factor. It does not affect results.
_BAND_RATIO = 1.05

# Lines per full strip, unless the session overrides the tile size. Long lines count as one line per `_LINE_BYTES`
# bytes. Indexing a strip is only worthwhile if many lines probe the index.
_STRIP_LINES = 2**14
_LINE_BYTES = 256

# Limit on the average number of full strips per packing task, since a task holds all its strips in memory.
_STRIPS_PER_TASK = 4

# Approximate number of strips that a comparison task indexes (one at a time) and holds in memory to probe each index.
_INDEXED_STRIPS = 4
_HELD_STRIPS = 16

_STRIP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Each strip is a multi-megabyte row, and by default Parquet only checks its buffer sizes after 100 rows.
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**24,
}


@dataclass(frozen=True)
class LineRule:
    """The minimum edit similarity (1 - distance / longer length) at which two normalised lines match."""

    min_similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The similarity must lie in (0, 1].")


def deduplicate_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Keep the first occurrence in each connected component of similar lines, ordered by ``doc_id`` and offset.

    Lines are compared after applying :func:`normalise_line`. Returns all input rows and columns, with duplicate lines
    removed from ``text``, their byte ranges in ``removed`` and their total size in ``removed_bytes``.

    Lines without letters or digits are always kept, as are null and empty texts. Lines are compared in full,
    regardless of length. Rows with the same id and text count as one document and get the same result. Null ids sort
    last. Existing ``removed`` and ``removed_bytes`` columns are overwritten. Empty input produces empty output.
    """
    texts = keyed_texts(documents)
    with workspace(documents.sparkSession, "line-dedup") as work:
        lines = work.store(
            map_texts(texts, _extract_line_units, f"{UNIT_SCHEMA}, length int", DOC_KEY)
        )
        nodes = work.store(distinct_units(lines))
        tiles = _tiles(_build_strips(texts, nodes, work), rule)
        components = connected_components(
            tiles.mapInArrow(partial(_link_tiles, rule=rule), "one long, other long"),
            work,
        )
        return remove_spans(
            documents,
            find_duplicate_spans(lines, nodes, nodes.join(components, "node"), work),
        )


def normalise_line(line: bytes) -> bytes:
    """Lowercase a line, replace digits with 0, collapse ASCII whitespace and punctuation to single spaces, and trim."""
    lowered = (
        line.lower()
        if line.isascii()
        else line.decode(errors="replace").lower().encode()
    )
    return _SPACES.sub(b" ", lowered.translate(_NORMALISATION_TABLE)).strip()


def _extract_line_units(texts: TextBatch, _: pa.RecordBatch):
    lines = texts.split(LINE_BYTE_MASK)
    normalised = [normalise_line(line) for line in lines.to_list()]
    non_empty = np.flatnonzero([len(line) for line in normalised])
    normalised = [line for line in normalised if line]
    return build_unit_result(
        texts,
        lines,
        non_empty,
        normalised,
        length=[len(line.decode()) for line in normalised],
    )


def _normalise_lines(lines: TextBatch, _: pa.RecordBatch):
    return None, {"line": [normalise_line(line) for line in lines.to_list()]}


def _build_strips(texts: DataFrame, nodes: DataFrame, work: Workspace) -> DataFrame:
    """Materialise one row per strip with its ``nodes``, newline-joined normalised ``lines`` and length range."""
    spark = texts.sparkSession
    with workspace(spark, "line-strips") as scratch, settings(spark, _STRIP_SETTINGS):
        assignments, n_full_strips = _assign_strips(nodes, scratch)
        raw_lines = extract_spans(texts, assignments, scratch)
        # Materialise the lines to release the document shuffle files before the next shuffle is written.
        lines = scratch.store(
            map_texts(
                raw_lines,
                _normalise_lines,
                "line string",
                [*_STRIP_KEY, "node", "length"],
            )
        )
        n_partitions = max(
            ceil(n_full_strips / _STRIPS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        by_strip = lines.repartition(n_partitions, *_STRIP_KEY).groupBy(*_STRIP_KEY)
        strips = by_strip.agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.sort_array(F.collect_set(F.struct("length", "node", "line"))).alias(
                "members"
            ),
        )
        packed_columns = {
            "nodes": F.col("members.node"),
            "lines": F.array_join("members.line", "\n"),
        }
        return work.store_by(strips.withColumns(packed_columns).drop("members"), "band")


def _assign_strips(nodes: DataFrame, work: Workspace) -> tuple[DataFrame, float]:
    """Return each node's strip assignment and the total load in strips. Bands are split by length, then by hash."""
    loads = nodes.groupBy("length").agg(
        F.sum(tile_load(nodes, _STRIP_LINES, _LINE_BYTES)).alias("load")
    )
    window = Window.partitionBy("band")
    band_load = F.sum("load").over(window)
    prior_load = F.sum("load").over(window.orderBy("length")) - F.col("load")
    banded = loads.withColumn("band", F.floor(F.log(_BAND_RATIO, "length")))
    cumulative_loads = banded.withColumns(
        {"before": prior_load, "stretch": F.ceil(band_load) / band_load}
    )
    lengths, n_full_strips = work.store_counted(cumulative_loads, weight="load")
    position = (
        F.col("before") + F.col("load") * F.pmod(F.xxhash64("digest"), 2**32) / 2**32
    )
    shard = F.floor(position * F.col("stretch")).alias("share")
    return (
        nodes.join(F.broadcast(lengths), "length").select(
            "band", shard, "node", "length", "place.*"
        ),
        n_full_strips,
    )


def _tiles(strips: DataFrame, rule: LineRule) -> DataFrame:
    """Return each pair of length-compatible strips once. Strips are re-read so that pairs are never written to disk."""
    left_key, right_key = (
        F.struct(*(f"{side}.{name}" for name in _STRIP_KEY))
        for side in ("one", "other")
    )
    condition = (left_key <= right_key) & (
        F.col("one.longest") >= F.floor(rule.min_similarity * F.col("other.shortest"))
    )
    columns = [
        left_key.alias("one"),
        right_key.alias("other"),
        F.concat("one.nodes", "other.nodes").alias("nodes"),
        F.col("one.lines").alias("ones"),
        F.when(left_key != right_key, F.col("other.lines")).alias("others"),
    ]
    tiles = [
        left.alias("one")
        .join(right.alias("other").hint("shuffle_replicate_nl"), condition)
        .select(*columns)
        for left, right in list(_iter_neighbouring_strips(strips, rule))
        or [(strips, strips)]
    ]
    return reduce(lambda acc, df: acc.union(df), tiles)


def _iter_neighbouring_strips(
    strips: DataFrame, rule: LineRule
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the strips of a few bands at a time with those of compatible bands, so most pairs in a task are joined.

    Band widths grow geometrically, so there are at most a few hundred bands regardless of the number of lines.
    """
    aggregates = (
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        F.count("*").alias("strips"),
    )
    bands, start = sorted(strips.groupBy("band").agg(*aggregates).collect()), 0

    def read_bands(selected: list[Row], strips_per_task: int) -> DataFrame:
        n_partitions = ceil(sum(band.strips for band in selected) / strips_per_task)
        return strips.filter(
            F.col("band").between(selected[0].band, selected[-1].band)
        ).coalesce(n_partitions)

    for end, last in enumerate(bands, start=1):
        if (
            end == len(bands)
            or sum(band.strips for band in bands[start:end]) >= _INDEXED_STRIPS
        ):
            compatible = [
                band
                for band in bands[start:]
                if last.longest >= int(rule.min_similarity * band.shortest)
            ]
            yield read_bands(bands[start:end], _INDEXED_STRIPS), read_bands(
                compatible, _HELD_STRIPS
            )
            start = end


def _link_tiles(
    batches: Iterator[pa.RecordBatch], rule: LineRule
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between similar lines in each tile (pair of strips).

    Tiles with the same left strip are consecutive, so only one index is cached at a time. Chunks are smaller than
    their lines, so they are cached for every right strip.
    """
    index_cache = lru_cache(maxsize=1)(lambda _: Memo())
    chunk_cache = defaultdict(Memo)
    for batch in batches:
        for *strip_keys, nodes, left_lines, right_lines in zip(
            *batch.columns, strict=True
        ):
            left, right = (tuple(key.as_py().values()) for key in strip_keys)
            sides = (
                side.as_py().split("\n") if side.is_valid else None
                for side in (left_lines, right_lines)
            )
            if edges := list(
                screened_links(
                    *sides, rule.min_similarity, (index_cache(left), chunk_cache[right])
                )
            ):
                yield pa.record_batch(
                    list(nodes.values.to_numpy()[np.array(edges).T]),
                    names=["one", "other"],
                )
