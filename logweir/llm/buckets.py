"""Verification of candidates bucketed by a similarity hash, without enumerating all pairs in a bucket.

Only connectivity matters, so each bucket is split into size-bounded *tiles*, and a task returns a spanning forest
for each tile. Nearly every bucket fits in a single tile. Oversized buckets take two passes:

1. Members are hash-partitioned into tiles twice, with different salts, and the bucket's *hub* (its most likely
   centre) is replicated to every tile. This connects a large cluster of near-duplicates in linear time.
2. *Unmatched* members, those outside the bucket's largest component, are compared with every member. No edge is
   missed, and only members that collide with a large cluster without being similar to it exceed constant cost.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import repartition_for_compute
from logweir.llm.components import connected_components, with_component
from logweir.llm.workspace import Workspace

# Session config for the number of members per tile. A long text counts as one member per _MEMBER_BYTES bytes.
TILE_MEMBERS_SETTING = "spark.logweir.tileMembers"
_TILE_MEMBERS = 1024
_MEMBER_BYTES = 2048

_TILE_KEY = ["bucket", "row", "column"]


class Comparison(Protocol):
    """Exact similarity check for the texts in one tile, addressed by index."""

    def plausible(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Apply a cheap vectorised prefilter that has no false negatives."""

    def similar(self, index: int, candidate: int) -> bool:
        """Return whether two texts that passed the prefilter should be connected by an edge."""


# Builds the comparison for a tile from its members' contents, passed as one list per column.
ComparisonFactory = Callable[..., Comparison]


def get_tile_capacity(df: DataFrame, default: int = _TILE_MEMBERS) -> int:
    """Return the number of members per tile configured in the session of ``df``."""
    return int(df.sparkSession.conf.get(TILE_MEMBERS_SETTING, str(default)))


def tile_load(
    df: DataFrame, default: int = _TILE_MEMBERS, member_bytes: int = _MEMBER_BYTES
) -> Column:
    """Return the fraction of a tile's capacity that each row uses, based on its ``size`` in bytes."""
    return F.greatest(F.col("size") / member_bytes, F.lit(1)) / get_tile_capacity(
        df, default
    )


def similar_groups(
    members: DataFrame,
    contents: DataFrame,
    comparer: ComparisonFactory,
    work: Workspace,
) -> DataFrame:
    """Return the connected components of similar nodes that share a bucket, as ``node`` and ``component``.

    ``members`` has the columns ``bucket``, ``node``, ``size`` (in bytes) and ``pull`` (higher means more likely to
    be similar to the other members). ``contents`` has ``node`` and the columns that ``comparer`` needs. Both inputs
    should already be materialized.
    """
    assignments = work.store(_assign_hubs(members, work))
    salt = F.explode(F.sequence(F.lit(0), (F.col("tiles") > 1).cast("int"))).alias(
        "row"
    )
    tile_ids = F.when(
        F.col("node") == F.col("hub"), _all_partition_ids("tiles")
    ).otherwise(F.array(_hash_partition_id("tiles", "row")))
    tiles = assignments.select("*", salt).select(
        "bucket", "row", F.explode(tile_ids).alias("column"), "node"
    )
    components = connected_components(
        _links(tiles.withColumn("component", F.col("node")), contents, comparer), work
    )

    oversized = assignments.filter("tiles > 1")
    if oversized.isEmpty():
        return components
    tiles = _build_unmatched_tiles(
        work.store(with_component(oversized, components)), work
    )
    return connected_components(
        components.union(_links(tiles, contents, comparer)), work
    )


def _assign_hubs(members: DataFrame, work: Workspace) -> DataFrame:
    """Return each member with its ``load`` (in tiles) and its bucket's ``hub`` and number of ``tiles``.

    Near-duplicates collide in many buckets, so buckets with identical members are deduplicated.
    """
    members = members.select("bucket", "node", "pull", tile_load(members).alias("load"))
    buckets = members.groupBy("bucket").agg(
        F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in range(2))
        ).alias("roster"),
        F.max_by("node", "pull").alias("hub"),
        F.ceil(F.sum("load")).cast("int").alias("tiles"),
    )
    distinct_buckets = buckets.groupBy("roster").agg(
        F.min(F.struct("bucket", "hub", "tiles")).alias("chosen")
    )
    return members.drop("pull").join(
        work.store(distinct_buckets.select("chosen.*")), "bucket"
    )


def _build_unmatched_tiles(members: DataFrame, work: Workspace) -> DataFrame:
    """Build a tile grid per bucket, hashing unmatched members across its rows and all members across its columns."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("stray_tiles"),
    )
    members = work.store(
        members.join(work.store(bucket_stats.filter("stray_tiles > 0")), "bucket")
    )
    unmatched = members.filter("component != largest").withColumn(
        "row", _hash_partition_id("stray_tiles")
    )
    unmatched = unmatched.withColumn("column", F.explode(_all_partition_ids("tiles")))
    all_members = members.withColumn(
        "row", F.explode(_all_partition_ids("stray_tiles"))
    ).withColumn("column", _hash_partition_id("tiles"))
    return unmatched.unionByName(all_members).select(*_TILE_KEY, "node", "component")


def _hash_partition_id(num_partitions_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node", *salt_cols), num_partitions_col).cast(
        "int"
    )


def _all_partition_ids(num_partitions_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_partitions_col) - 1)


def _links(
    tiles: DataFrame, contents: DataFrame, comparer: ComparisonFactory
) -> DataFrame:
    joined_df = tiles.join(contents, "node").select(
        *_TILE_KEY, "node", "component", *contents.drop("node").columns
    )
    sorted_df = repartition_for_compute(joined_df, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, comparer=comparer), "one long, other long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], comparer: ComparisonFactory
) -> Iterator[pa.RecordBatch]:
    columns = (
        [values.to_numpy(zero_copy_only=False).tolist() for values in batch.columns]
        for batch in batches
    )
    rows = (row for batch in columns for row in zip(*batch, strict=True))
    edges = []
    for _, tile in groupby(rows, key=lambda row: row[: len(_TILE_KEY)]):
        members = {
            node: fields for node, *fields in (row[len(_TILE_KEY) :] for row in tile)
        }
        components, *contents = map(list, zip(*members.values(), strict=True))
        edges += _spanning_edges(np.array(components), comparer(*contents))
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )


def _spanning_edges(
    components: np.ndarray, comparison: Comparison
) -> Iterator[tuple[int, int]]:
    """Merge the components of similar members and yield one edge per merge, skipping already connected pairs."""
    for i in range(1, len(components)):
        unconnected = np.flatnonzero(components[:i] != components[i])
        candidates = unconnected[comparison.plausible(i, unconnected)]
        while (
            match_index := next(
                (j for j in candidates.tolist() if comparison.similar(i, j)), None
            )
        ) is not None:
            yield components[i], components[match_index]
            components[components == components[i]] = components[match_index]
            candidates = candidates[
                (candidates > match_index) & (components[candidates] != components[i])
            ]
