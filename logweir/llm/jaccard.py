"""Cluster candidates by the exact Jaccard similarity of their word shingles."""

from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.buckets import similar_groups, get_tile_capacity
from logweir.llm.kernels.texts import (
    WORD_BYTE_MASK,
    TextBatch,
    change_mask,
    parent_indices,
    window_hashes,
    window_starts,
)
from logweir.llm.workspace import Workspace, workspace

# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_TOLERANCE = 1e-6


def jaccard_groups(
    members: DataFrame,
    contents: DataFrame,
    shingle_words: int,
    similarity: float,
    work: Workspace,
) -> DataFrame:
    """Find the connected components of nodes that share a bucket and meet the ``similarity`` threshold.

    The inputs are as for :func:`~logweir.llm.buckets.similar_groups`, plus a ``members`` column with each bucket's
    size. Returns ``node`` and ``component``.

    A frequently quoted passage skews buckets by filling them with otherwise dissimilar paragraphs. Members of buckets
    that exceed the tile capacity are therefore rebucketed by their rarest shingles, which loses no similar pairs.
    """
    is_oversized = F.col("members") > get_tile_capacity(members)
    oversized = members.filter(is_oversized)
    with workspace(members.sparkSession, "jaccard") as jaccard_work:
        if not oversized.isEmpty():
            texts = contents.join(oversized, "node", "left_semi").distinct()
            with workspace(members.sparkSession, "rare-shingles") as rebucket_work:
                rebucketed = jaccard_work.store(
                    _prefix_filter_buckets(
                        texts, shingle_words, similarity, rebucket_work
                    )
                )
            members = (
                members.filter(~is_oversized)
                .select(*rebucketed.columns)
                .union(rebucketed)
            )
        comparator_factory = partial(
            _JaccardComparison, shingle_words=shingle_words, similarity=similarity
        )
        return work.store(
            similar_groups(members, contents, comparator_factory, jaccard_work)
        )


def _prefix_filter_buckets(
    contents: DataFrame, shingle_words: int, similarity: float, work: Workspace
) -> DataFrame:
    """Bucket texts so every similar pair shares a bucket, using prefix and positional filtering (Xiao et al., WWW 2008).

    Two texts are similar if their overlap is at least ``overlap_ratio`` times the sum of their shingle counts. With
    shingles ordered rarest first, each text must have that many ``remaining`` from the first shared shingle onwards,
    and that shingle is their bucket key. ``slack`` is ``remaining`` minus the text's own share of the required overlap.
    """
    sized_texts = contents.withColumn("size", F.length("text"))
    kernel = partial(_shingle_hashes, width=shingle_words)
    shingles = work.store(
        map_texts(sized_texts, kernel, "bucket long", ["node", "size"])
    )
    shared_shingles = work.store(
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    window = Window.partitionBy("node")
    ranked = shingles.join(shared_shingles, "bucket", "left").withColumns(
        {
            "shingles": F.count("*").over(window),
            "remaining": F.row_number().over(
                window.orderBy(F.desc("holders"), "bucket")
            ),
        }
    )
    overlap_ratio = similarity / (1 + similarity)
    count = F.col("shingles")
    remaining = F.col("remaining") + _TOLERANCE
    prefixes = ranked.filter(
        F.col("holders").isNotNull() & (remaining >= similarity * count)
    )
    prefixes = work.store(
        prefixes.withColumn("slack", remaining - overlap_ratio * count)
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min(count).alias("fewest"),
        F.max("slack").alias("most_slack"),
    )
    return (
        prefixes.join(work.store(bucket_stats.filter("members > 1")), "bucket")
        .filter(
            (F.col("slack") >= overlap_ratio * F.col("fewest"))
            & (F.col("most_slack") >= overlap_ratio * count)
        )
        .select("bucket", "node", "size", F.col("slack").alias("pull"))
    )


def _shingle_hashes(texts: TextBatch, _: pa.RecordBatch, width: int):
    words = texts.lower().split(WORD_BYTE_MASK)
    starts, offsets = window_starts(words.bounds, width)
    row_indices = parent_indices(offsets)
    hashes = window_hashes(words.hashes(), width)[starts].view(np.int64)
    order = np.lexsort((hashes, row_indices))
    distinct = order[change_mask(row_indices[order], hashes[order])]
    return row_indices[distinct], {"bucket": hashes[distinct]}


class _JaccardComparison:
    """Compares the texts in a tile using bitsets over the shingles that occur in at least two of them."""

    def __init__(self, texts: list[bytes], shingle_words: int, similarity: float):
        shingle_sets = [_shingles(text, shingle_words) for text in texts]
        repeated = (
            shingle
            for shingle, doc_freq in Counter(chain.from_iterable(shingle_sets)).items()
            if doc_freq > 1
        )
        vocab = {shingle: index for index, shingle in enumerate(repeated)}
        shared_ids = [
            [vocab[shingle] for shingle in shingles if shingle in vocab]
            for shingles in shingle_sets
        ]
        self._bits = [_to_bitset(ids, len(vocab)) for ids in shared_ids]
        self._sizes = [len(shingles) for shingles in shingle_sets]
        self._shared = np.array([len(ids) for ids in shared_ids])
        self._unique = self._sizes - self._shared
        self._similarity = similarity

    def plausible(self, one: int, others: np.ndarray) -> np.ndarray:
        max_intersection = np.minimum(self._shared[one], self._shared[others])
        min_union = (
            np.maximum(self._shared[one], self._shared[others])
            + self._unique[one]
            + self._unique[others]
        )
        return max_intersection / min_union >= self._similarity

    def similar(self, one: int, other: int) -> bool:
        intersection = (self._bits[one] & self._bits[other]).bit_count()
        return (
            intersection / (self._sizes[one] + self._sizes[other] - intersection)
            >= self._similarity
        )


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False))
    )


def _to_bitset(indices: list[int], size: int) -> int:
    flags = np.zeros(size, bool)
    flags[indices] = True
    return int.from_bytes(np.packbits(flags).tobytes())
