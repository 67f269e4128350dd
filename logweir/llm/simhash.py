"""Near-duplicate document detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``r / 2`` of both. Each
fingerprint emits the variants in its Hamming ball, these are shuffled, and fingerprints that share one are linked.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. They are therefore partitioned by a *linear*
hash, their ``cell``: ``cell(fingerprint ^ mask) == cell(fingerprint) ^ cell(mask)``. A single (fingerprint, cell)
row then represents all of that fingerprint's variants in the cell, and the receiving task expands them.
Flipping any bit changes the cell, so a large cluster of near duplicates is spread over many cells.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts, repartition_for_compute
from logweir.llm.components import connected_components, with_component
from logweir.llm.documents import DOC_KEY, filter_kept_documents, keyed_texts
from logweir.llm.kernels.forests import label_components
from logweir.llm.kernels.texts import (
    WORD_BYTE_MASK,
    TextBatch,
    change_mask,
    cut,
    concat_ranges,
    duplicate_indices,
)
from logweir.llm.workspace import workspace
from logweir.session import materialize

SHINGLE_SEED = 42

# Beyond this distance, a Hamming ball has at least 679,121 variants.
MAX_DISTANCE = 6

# Target average number of variants per cell, and minimum bit width of a cell id.
_CELL_VARIANTS = 2**19
_MIN_CELL_BITS = 10

_SHINGLE_BATCH_SIZE = 2**16


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half the shingles. A text shorter than ``shingle_words`` words counts as a single shingle.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (the 64 bits as a long), ``component_id`` (the
    group's smallest id), ``group_size``, ``kept`` (whether this is the row to retain), and the document key.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated.
    Duplicate rows belong to the same group and get the same result. Null ids sort last, so ``component_id`` is
    null only if every id in the group is null. Other columns are ignored. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"A shingle needs a word, and the distance must lie between 0 and {MAX_DISTANCE}."
        )
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    with workspace(documents.sparkSession, "simhash") as work:
        rows = work.store(
            map_texts(keyed_texts(documents), kernel, "node long", ["doc_id", *DOC_KEY])
        )
        nodes, num_nodes = work.store_counted(rows.select("node").distinct())
        components = connected_components(
            find_hamming_links(nodes, num_nodes, max_distance), work
        )
        rows = work.store(with_component(rows, components))
        groups = rows.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("group_size"),
            F.min(F.struct(*DOC_KEY)).alias("first"),
        )
        is_kept = (F.struct(*DOC_KEY) == F.col("first")).alias("kept")
        grouped = rows.join(work.store(groups), "component").withColumnRenamed(
            "node", "fingerprint"
        )
        return materialize(
            grouped.select(
                "doc_id", "fingerprint", "component_id", "group_size", is_kept, *DOC_KEY
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id, with all columns."""
    return filter_kept_documents(
        documents, near_duplicate_groups(documents, shingle_words, max_distance)
    )


def find_hamming_links(
    nodes: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return a sparse edge list with the same connected components as linking all pairs within ``max_distance`` bits.

    ``nodes`` holds ``num_nodes`` distinct fingerprints in its ``node`` column.
    """
    masks = _hamming_ball_masks(ceil(max_distance / 2))
    cell_bits = max(
        _MIN_CELL_BITS, ceil(log2(max(num_nodes, 1) * len(masks) / _CELL_VARIANTS))
    )
    masks = masks[np.argsort(_xor_fold_array(masks, cell_bits))]
    mask_hashes = _xor_fold_array(masks, cell_bits)

    def find_cell_links(cell: pa.Table) -> pa.Table:
        fingerprints = cell["node"].to_numpy().view(np.uint64)
        target_hashes = (
            _xor_fold_array(fingerprints, cell_bits) ^ cell["cell"][0].as_py()
        )
        starts = np.searchsorted(mask_hashes, target_hashes)
        counts = np.searchsorted(mask_hashes, target_hashes, side="right") - starts
        sources = np.repeat(fingerprints, counts)
        left, right = _link_shared_variants(
            sources, sources ^ masks[concat_ranges(starts, counts)], max_distance
        )
        return pa.table({"one": left.view(np.int64), "other": right.view(np.int64)})

    mask_hash_col = F.explode(F.lit(np.unique(mask_hashes))).alias("move")
    exploded = nodes.select(
        "node", _xor_fold(F.col("node"), cell_bits).alias("home"), mask_hash_col
    )
    node_cells = exploded.select(
        "node", F.col("home").bitwiseXOR(F.col("move")).alias("cell")
    )
    return (
        repartition_for_compute(node_cells, "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_links, "one long, other long")
    )


def _link_shared_variants(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link source fingerprints that share a variant, verify the distances, and reduce to one edge per non-root node.

    Fingerprints sharing a variant are linked to the one nearest that variant rather than pairwise. If two are within
    ``max_distance`` of each other, both are also within it of the fingerprint nearest their midpoint variant.
    """
    dup_idx = duplicate_indices(variants)
    dup_idx = dup_idx[
        np.lexsort(
            (
                sources[dup_idx],
                np.bitwise_count(sources[dup_idx] ^ variants[dup_idx]),
                variants[dup_idx],
            )
        )
    ]
    sources = sources[dup_idx]
    is_nearest = change_mask(variants[dup_idx])
    nearest = sources[is_nearest][np.cumsum(is_nearest) - 1]
    verified = ~is_nearest & (np.bitwise_count(sources ^ nearest) <= max_distance)
    nodes, roots = label_components(sources[verified], nearest[verified])
    return roots[nodes != roots], nodes[nodes != roots]


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        positions
        for size in range(radius + 1)
        for positions in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_sets], np.uint64
    )


def _xor_fold(value: Column, bits: int) -> Column:
    """Split a 64-bit value into slices of ``bits`` bits and XOR them together."""
    slices = (F.shiftrightunsigned(value, shift) for shift in range(0, 64, bits))
    return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).bitwiseAND(2**bits - 1)


def _xor_fold_array(values: np.ndarray, bits: int) -> np.ndarray:
    """NumPy equivalent of :func:`_xor_fold`, for use inside a task."""
    slices = (values >> np.uint64(shift) for shift in range(0, 64, bits))
    return reduce(np.bitwise_xor, slices).view(np.int64) & (2**bits - 1)


def _compute_fingerprints(texts: TextBatch, _: pa.RecordBatch, shingle_words: int):
    words = texts.lower().split(WORD_BYTE_MASK).spaced()
    fingerprint_bits = np.zeros((len(words.bounds) - 1, 64), bool)
    for row, (first, last) in enumerate(
        zip(words.bounds[:-1], words.bounds[1:], strict=True)
    ):
        ends = words.ends[first:last][min(shingle_words, last - first) - 1 :]
        starts = words.starts[first : first + len(ends)]
        bit_counts = np.zeros(64, np.int64)
        for i in range(0, len(ends), _SHINGLE_BATCH_SIZE):
            shingles = cut(
                words.data,
                starts[i : i + _SHINGLE_BATCH_SIZE],
                ends[i : i + _SHINGLE_BATCH_SIZE],
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))),
                np.uint8,
            )
            bit_counts += (
                np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
            )
        fingerprint_bits[row] = 2 * bit_counts > len(ends)
    return None, {"node": np.packbits(fingerprint_bits).view(">i8").astype(np.int64)}
