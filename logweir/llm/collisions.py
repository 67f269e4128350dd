"""Single-shuffle key collision detection for skewed data with mostly unique keys and a few hot keys."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.kernels.texts import TextBatch, change_mask, mix64, duplicate_indices

# Takes a batch of nodes. Returns each key's row index, and the keys as uniformly distributed unsigned integers.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("node", "<i8")])

# Target average number of keys per cell. Each cell is processed in one function call.
_CELL_KEYS = 2**15


def find_key_collisions(
    nodes: DataFrame, extract_keys: KeyExtractor, total_keys: int
) -> DataFrame:
    """Return one row per ``node`` and key that it shares with another node, using the key as the ``bucket`` ID.

    Keys are range-partitioned into *cells*, and each batch packs its entries into one row per cell. A batch sends
    a key to its cell at most twice: further occurrences are known collisions and are routed to pseudorandom cells
    with negative IDs. This avoids skew, even for a hot key shared by a third of all nodes.
    """
    num_cells = max(ceil(total_keys / _CELL_KEYS), 2)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = extract_keys(batch)
            order = np.argsort(keys)
            keys = keys[order]
            node_ids = batch["node"].to_numpy()[row_indices[order]]
            entries = np.column_stack((keys.view(np.int64), node_ids))
            overflow_indices = np.flatnonzero(keys[2:] == keys[:-2]) + 2
            if len(overflow_indices):
                salt = mix64(
                    node_ids[overflow_indices[:1]].view(np.uint64)
                ) % np.uint64(num_cells)
                yield _pack_entries(
                    np.full(len(overflow_indices), -1 - int(salt[0])),
                    entries[overflow_indices],
                )
                keys = np.delete(keys, overflow_indices)
                entries = np.delete(entries, overflow_indices, axis=0)
            yield _pack_entries(
                (keys // np.uint64(2**64 // num_cells + 1)).view(np.int64), entries
            )

    def find_cell_collisions(cell: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            TextBatch.from_arrow(cell["entries"].combine_chunks()).data, _ENTRY_DTYPE
        )
        if cell["cell"][0].as_py() >= 0:
            entries = entries[duplicate_indices(entries["key"].copy())]
        return pa.table(
            {"bucket": entries["key"].astype(np.int64), "node": entries["node"].copy()}
        )

    packed_df = nodes.mapInArrow(partition_keys, "cell long, entries binary")
    return packed_df.groupBy("cell").applyInArrow(
        find_cell_collisions, "bucket long, node long"
    )


def _pack_entries(cell_ids: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(change_mask(cell_ids))
    payloads = TextBatch(
        entries.tobytes(), np.append(starts, len(cell_ids)) * _ENTRY_DTYPE.itemsize
    ).to_arrow()
    return pa.record_batch(
        {"cell": cell_ids[starts], "entries": payloads.cast(pa.binary())}
    )
