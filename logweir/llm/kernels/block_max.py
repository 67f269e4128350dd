"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024)."""

import numpy as np


class BlockMaxIndex:
    """Stores integer vectors in blocks of consecutive ids, each with a forward index and per-term maxima.

    Each dimension is split into two terms, one per sign, so query weights are never negative. The dot product of the
    weights and a block's maxima is then an upper bound on every score in the block.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        # Pad the last block by repeating its final row, which leaves its maxima unchanged.
        slots = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        rows = order[np.minimum(slots, len(ids) - 1)]
        self._occupied = slots < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._maxima = np.hstack(
            (self._forward.max(axis=1), -self._forward.min(axis=1))
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, skip: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, excluding id ``skip``, ordered by descending score and then by id.

        Blocks are scored in descending order of upper bound, in batches that double in size, until no remaining bound
        reaches the k-th score.
        """
        upper_bounds = self._maxima @ np.maximum(np.concatenate((query, -query)), 0)
        pending = np.argsort(-upper_bounds, kind="stable")
        ids, scores = self._ids[0, :0], upper_bounds[:0]
        batch_size = 1
        while True:
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            if len(ids) == k:
                wins_tie = (upper_bounds[blocks] == scores[-1]) & (
                    self._ids[blocks, 0] < ids[-1]
                )
                blocks = blocks[(upper_bounds[blocks] > scores[-1]) | wins_tie]
            if not len(blocks):
                return ids, scores
            new_ids, new_scores = self._score(blocks, query, skip)
            if len(ids) == k:
                new_ids = new_ids[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            ids = np.concatenate((ids, new_ids))
            scores = np.concatenate((scores, new_scores))
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = 2 * batch_size

    def _score(
        self, blocks: np.ndarray, query: np.ndarray, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        self.blocks_scored += len(blocks)
        ids = self._ids[blocks].ravel()
        scores = self._forward[blocks].reshape(len(ids), len(query)) @ query
        eligible = self._occupied[blocks].ravel() & (ids != skip)
        return ids[eligible], scores[eligible]


def select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every inner product between rows of an integer matrix."""
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    upper_bound = max_abs**2 * vectors.shape[1]
    return (
        np.float32
        if upper_bound <= 2**24
        else np.float64 if upper_bound <= 2**53 else object
    )
