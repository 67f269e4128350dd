"""Per-word tokenisation cache. Most words in a text are common, and byte-pair merging is the bottleneck."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from logweir.llm.kernels.texts import TextBatch

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Maximum total size of the cached words. They are rehashed for every batch, so batches should be just as large.
CACHE_BYTES = 4 * 2**20


class WordCache:
    """Caches token ids by word. On overflow, evicts the most recently added half, as those words tend to be rarer."""

    def __init__(self, encode_words: Callable[[list[bytes]], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, texts: TextBatch, split_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. Tokens must not cross ``split_offsets``."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(TextBatch(texts.data, boundaries).to_arrow())
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached, ids = len(self._words), self._ids
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        if (
            cache_misses := encoded.dictionary[n_cached:]
            .to_numpy(zero_copy_only=False)
            .tolist()
        ):
            ids = pa.concat_arrays([ids, self._encode_words(cache_misses)])
        offsets = TextBatch.from_arrow(encoded.dictionary).offsets
        n_retained = (
            len(ids)
            if offsets[-1] <= CACHE_BYTES
            else int(np.searchsorted(offsets, CACHE_BYTES // 2)) - 1
        )
        self._words, self._ids = encoded.dictionary[:n_retained], ids[:n_retained]
        return ids.take(encoded.indices[n_cached:])
