"""Text batches stored as contiguous UTF-8 buffers, for vectorised splitting and hashing of lines and words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables for `TextBatch.split` that map each byte value to a class. Class 0 marks delimiters.
WORD_BYTE_MASK = bytes(value not in WHITE_SPACE for value in range(256))
LINE_BYTE_MASK = bytes(value != ord("\n") for value in range(256))

# Odd 64-bit multipliers with well-distributed bits, from SplitMix64.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TextBatch(NamedTuple):
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TextBatch:
        texts = list(texts)
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def to_list(self) -> list[bytes]:
        return cut(self.data, self.offsets[:-1], self.offsets[1:])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters only, preserving byte offsets."""
        return TextBatch(self.data.lower(), self.offsets)

    def split(self, class_table: bytes) -> TextSpans:
        """Split each text into maximal spans of a single byte class, dropping delimiters (class 0)."""
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        span_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[span_indices]
        return TextSpans(
            self.data,
            starts,
            boundaries[span_indices + 1],
            np.searchsorted(starts, self.offsets),
        )


class TextSpans(NamedTuple):
    """Line or word spans ``data[starts[k]:ends[k]]``. ``bounds[i]`` is the index of the first span of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_list(self) -> list[bytes]:
        return cut(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        offsets = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.data)
        )
        spans_and_gaps = TextBatch(self.data, offsets).to_arrow()
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def spaced(self) -> TextSpans:
        """Copy the spans into a new buffer, each followed by exactly one space."""
        packed = TextBatch.from_arrow(self.to_arrow())
        data = np.insert(
            np.frombuffer(packed.data, np.uint8), packed.offsets[1:], ord(" ")
        )
        starts = packed.offsets + np.arange(len(packed.offsets))
        return TextSpans(data.tobytes(), starts[:-1], starts[1:] - 1, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span. Each distinct value is hashed only once."""
        encoded = self.to_arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[encoded.indices.to_numpy()]


def cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return ``data[start:end]`` for each pair of start and end offsets."""
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``width``-element window within a segment, and the bounds of each segment's windows."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(values)
    is_first = change_mask(values[order])
    return order[~(is_first & np.append(is_first, True)[1:])]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` elements by combining pairs of smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_MULTIPLIER + right)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
