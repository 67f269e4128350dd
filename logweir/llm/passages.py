"""Detect passages that appear verbatim in an earlier document, regardless of where they start and end.

Every window of ``width`` words must be matched against the windows of all other documents, but one row per word of
the corpus would be too expensive. Instead, each window is keyed by its *anchor* (a minimizer): the minimum hash of
its shorter word n-grams. Identical windows always share an anchor. Adjacent windows usually do, and are merged into
one *anchor span*. Only anchor spans are shuffled. They are expanded into individual windows only where different
spans share an anchor, which happens at the boundaries of a duplicated passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.documents import DOC_KEY, SPAN_KEY
from logweir.llm.kernels.texts import (
    WORD_BYTE_MASK,
    TextBatch,
    change_mask,
    parent_indices,
    sliding_reduce,
    window_hashes,
    window_starts,
)
from logweir.llm.workspace import Workspace, workspace

_CONTENT_KEY = ["anchor", "digest"]
_HASHED_SPANS_SCHEMA = "anchor long, digest long, start int, end int"

# Anchor length as a fraction of the window width. Shorter anchors give longer spans but more chance matches.
_ANCHOR_RATIO = 0.4


class PassageSearch:
    """Finds every window of ``width`` words in keyed ``texts`` that also occurs in a document with a smaller id.

    Windows are considered equal if both their anchors and their 64-bit hashes match. ``wanted`` holds the anchor spans
    whose text must be fetched to expand them into windows.
    """

    def __init__(self, texts: DataFrame, width: int, work: Workspace):
        self._width, self._work = width, work
        with workspace(texts.sparkSession, "stretches") as scratch:
            spans = scratch.store(
                map_texts(
                    texts,
                    partial(_hash_anchor_spans, width=width),
                    _HASHED_SPANS_SCHEMA,
                    DOC_KEY,
                )
            )
            anchors = spans.groupBy("anchor").agg(
                _has_multiple_values("doc").alias("shared"),
                _has_multiple_values("digest").alias("mixed"),
            )
            candidates = scratch.store(
                spans.join(
                    scratch.store(anchors.filter("shared").drop("shared")), "anchor"
                )
            )
            self._suspects = work.store(
                _flag_duplicates(candidates, scratch).filter("mixed or is_copy")
            )
        self.wanted = self._suspects.filter("mixed and not is_copy").select(
            *SPAN_KEY, "anchor"
        )

    def repeats(self, span_texts: DataFrame) -> DataFrame:
        """Return overlapping spans covering the duplicate windows, given the ``wanted`` rows with their ``text``."""
        kernel = partial(_hash_windows, width=self._width)
        windows = map_texts(
            span_texts, kernel, _HASHED_SPANS_SCHEMA, DOC_KEY, needs=["anchor", "start"]
        )
        with workspace(span_texts.sparkSession, "windows") as scratch:
            spans = self._suspects.drop("mixed").unionByName(
                _flag_duplicates(scratch.store(windows), scratch)
            )
            return self._work.store(spans.filter("is_copy").select(*SPAN_KEY))


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _flag_duplicates(spans: DataFrame, work: Workspace) -> DataFrame:
    """Add an ``is_copy`` column that is true if a document with a smaller id has a span with the same content."""
    by_content = spans.groupBy(*_CONTENT_KEY).agg(
        F.min("doc").alias("first_doc"), _has_multiple_values("doc").alias("shared")
    )
    joined = spans.join(
        work.store(by_content.filter("shared").drop("shared")), _CONTENT_KEY, "left"
    )
    return joined.withColumn(
        "is_copy", F.col("doc") > F.coalesce("first_doc", "doc")
    ).drop("first_doc")


def _hash_anchor_spans(texts: TextBatch, _: pa.RecordBatch, width: int):
    words = texts.lower().split(WORD_BYTE_MASK)
    hashes = words.hashes()
    starts, bounds = window_starts(words.bounds, width)
    row_indices = parent_indices(bounds)
    anchor_words = max(round(width * _ANCHOR_RATIO), 1)
    anchors = sliding_reduce(
        window_hashes(hashes, anchor_words), width - anchor_words + 1, np.minimum
    )[starts]
    first_windows = np.flatnonzero(change_mask(anchors, row_indices))
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    doc_offsets = texts.offsets[row_indices[first_windows]]
    return row_indices[first_windows], {
        "anchor": anchors[first_windows].view(np.int64),
        "digest": np.add.reduceat(
            window_hashes(hashes, width)[starts], first_windows
        ).view(np.int64),
        "start": words.starts[starts[first_windows]] - doc_offsets,
        "end": words.ends[starts[last_windows] + width - 1] - doc_offsets,
    }


def _hash_windows(stretches: TextBatch, batch: pa.RecordBatch, width: int):
    words = stretches.lower().split(WORD_BYTE_MASK)
    starts, bounds = window_starts(words.bounds, width)
    row_indices = parent_indices(bounds)
    doc_offsets = (stretches.offsets[:-1] - batch["start"].to_numpy())[row_indices]
    return row_indices, {
        "anchor": batch["anchor"].take(row_indices),
        "digest": window_hashes(words.hashes(), width)[starts].view(np.int64),
        "start": words.starts[starts] - doc_offsets,
        "end": words.ends[starts + width - 1] - doc_offsets,
    }
