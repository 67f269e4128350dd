"""Detect duplicate passages made up of short lines.

A *run* is a minimal sequence of consecutive short lines that reaches the minimum word count of a paragraph. A run
starts and ends at every line, so a copied passage yields the same runs regardless of context. Because runs overlap, a
connected component of similar runs can extend from a copied passage into original text. Keeping only the first member
of each component would lose that text, so each member is instead compared with the members that precede it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.documents import DOC_KEY, SPAN_KEY
from logweir.llm.kernels.texts import (
    LINE_BYTE_MASK,
    WORD_BYTE_MASK,
    TextSpans,
    TextBatch,
    change_mask,
    parent_indices,
    window_hashes,
    window_starts,
)
from logweir.llm.repeats import is_after_span
from logweir.llm.workspace import Workspace, workspace


def paragraphs_and_runs(
    texts: TextBatch, words: TextSpans, min_words: int
) -> TextSpans:
    """Return a span for each line with at least ``min_words`` words and for each run of shorter lines."""
    lines = texts.split(LINE_BYTE_MASK)
    start_word, end_word = np.searchsorted(words.starts, (lines.starts, lines.ends))
    is_long = end_word - start_word >= min_words
    section_ids = np.cumsum(
        change_mask(parent_indices(lines.bounds), is_long) | is_long
    )
    non_blank = np.flatnonzero(end_word > start_word)
    first = np.concatenate(
        (
            non_blank,
            np.searchsorted(start_word, end_word[non_blank] - min_words, side="right")
            - 1,
        )
    )
    last = np.concatenate(
        (np.searchsorted(end_word, start_word[non_blank] + min_words), non_blank)
    )
    first, last = np.divmod(
        np.unique(
            (first * len(start_word) + last)[(first >= 0) & (last < len(start_word))]
        ),
        len(start_word),
    )
    same_section = section_ids[first] == section_ids[last]
    starts = lines.starts[first[same_section]]
    return TextSpans(
        texts.data,
        starts,
        lines.ends[last[same_section]],
        np.searchsorted(starts, texts.offsets),
    )


def find_duplicate_runs(
    candidates: DataFrame, shingle_words: int, similarity: float, work: Workspace
) -> DataFrame:
    """Return the spans to remove, given the span, ``text`` and ``component`` of each matched run or paragraph.

    A span is a duplicate if at least a fraction ``similarity`` of its shingles occur in spans of the same component
    that end before it. This always holds if one of those spans is similar to it. Leading and trailing lines that do
    not overlap these shingles are kept.
    """
    kernel = partial(_shingle_lines, width=shingle_words)
    with workspace(candidates.sparkSession, "runs") as scratch:
        shingles = scratch.store(
            map_texts(
                candidates,
                kernel,
                "shingle long, head int, tail int",
                ["component", *SPAN_KEY],
            )
        )
        first_seen = scratch.store(
            shingles.groupBy("component", "shingle").agg(
                F.min(F.struct(*SPAN_KEY)).alias("first")
            )
        )
        is_duplicate = is_after_span("first")
        by_span = shingles.join(first_seen, ["component", "shingle"]).groupBy(*SPAN_KEY)
        scored = by_span.agg(
            F.avg(is_duplicate.cast("int")).alias("known"),
            (F.col("start") + F.min(F.when(is_duplicate, F.col("head")))).alias("head"),
            (F.col("start") + F.max(F.when(is_duplicate, F.col("tail")))).alias("tail"),
        )
        return work.store(
            scored.filter(F.col("known") >= similarity)
            .select(*DOC_KEY, "head", "tail")
            .toDF(*SPAN_KEY)
        )


def _shingle_lines(texts: TextBatch, _: pa.RecordBatch, width: int):
    """Return each text's distinct shingles, with the start of the first and the end of the last line each overlaps."""
    lines = texts.split(LINE_BYTE_MASK)
    words = texts.lower().split(WORD_BYTE_MASK)
    starts, bounds = window_starts(words.bounds, width)
    row_indices = parent_indices(bounds)
    hashes = window_hashes(words.hashes(), width)[starts].view(np.int64)
    order = np.lexsort((hashes, row_indices))
    is_first = change_mask(row_indices[order], hashes[order])
    first_seen = order[is_first]
    last_seen = order[np.roll(is_first, -1)]
    word_to_line = np.searchsorted(lines.starts, words.starts, side="right") - 1
    offsets = texts.offsets[row_indices[first_seen]]
    return row_indices[first_seen], {
        "shingle": hashes[first_seen],
        "head": lines.starts[word_to_line[starts[first_seen]]] - offsets,
        "tail": lines.ends[word_to_line[starts[last_seen] + width - 1]] - offsets,
    }
