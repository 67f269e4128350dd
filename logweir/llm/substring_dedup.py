"""Remove long duplicate substrings from a corpus while preserving the rest of each document."""

from dataclasses import dataclass
from functools import partial
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.documents import extract_spans, keyed_texts, remove_spans
from logweir.llm.jaccard import jaccard_groups
from logweir.llm.kernels.texts import (
    WORD_BYTE_MASK,
    TextBatch,
    cut,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_list_array,
    window_hashes,
)
from logweir.llm.line_runs import paragraphs_and_runs, find_duplicate_runs
from logweir.llm.passages import PassageSearch
from logweir.llm.repeats import DuplicateSearch, build_unit_result
from logweir.llm.workspace import workspace


@dataclass(frozen=True)
class ParagraphRule:
    """Paragraph match criteria: at least ``min_words`` words each, and a shingle Jaccard index >= ``similarity``.

    The MinHash bands are tuned so that a pair exactly at the threshold collides with probability ``recall``, using
    at most ``max_hashes`` hash functions. Recall is higher for more similar pairs.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle needs a word, and a paragraph a shingle.")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must lie in (0, 1], and the recall in (0, 1)."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that meet ``recall`` to minimise false positives."""
        for rows in range(self.max_hashes, 0, -1):
            p_collision = self.similarity**rows
            if 1 - (1 - p_collision) ** (self.max_hashes // rows) >= self.recall:
                return (
                    1
                    if p_collision == 1
                    else ceil(log(1 - self.recall) / log1p(-p_collision))
                ), rows
        raise ValueError(
            f"A recall of {self.recall} needs more than {self.max_hashes} hash functions."
        )


def deduplicate_substrings(
    documents: DataFrame,
    rule: ParagraphRule = ParagraphRule(),
    *,
    verbatim_passages: bool = True,
) -> DataFrame:
    """Keep the first paragraph in each connected component of similar paragraphs, by ``doc_id`` and then position.

    Paragraphs are split on line breaks and words on ASCII whitespace; matching is case-insensitive for A-Z.
    Paragraphs that collide in a MinHash band are verified by the exact Jaccard index of their shingles.

    Consecutive lines shorter than ``rule.min_words`` words are merged into runs of that length, which are compared
    with each other and with the paragraphs in the same way; see :mod:`~logweir.llm.line_runs`.

    Paragraph similarity does not detect a passage pasted into the middle of another paragraph.
    ``verbatim_passages`` adds an exact-match pass that also removes every run of ``rule.min_words`` words found in
    a document with a smaller id. Both passes use the original texts. Shorter duplicates are always kept.

    Returns every input row with all its columns, the deduplicated ``text``, the ``removed`` byte ranges, and their
    total size in ``removed_bytes``. A document consisting entirely of duplicates is left empty.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same id and text count as one
    document and get the same result. Null ids sort last. Existing ``removed`` and ``removed_bytes`` columns are
    replaced. Empty input gives empty output.
    """
    texts = keyed_texts(documents)
    with workspace(documents.sparkSession, "substring-dedup") as work:
        paragraph_search = DuplicateSearch(
            texts,
            partial(_extract_paragraph_units, rule=rule),
            _explode_band_keys,
            work,
        )
        passage_search = (
            PassageSearch(texts, rule.min_words, work) if verbatim_passages else None
        )
        # Fetch the candidate spans for both searches in a single scan of the texts.
        candidate_spans = paragraph_search.wanted
        if passage_search:
            candidate_spans = candidate_spans.unionByName(
                passage_search.wanted, allowMissingColumns=True
            )
        span_texts = work.store(extract_spans(texts, candidate_spans, work))

        node_texts = span_texts.filter("node is not null")
        find_groups = partial(
            jaccard_groups,
            shingle_words=rule.shingle_words,
            similarity=rule.similarity,
            work=work,
        )
        runs, num_runs = work.store_counted(
            node_texts.filter(F.contains("text", F.lit(b"\n")))
            .select("node")
            .distinct()
        )
        members = paragraph_search.members
        candidates = node_texts.select("node", "text")
        duplicates = paragraph_search.repeats(
            find_groups(members.join(runs, "node", "left_anti"), candidates)
        )
        if num_runs:
            run_buckets = work.store(
                members.join(runs, "node").select("bucket").distinct()
            )
            linked = node_texts.join(
                find_groups(
                    work.store(members.join(run_buckets, "bucket")), candidates
                ),
                "node",
            )
            duplicates = duplicates.union(
                find_duplicate_runs(linked, rule.shingle_words, rule.similarity, work)
            )
        if passage_search:
            duplicates = duplicates.union(
                passage_search.repeats(span_texts.filter("node is null"))
            )
        return remove_spans(documents, duplicates)


def _extract_paragraph_units(texts: TextBatch, _: pa.RecordBatch, rule: ParagraphRule):
    words = texts.lower().split(WORD_BYTE_MASK)
    units = paragraphs_and_runs(texts, words, rule.min_words)
    hashes = words.hashes()
    start_idx, end_idx = np.searchsorted(words.starts, (units.starts, units.ends))
    shingle_counts = end_idx - start_idx - rule.shingle_words + 1
    shingles = window_hashes(hashes, rule.shingle_words)[
        concat_ranges(start_idx, shingle_counts)
    ]
    hashed_words = cut(
        hashes.tobytes(), start_idx * hashes.itemsize, end_idx * hashes.itemsize
    )
    keys = _band_keys(
        shingles, lengths_to_offsets(shingle_counts)[:-1], *rule.banding()
    )
    signature = matrix_to_list_array(keys.view(np.int64))
    band_counts = np.full(len(keys), keys.shape[1])
    return build_unit_result(
        texts,
        units,
        np.arange(len(keys)),
        hashed_words,
        signature=signature,
        keys=band_counts,
    )


def _explode_band_keys(nodes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys = nodes["signature"]
    return keys.value_parent_indices().to_numpy(), keys.flatten().to_numpy().view(
        np.uint64
    )


def _band_keys(
    shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Hash each band's index and MinHash values into an LSH key, for each shingle range delimited by ``starts``."""
    # Multiplying by an odd number permutes the 64-bit values.
    permutations = mix64(
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    ) | np.uint64(1)
    keys = np.tile(permutations[:bands], (len(starts), 1))
    for i, permutation in enumerate(permutations):
        keys[:, i // rows] = mix64(
            keys[:, i // rows] ^ np.minimum.reduceat(shingles * permutation, starts)
        )
    return keys
