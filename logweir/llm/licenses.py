"""Detect licence names and notices in documents, including edited or truncated notices."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import license_texts
from logweir.llm.batches import map_texts
from logweir.llm.kernels.suffix_automaton import SuffixAutomaton
from logweir.llm.kernels.texts import TextBatch

# Score for a document that mentions a licence but contains no notice.
MENTION_SCORE = 0.25

# Digits, letters and all non-ASCII bytes count as word characters.
_WORD_BYTES = bytes(value > 127 or chr(value).isalnum() for value in range(256))

_FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, start: long>>, "
    "notices array<struct<label: string, start: long, end: long, template: int, coverage: double>>"
)


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[tuple[str, str]] = license_texts.PHRASES,
    templates: Sequence[tuple[str, str]] = license_texts.TEMPLATES,
    *,
    min_match: int = 3,
    max_gap: int = 10,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Scan the full text of each document for licences. ``phrases`` and ``templates`` are (label, text) pairs.

    Each document is streamed through a word-level suffix automaton built from all phrases and templates. Matches of
    at least ``min_match`` words are chained if they occur in order in both the document and a template, at most
    ``max_gap`` words apart. A chain covering at least ``min_coverage`` of its template is a notice. If notices mostly
    overlap, only the best match is kept. Matching ignores punctuation and ASCII case. No shuffle is required.

    Returns one row per input row: ``doc_id``, ``n_words``, phrase ``mentions`` and ``notices`` (both with zero-based
    word offsets, end exclusive), their sorted ``labels``, and a ``score``. The score is the highest coverage,
    ``MENTION_SCORE`` if there are only mentions, or 0 if there are no findings.

    Null texts are treated as empty and have no findings. Rows are scanned independently, so duplicate rows and null
    ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    scanner = _LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)
    mention_score = F.when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return map_texts(documents, scanner.scan, _FINDINGS_SCHEMA).withColumns(
        {
            "labels": F.sort_array(F.array_union("mentions.label", "notices.label")),
            "score": F.greatest(F.array_max("notices.coverage"), mention_score),
        }
    )


class _Match(NamedTuple):
    """A matched word range ``[start, end)`` in a document. Adding ``shift`` gives its position in the template."""

    start: int
    end: int
    shift: int


class _MatchChain(NamedTuple):
    """An ordered sequence of matches that together cover ``covered`` words of a template."""

    covered: int
    start: int
    last: _Match


class _LicenseScanner:
    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        patterns = [*templates, *phrases]
        words = (
            TextBatch.of(text.encode() for _, text in patterns)
            .lower()
            .split(_WORD_BYTES)
        )
        self._lengths = np.diff(words.bounds).tolist()
        if (
            min_match < 1
            or 0 in self._lengths
            or min(self._lengths[: len(templates)], default=min_match) < min_match
        ):
            raise ValueError(
                "A phrase needs a word, and a template at least min_match words."
            )
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            ids.tolist() for ids in np.split(encoded.indices, words.bounds[1:-1])
        )
        self._labels = [label for label, _ in patterns]
        self._first_phrase = len(templates)
        self._phrase_lengths = sorted(set(self._lengths[len(templates) :]))
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: TextBatch, _: pa.RecordBatch):
        words = texts.lower().split(_WORD_BYTES)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        # An out-of-vocabulary word resets the automaton to its root, so only stream runs of in-vocabulary words.
        runs = TextBatch((word_ids >= 0).tobytes(), words.bounds).split(
            bytes(range(256))
        )
        candidates = np.flatnonzero(
            runs.ends - runs.starts >= min([self._min_match, *self._phrase_lengths])
        )
        match_stats = [[] for _ in words.bounds[1:]]
        for run, row in zip(
            candidates,
            np.searchsorted(runs.bounds, candidates, side="right") - 1,
            strict=True,
        ):
            run_stats = self._automaton.matching_statistics(
                word_ids[runs.starts[run] : runs.ends[run]].tolist()
            )
            match_stats[row] += enumerate(
                run_stats, start=int(runs.starts[run] - words.bounds[row]) + 1
            )
        return None, {
            "n_words": np.diff(words.bounds),
            "mentions": [
                sorted(self._mentions(stats), key=lambda mention: mention[1])
                for stats in match_stats
            ],
            "notices": [self._notices(self._matches(stats)) for stats in match_stats],
        }

    def _mentions(self, match_stats: list) -> Iterator[tuple[str, int]]:
        for end, (match_length, state) in match_stats:
            for length in self._phrase_lengths:
                if length > match_length:
                    break
                for pattern_id, _ in self._automaton.places(state, length):
                    if (
                        pattern_id >= self._first_phrase
                        and self._lengths[pattern_id] == length
                    ):
                        yield self._labels[pattern_id], end - length

    def _matches(self, match_stats: list) -> dict[int, list[_Match]]:
        """Return the maximal matches of at least ``min_match`` words, grouped by template."""
        diagonals = defaultdict(list)
        for end, (match_length, state) in match_stats:
            if match_length < self._min_match:
                continue
            for pattern_id, template_end in self._automaton.places(
                state, self._min_match
            ):
                previous = diagonals[pattern_id, template_end - end]
                start = (
                    previous.pop().start
                    if previous and previous[-1].end == end - 1
                    else end - self._min_match
                )
                previous.append(_Match(start, end, template_end - end))
        matches_by_template = defaultdict(list)
        for (pattern_id, _), matches in diagonals.items():
            if pattern_id < self._first_phrase:
                matches_by_template[pattern_id] += matches
        return matches_by_template

    def _chains(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match of a single template."""
        active_chains: list[_MatchChain] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.last.end <= self._max_gap
            ]
            best = _MatchChain(match.end - match.start, match.start, match)
            for covered, start, last in active_chains:
                template_gap = (match.start + match.shift) - (last.end + last.shift)
                gain = (
                    match.end
                    - match.start
                    + min(match.start - last.end, template_gap, 0)
                )
                if gain > 0 and template_gap <= self._max_gap:
                    best = max(best, _MatchChain(covered + gain, start, match))
            active_chains.append(best)
            yield best

    def _notices(self, matches_by_template: dict[int, list[_Match]]) -> list[tuple]:
        candidates = []
        for template_id, matches in matches_by_template.items():
            for covered, start, last in self._chains(matches):
                if (
                    coverage := covered / self._lengths[template_id]
                ) >= self._min_coverage:
                    unmatched = (self._lengths[template_id] - covered) + (
                        last.end - start - covered
                    )
                    candidates.append(
                        (unmatched - covered, start, last.end, template_id, coverage)
                    )
        notices, used_positions = [], set()
        for _, start, end, template_id, coverage in sorted(candidates):
            if 2 * len(used_positions.intersection(range(start, end))) < end - start:
                used_positions.update(range(start, end))
                notices.append(
                    (self._labels[template_id], start, end, template_id, coverage)
                )
        return sorted(notices, key=lambda notice: notice[1])
