"""Tests for line deduplication against an all-pairs comparison, using synthetic typos."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from logweir.llm import collisions, line_dedup, queries
from logweir.llm.kernels.texts import mix64
from logweir.llm.line_dedup import LineRule, deduplicate_lines, normalise_line
from logweir.llm.workspace import workspace
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_df_from_texts,
    generate_text,
    read_sample_texts,
    sort_rows,
    add_typos,
)
from tests.support.results import column, collect_sorted_tuples


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line: str, num_edits: int, seed: int) -> str:
    """Apply random character insertions, deletions and substitutions to a line."""
    rng, chars = random.Random(seed), list(line)
    for index in rng.sample(range(len(line)), num_edits):
        chars[index] = rng.choice(["", "x", line[index] + "倉"])
    return "".join(chars)


def test_keeps_first_occurrence_and_preserves_other_lines(spark):
    rows = [
        (9, "COPYRIGHT 2031 -- Ärger Ltd.\r\n  indented\n\n---\nHome"),
        (3, "Home\nCopyright 2024, ärger ltd\n---\nhome!\n"),
        (None, "Home\nHOME"),
    ]
    assert collect_sorted_tuples(
        deduplicate_lines(make_docs_df(spark, rows)), "doc_id", "text", "removed_bytes"
    ) == [
        (3, "Home\nCopyright 2024, ärger ltd\n---\n", 6),
        (9, "  indented\n\n---", 36),
        (None, "", 9),
    ]


def test_strips_are_partitioned_by_length_and_line_files_are_deleted_before_comparison(
    spark, monkeypatch, held_files
):
    originals = [
        generate_text(seed, 60)[: 140 + seed % 4] + "a" for seed in range(3000)
    ]
    original_tiles = line_dedup._tiles
    strips = []
    near_duplicates = [
        apply_random_edits(line, 20, seed) for seed, line in enumerate(originals[:40])
    ]

    def tiles_spy(strips_df, rule):
        strips.extend(
            strips_df.orderBy("band", "share")
            .selectExpr("shortest", "longest", "size(nodes) lines")
            .collect()
        )
        return original_tiles(strips_df, rule)

    monkeypatch.setattr(line_dedup, "_STRIP_LINES", 1600)
    monkeypatch.setattr(line_dedup, "_tiles", tiles_spy)
    assert (
        column(
            deduplicate_lines(
                make_docs_df_from_texts(spark, originals + near_duplicates)
            ),
            "text",
            "doc_id",
        )
        == originals + [""] * 40
    )
    assert 1400 < max(strip.lines for strip in strips) <= 1600
    assert all(left.longest <= right.shortest for left, right in pairwise(strips))
    assert any(
        "line" in columns for snapshot in held_files for columns in snapshot.values()
    )
    assert not any("line" in columns for columns in held_files[-1].values())


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1])
def test_similar_length_strips_are_paired_once_and_distant_pairs_are_pruned(
    spark, similarity
):
    rule = LineRule(similarity)
    lengths = [int(100 * 1.1**band) for band in range(24)]
    rows = [
        (band, share, length, length + 4, [band], "line")
        for band, length in enumerate(lengths)
        for share in range(1 + band % 3)
    ]
    schema = "band long, share long, shortest int, longest int, nodes array<long>, lines string"
    with workspace(spark, "strips") as ws:
        strips_df = ws.store_by(spark.createDataFrame(rows, schema), "band")
        actual_pairs = [
            (*tile.one, *tile.other)
            for tile in line_dedup._tiles(strips_df, rule).collect()
        ]
        num_pairs_read = sum(
            left_df.count() * right_df.count()
            for left_df, right_df in line_dedup._iter_neighbouring_strips(
                strips_df, rule
            )
        )
    all_pairs = [(left, right) for left, right in product(rows, rows) if left <= right]
    assert sorted(actual_pairs) == [
        left[:2] + right[:2]
        for left, right in all_pairs
        if left[3] >= int(similarity * right[2])
    ]
    assert num_pairs_read < len(rows) ** 2 / 3


def test_finds_all_collisions_across_batches_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(collisions, "_CELL_KEYS", 100)

    def compute_keys(batch):
        nodes = batch["node"].to_numpy()
        return np.arange(len(nodes)), mix64(
            np.where(nodes % 3 == 0, 0, nodes % 2700).astype(np.uint64)
        )

    collisions_df = collisions.find_key_collisions(
        spark.range(3000, numPartitions=7).toDF("node"), compute_keys, total_keys=3000
    )
    assert column(collisions_df, "node", "node") == [
        node for node in range(3000) if node % 3 == 0 or node % 2700 < 300
    ]


def test_removes_all_duplicate_lines_from_sample_corpus(spark, sample_tables):
    texts = read_sample_texts(sample_tables)
    deduped_texts = dict(
        collect_sorted_tuples(
            queries.line_dedup(spark, sample_tables), "doc_id", "text"
        )
    )
    assert deduped_texts.keys() == texts.keys()
    assert all(
        set(deduped_texts[doc_id].split("\n")) <= {"", *text.split("\n")}
        for doc_id, text in texts.items()
    )
    remaining_lines = [
        normalise_line(line.encode())
        for text in deduped_texts.values()
        for line in text.split("\n")
    ]
    assert len(set(filter(None, remaining_lines))) == len(
        list(filter(None, remaining_lines))
    )


def test_preserves_edge_case_rows_and_removes_long_near_duplicate_line(
    spark, odd_documents, no_documents
):
    near_duplicate_df = make_docs_df(spark, [(8, add_typos(LONG_TEXT, 5, seed=1))])
    deduped_df = deduplicate_lines(
        odd_documents.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduped_df.columns == [*odd_documents.columns, "removed", "removed_bytes"]
    assert sort_rows(collect_sorted_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        [*EDGE_CASE_ROWS, (8, "")]
    )
    assert deduplicate_lines(no_documents).isEmpty()
