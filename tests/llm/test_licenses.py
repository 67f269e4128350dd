"""Tests for license scanning: parity with SQL and brute-force substring search, and matching of edited notices."""

import re

from hypothesis import given
from hypothesis import strategies as st

from logweir.llm import queries, queries_sql
from logweir.llm.kernels.suffix_automaton import SuffixAutomaton
from logweir.llm.license_texts import TEMPLATES
from logweir.llm.licenses import MENTION_SCORE, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df_from_texts,
    generate_text,
    run_sql,
    sort_rows,
    write_table,
)
from tests.support.results import (
    assert_same_rows,
    column,
    records,
    collect_sorted_tuples,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@given(
    st.lists(st.text("abc", min_size=1, max_size=8), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    for end, (match_length, state) in enumerate(
        automaton.matching_statistics(text.encode()), start=1
    ):
        assert match_length == max(
            length
            for length in range(end + 1)
            if text[end - length : end] in "|".join(sequences)
        )
        for length in range(1, match_length + 1):
            assert sorted(automaton.places(state, length)) == [
                (index, sequence_end)
                for index, sequence in enumerate(sequences)
                for sequence_end in range(1, len(sequence) + 1)
                if sequence[:sequence_end].endswith(text[end - length : end])
            ]


def test_license_mentions_match_sql(spark, sample_tables, tmp_path):
    texts = [
        None,
        "",
        "CC-BY cc by\nCC_BY",
        "MIT\tLicense; the Apache License",
        "mit licenses",
        "cc byé",
    ]
    texts += [
        "gnu general",
        "GNU GNU General Public License",
        "MİT License",
        "the MIT License under CC BY-NC 4.0",
    ]
    for data_dir in (
        sample_tables,
        write_table(make_docs_df_from_texts(spark, texts), tmp_path, "documents"),
    ):
        expected = run_sql(queries_sql.LICENSE_MENTIONS, data_dir, "documents")
        assert_same_rows(
            queries.license_scan(spark, data_dir).drop("labels", "score"), expected
        )


def test_each_template_matches_fully_with_only_its_own_label(spark):
    texts = [
        f"{generate_text(1, 7)}\n{text.upper()}\n{generate_text(2, 20)}"
        for _, text in TEMPLATES
    ]
    notices = column(
        scan_licenses(make_docs_df_from_texts(spark, texts)), "notices", "doc_id"
    )
    for index, (label, text) in enumerate(TEMPLATES):
        end = 7 + len(re.findall(WORD_PATTERN, text))
        assert notices[index] == [
            {"label": label, "start": 7, "end": end, "template": index, "coverage": 1.0}
        ]


def test_matches_are_chained_only_in_order_and_across_short_gaps(spark):
    words = generate_text(3, 20).split()
    head = " ".join(words[:10])
    tail = " ".join(words[10:])
    texts = [
        " ".join([*words[:8], "changed", *words[10:]]),
        f"{head} {generate_text(4, 10)} {tail}",
        f"{head} {generate_text(4, 11)} {tail}",
        f"{tail} {head}",
        f"{head} {head}",
        f"{head} {tail} and again {head} {tail}",
    ]
    scanned_df = scan_licenses(
        make_docs_df_from_texts(spark, texts),
        phrases=[],
        templates=[("own", " ".join(words))],
    )
    notices = column(scanned_df, "notices", "doc_id")
    spans = [
        [(notice["start"], notice["end"], notice["coverage"]) for notice in doc_notices]
        for doc_notices in notices
    ]
    assert spans == [
        [(0, 19, 0.9)],
        [(0, 30, 1.0)],
        [],
        [],
        [],
        [(0, 20, 1.0), (22, 42, 1.0)],
    ]


def test_notices_add_labels_and_increase_score(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "An MIT license?",
        "no terms",
        f"{LONG_TEXT} All rights reserved",
    ]
    rows = records(scan_licenses(make_docs_df_from_texts(spark, texts)), "doc_id")
    assert [(row["labels"], row["score"]) for row in rows] == [
        (["cc-by", "cc-by-nc"], 1.0),
        (["mit"], MENTION_SCORE),
        ([], 0.0),
        (["all-rights-reserved"], 1.0),
    ]


def test_scans_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        (doc_id, len(re.findall(WORD_PATTERN, text or "")), 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        collect_sorted_tuples(
            scan_licenses(odd_documents), "doc_id", "n_words", "score"
        )
    ) == sort_rows(expected)
    assert scan_licenses(no_documents).isEmpty()
