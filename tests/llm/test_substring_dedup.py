"""Test paragraph and substring deduplication against brute force, using synthetic duplicates and typos."""

import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from logweir.llm import jaccard, queries
from logweir.llm.buckets import similar_groups
from logweir.llm.substring_dedup import ParagraphRule, deduplicate_substrings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    make_docs_df,
    make_docs_df_from_texts,
    generate_text,
    read_sample_texts,
    sort_rows,
    add_typos,
)
from tests.support.results import column, records, collect_sorted_tuples


def get_word_ngrams(text: str, width: int) -> list[tuple]:
    words = text.encode().lower().split()
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def similar(one: str, other: str) -> bool:
    left_shingles = set(get_word_ngrams(one, 5))
    right_shingles = set(get_word_ngrams(other, 5))
    return (
        len(left_shingles & right_shingles) / len(left_shingles | right_shingles) >= 0.8
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_limit(similarity):
    bands, rows = ParagraphRule(similarity=similarity).banding()
    assert bands * rows <= 128
    assert 1 - (1 - similarity**rows) ** bands >= 0.999


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="hash functions"):
        ParagraphRule(similarity=0.1, max_hashes=16)


def test_paragraph_similarity_and_length_thresholds_are_inclusive(spark):
    words = generate_text(1, 104).split()
    short_text = generate_text(2, 49)
    repeated_text = generate_text(3, 50)
    # The second and third texts share 80 and 79 of the first paragraph's 100 shingles.
    texts = [
        " ".join(words),
        " ".join(words[:84]).replace("a", "A"),
        " ".join(words[21:]),
        short_text,
        short_text,
    ]
    texts += [f"{repeated_text}\nbetween\n{repeated_text}\nafter"]
    deduped_df = deduplicate_substrings(
        make_docs_df_from_texts(spark, texts), verbatim_passages=False
    )
    assert column(deduped_df, "text", "doc_id") == [
        texts[0],
        "",
        texts[2],
        short_text,
        short_text,
        f"{repeated_text}\nbetween\nafter",
    ]


@pytest.mark.usefixtures("crowded")
def test_large_bucket_with_transitive_matches_and_outliers_matches_brute_force(spark):
    texts = [
        add_typos(generate_text(1, 90), 1 + seed % 3, seed) for seed in range(70)
    ] + [generate_text(2, 90)]
    for seed in range(8):
        texts.append(add_typos(texts[-1], 1, seed))
    random.Random(1).shuffle(texts)
    expected = [
        texts[index] if index == root else ""
        for index, root in enumerate(find_connected_components(texts, similar))
    ]
    assert 15 < expected.count("") < 65
    with_duplicates_df = make_docs_df_from_texts(spark, texts).union(
        make_docs_df_from_texts(spark, texts[:30])
    )
    deduped_df = deduplicate_substrings(with_duplicates_df, verbatim_passages=False)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sorted(
        [*enumerate(expected), *enumerate(expected[:30])]
    )


@pytest.mark.usefixtures("crowded")
def test_skips_comparing_paragraphs_that_only_share_a_quote(spark, monkeypatch):
    texts = [
        f"{generate_text(1, 60)} own{seed} {generate_text(seed, 2 + seed % 25)}"
        for seed in range(100, 600)
    ]
    compared = set()

    def spy_similar_groups(members, contents, *args):
        compared.update(
            text.decode()
            for (text,) in collect_sorted_tuples(
                contents.join(members, "node", "left_semi"), "text"
            )
        )
        return similar_groups(members, contents, *args)

    monkeypatch.setattr(jaccard, "similar_groups", spy_similar_groups)
    deduped_texts = column(
        deduplicate_substrings(
            make_docs_df_from_texts(spark, texts), verbatim_passages=False
        ),
        "text",
        "doc_id",
    )
    # With 56 shared shingles, a matching pair can have at most 14 unshared words in total. The first paragraph has 3.
    near_duplicates = [text for text in texts if len(text.split()) <= 71]
    assert deduped_texts == [
        "" if text in near_duplicates[1:] else text for text in texts
    ]
    assert compared == set(near_duplicates)


def wrap_text(text: str, width: int) -> str:
    return "\n".join(map(" ".join, batched(text.split(), width)))


def test_removes_near_duplicate_passage_of_short_lines_and_keeps_surrounding_lines(
    spark,
):
    texts, expected = [], []
    for seed, (width, copy_width) in enumerate(
        [(45, 45), (9, 9), (1, 1), (90, 45), (45, 90)]
    ):
        words = generate_text(seed, 90).split()
        before = generate_text(seed + 10, 7)
        after = generate_text(seed + 20, 3)
        original = wrap_text(" ".join(words), width)
        copy = wrap_text(" ".join([*words[:44], "changed", *words[45:]]), copy_width)
        texts += [original, f"{before}\n{copy}\n{after}"]
        expected += [original, f"{before}\n{after}"]
    # Overlapping windows link a previously seen passage to a new one, whose first occurrence must be kept.
    seen_text = wrap_text(generate_text(30, 70), 2)
    new_text = wrap_text(generate_text(31, 70), 2)
    short_text = wrap_text(generate_text(32, 49), 7)
    texts += [
        seen_text,
        f"{seen_text}\n{new_text}",
        f"{seen_text}\n{add_typos(new_text, 1, seed=1)}",
        short_text,
        short_text,
    ]
    expected += [seen_text, new_text, "", short_text, short_text]
    deduped_df = deduplicate_substrings(
        make_docs_df_from_texts(spark, texts), verbatim_passages=False
    )
    assert column(deduped_df, "text", "doc_id") == expected


def test_releases_each_large_intermediate_table_before_writing_the_next(
    spark, held_files
):
    passage = wrap_text(generate_text(1, 90), 9)
    deduped_df = deduplicate_substrings(
        make_docs_df_from_texts(spark, [passage, add_typos(passage, 1, seed=1)])
    )
    assert column(deduped_df, "text", "doc_id") == [passage, ""]
    column_snapshots = [
        {name for columns in files.values() for name in columns} for files in held_files
    ]
    assert {"signature", "anchor", "shingle"} <= set().union(*column_snapshots)
    assert all(
        names.isdisjoint({"anchor", "shingle"})
        for names in column_snapshots
        if "signature" in names
    )
    assert column_snapshots[-1].isdisjoint({"signature", "shingle", "tiles"})


def test_removes_duplicate_passage_within_and_across_paragraphs(spark):
    passage = generate_text(1, 50)
    too_short = generate_text(2, 49)
    multiline_passage = passage.replace(" ", "\n", 3)
    texts = [
        f"{generate_text(3, 80)} {passage} {generate_text(4, 80)} {too_short}",
        f"{generate_text(5, 80)} {passage} {generate_text(6, 80)} {too_short}",
        f"{generate_text(7, 80)} {multiline_passage}\n{generate_text(8, 80)}",
    ]
    deduped_rows = records(
        deduplicate_substrings(make_docs_df_from_texts(spark, texts)), "doc_id"
    )
    expected = [
        texts[0],
        f"{generate_text(5, 80)} {generate_text(6, 80)} {too_short}",
        f"{generate_text(7, 80)}\n{generate_text(8, 80)}",
    ]
    assert [row["text"] for row in deduped_rows] == expected
    (span,) = deduped_rows[1]["removed"]
    assert texts[1].encode()[span["start"] : span["end"]].decode() == f"{passage} "


@pytest.mark.usefixtures("crowded")
def test_overlapping_passage_removal_matches_brute_force(spark):
    rng = random.Random(2)
    source_words = generate_text(1, 400).split() + ["again"] * 40
    fragments = (
        source_words[start : start + rng.randrange(5, 40)]
        for start in rng.choices(range(len(source_words)), k=120)
    )
    # With one word per line, every window is also a run of short lines, which can match within its own document.
    texts = [
        "\n".join(next(fragments) + next(fragments) + next(fragments))
        for _ in range(40)
    ]
    seen_windows = set()
    expected = []
    shingled_windows = []
    for doc_id, text in enumerate(texts):
        removed_positions = {
            start + offset
            for start, window in enumerate(get_word_ngrams(text, 12))
            if window in seen_windows
            for offset in range(12)
        }
        for start, window in enumerate(get_word_ngrams(text, 12)):
            shingles = get_word_ngrams(b" ".join(window).decode(), 5)
            shingle_set = set(shingles)
            for end, prior_set in shingled_windows:
                if (
                    end <= (doc_id, start)
                    and not shingle_set.isdisjoint(prior_set)
                    and len(shingle_set & prior_set) / len(shingle_set | prior_set)
                    >= 0.8
                ):
                    shared_positions = [
                        start + offset
                        for offset, shingle in enumerate(shingles)
                        if shingle in prior_set
                    ]
                    removed_positions.update(
                        range(shared_positions[0], shared_positions[-1] + 5)
                    )
            shingled_windows.append(((doc_id, start + 12), shingle_set))
        expected.append(
            "\n".join(
                word
                for position, word in enumerate(text.split())
                if position not in removed_positions
            )
        )
        seen_windows.update(get_word_ngrams(text, 12))
    deduped_df = deduplicate_substrings(
        make_docs_df_from_texts(spark, texts), ParagraphRule(min_words=12)
    )
    assert column(deduped_df, "text", "doc_id") == expected


def test_removes_all_duplicates_and_preserves_unique_documents_in_sample_corpus(
    spark, sample_tables
):
    texts = read_sample_texts(sample_tables)
    output_ngrams, seen_ngrams = set(), set()
    for doc_id, deduped_text in collect_sorted_tuples(
        queries.substring_dedup(spark, sample_tables), "doc_id", "text"
    ):
        assert output_ngrams.isdisjoint(get_word_ngrams(deduped_text, 50))
        output_ngrams.update(get_word_ngrams(deduped_text, 50))
        short_ngrams = get_word_ngrams(texts[doc_id], 15)
        if seen_ngrams.isdisjoint(short_ngrams) and len(set(short_ngrams)) == len(
            short_ngrams
        ):
            assert deduped_text == texts[doc_id]
        seen_ngrams.update(short_ngrams)


def test_preserves_edge_case_rows_and_columns_and_removes_long_duplicate(
    spark, odd_documents, no_documents
):
    duplicates_df = make_docs_df(
        spark, [(8, f"{LONG_TEXT} more"), (None, generate_text(5, 60))]
    )
    docs_df = odd_documents.unionByName(
        duplicates_df, allowMissingColumns=True
    ).withColumn("removed", F.lit("replaced"))
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_bytes"]
    assert sort_rows(collect_sorted_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        [*EDGE_CASE_ROWS, (8, ""), (None, "")]
    )
    assert deduplicate_substrings(no_documents).isEmpty()
