"""Tests for sequence packing: parity with the tokenizers library, and sequence and batch numbering."""

import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import queries
from logweir.llm.kernels import word_cache
from logweir.llm.kernels.byte_pairs import TextEncoder
from logweir.llm.kernels.texts import TextBatch
from logweir.llm.packing import pack_sequences, write_buckets
from logweir.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df_from_texts,
    generate_text,
    read_sample_texts,
    sort_rows,
)
from tests.support.results import records, collect_sorted_tuples


def read_vocabulary(name: str = queries.PACKING_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_vocabulary())


def assert_same_token_ids(
    encoder: TextEncoder, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    token_ids, offsets = encoder.encode(TextBatch.of(text.encode() for text in texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "\x1c",
        "'",
        "s",
        "ll",
        "word",
        "é",
        "7",
        ",",
        "<|endoftext|>",
    ]
)
EDGE_CASE_FRAGMENTS |= st.sampled_from(["\x01", " a", "\x02"])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_cached_token_ids_match_reference_tokenizer(encoder, library, texts):
    assert_same_token_ids(encoder, library, texts)


def test_unicode_pretokenization_matches_reference_tokenizer(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 10_000)
    for block_start in range(0, 0x20000, 0x800):
        chars = [
            chr(code_point)
            for code_point in range(block_start, block_start + 0x800)
            if not 0xD800 <= code_point < 0xE000
        ]
        assert_same_token_ids(
            encoder,
            library,
            ["".join(f"a{char}'s 1{char}'t  {char}," for char in chars)],
        )


def test_encodes_long_runs_of_repeated_characters(encoder, library):
    assert_same_token_ids(
        encoder, library, [f"a{' ' * 1_200_000}b c", f"one {'x' * 300_000} two"]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    prefix_space_spec = json.loads(read_vocabulary())
    prefix_space_spec["pre_tokenizer"]["add_prefix_space"] = True
    for spec in (json.dumps(prefix_space_spec), read_vocabulary("word_bpe_49k.json")):
        assert_same_token_ids(
            TextEncoder(spec),
            Tokenizer.from_str(spec),
            ["", "Two  Words.\n", generate_text(1, 200)],
        )


def test_sequences_cover_sample_documents_without_gaps_or_overlap(
    spark, sample_tables, library
):
    expected = []
    for doc_id, text in sorted(read_sample_texts(sample_tables).items()):
        token_ids = np.array(
            [*library.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        while start < len(token_ids):
            length = min(1024, 1 << (len(token_ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(token_ids[start : start + length]),
                    len(token_ids),
                    0,
                )
            )
            start += length
    packed_df = queries.sequence_packing(spark, sample_tables)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset"
        )
        == expected
    )
    assert collect_sorted_tuples(packed_df, "sequence_id") == [
        (sequence_id,) for sequence_id in range(len(expected))
    ]


def test_buckets_are_numbered_longest_first_and_batches_are_filled(spark, tmp_path):
    docs_df = make_docs_df_from_texts(
        spark, [generate_text(seed, seed) for seed in range(80)]
    ).repartition(5)
    packed_df = pack_sequences(
        docs_df,
        get_tokenizer_path(queries.PACKING_VOCABULARY),
        max_length=16,
        batch_tokens=32,
    )
    sequences = records(packed_df, "sequence_id")
    assert [row["length"] for row in sequences] == sorted(
        (row["length"] for row in sequences), reverse=True
    )
    token_counts = defaultdict(Counter)
    for row in sequences:
        token_counts[row["length"]][row["batch"]] += len(row["ids"]) // 4
    for batch_sizes in token_counts.values():
        assert list(batch_sizes) == list(range(len(batch_sizes)))
        assert all(
            batch_sizes[batch_id] == 32 for batch_id in range(len(batch_sizes) - 1)
        )
    write_buckets(packed_df, f"{tmp_path}/packed")
    assert {path.name for path in tmp_path.glob("packed/length=*")} == {
        f"length={2**exponent}" for exponent in range(5)
    }


def test_packs_edge_case_rows_and_empty_input(odd_documents, no_documents, library):
    tokenizer_path = get_tokenizer_path(queries.PACKING_VOCABULARY)
    packed_df = pack_sequences(odd_documents, tokenizer_path, end_id=50256)
    expected = [
        (doc_id, len(library.encode(text or "").ids) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        collect_sorted_tuples(packed_df.filter("start = 0"), "doc_id", "doc_tokens")
    ) == sort_rows(expected)
    assert sum(
        length for (length,) in collect_sorted_tuples(packed_df, "length")
    ) == sum(num_tokens for _, num_tokens in expected)
    assert collect_sorted_tuples(packed_df.filter("doc_id = 1"), "ids") == [
        ((50256).to_bytes(4, "little"),)
    ]
    assert pack_sequences(no_documents, tokenizer_path).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(no_documents, tokenizer_path, max_length=1000)
