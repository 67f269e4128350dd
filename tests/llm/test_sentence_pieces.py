"""Tests for token IDs, spans and decoding against the SentencePiece library. Invalid UTF-8 inputs are synthetic."""

import hashlib
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from logweir.llm import queries
from logweir.llm.kernels.piece_model import parse_piece_model
from logweir.llm.kernels.texts import TextBatch
from logweir.llm.sentence_pieces import decode_pieces, encode_pieces
from logweir.llm.tables import get_tokenizer_path
from logweir.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df_from_texts,
    read_sample_texts,
    sort_rows,
)
from tests.support.results import column, records, collect_sorted_tuples

VARIANTS = [
    "plain",
    "nfkc",
    "nfkc collapsed",
    "nfkc collapsed suffix",
    "nfkc unknowns protected",
]

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\t",
    "\n",
    "　",
    "​",
    "\x00",
    "\x01",
    "▁",
    "ﬁ",
    "㍿",
    "Ａ",
    "e",
    "́",
    "¨",
    "ｶ",
    "ﾞ",
]
EDGE_CASE_FRAGMENTS += ["word", "The", "12", "📦", "𝔘", "倉", "™", "<s>", "�"]
BYTE_FRAGMENTS = st.sampled_from(
    [*map(str.encode, EDGE_CASE_FRAGMENTS), b"\xff", b"\xe2\x96", b"\x80"]
) | st.text(max_size=2).map(str.encode)


@cache
def model_bytes(variant: str = "plain") -> bytes:
    """Serialize the public model, which has no normalisation rules, with variant settings that mimic other models."""
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_VOCABULARY).read_bytes()
    )
    if "nfkc" in variant:
        nfkc_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = nfkc_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = "collapsed" in variant
    model.trainer_spec.treat_whitespace_as_suffix = "suffix" in variant
    model.trainer_spec.byte_fallback = "unknowns" not in variant
    for piece in model.pieces:
        if "unknowns" in variant and piece.type == piece.BYTE:
            piece.type = piece.NORMAL
        if "protected" in variant and piece.piece in ("™", "word"):
            piece.type = piece.USER_DEFINED
    return model.SerializeToString()


@cache
def library(variant: str = "plain") -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_bytes(variant))


@cache
def taken_apart(variant: str):
    return parse_piece_model(model_bytes(variant))


@pytest.mark.parametrize("variant", VARIANTS)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join), min_size=1, max_size=3))
def test_token_ids_and_spans_match_sentencepiece(variant, texts):
    encoded = {
        name: values.to_pylist()
        for name, values in taken_apart(variant).encode(TextBatch.of(texts)).items()
    }
    expected = [library(variant).encode_as_proto(text).pieces for text in texts]
    for name, field in {"ids": "id", "starts": "begin", "ends": "end"}.items():
        assert encoded[name] == [
            [getattr(piece, field) for piece in pieces] for pieces in expected
        ]


def test_spans_refer_to_text_before_normalisation(spark, tmp_path):
    (tmp_path / "nfkc.model").write_bytes(model_bytes("nfkc collapsed"))
    text = "  Ｔｈｅ   ﬁrst"
    (row,) = records(
        encode_pieces(
            make_docs_df_from_texts(spark, [text]),
            f"{tmp_path}/nfkc.model",
            round_trip=True,
        )
    )
    spans = zip(row["starts"], row["ends"], strict=True)
    assert [text.encode()[start:end].decode() for start, end in spans] == [
        "Ｔｈｅ",
        "   ﬁrst",
    ]
    assert row["decoded"] == "The first"


def test_sample_corpus_digests_match_sentencepiece(spark, sample_tables):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in sorted(read_sample_texts(sample_tables).items()):
        token_ids = library().encode(text)
        digests = sha256(",".join(map(str, token_ids))), sha256(
            library().decode(token_ids)
        )
        expected.append((doc_id, len(token_ids), *digests, len(text.encode())))
    actual_df = queries.sentence_piece_round_trip(spark, sample_tables)
    assert collect_sorted_tuples(actual_df, *actual_df.columns) == expected


def test_round_trips_edge_case_rows_and_empty_input(odd_documents, no_documents):
    tokenizer_path = get_tokenizer_path(queries.PIECE_VOCABULARY)
    decoded_df = decode_pieces(
        encode_pieces(odd_documents, tokenizer_path), tokenizer_path
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(
        collect_sorted_tuples(decoded_df, "doc_id", "decoded")
    ) == sort_rows(expected)
    assert decode_pieces(
        encode_pieces(no_documents, tokenizer_path), tokenizer_path
    ).isEmpty()


def test_decodes_null_and_out_of_range_token_ids(spark):
    token_id_lists = [
        None,
        [],
        [None],
        [-1],
        [32_000],
        [1, *library().encode("hello"), 2],
    ]
    input_df = create_local_df(
        spark,
        [(n, token_ids, 0) for n, token_ids in enumerate(token_id_lists)],
        "n int, ids array<long>, decoded int",
    )
    unk_text = library().decode([library().unk_id()])
    decoded_df = decode_pieces(input_df, get_tokenizer_path(queries.PIECE_VOCABULARY))
    assert column(decoded_df, "decoded", "n") == [
        None,
        "",
        unk_text,
        unk_text,
        unk_text,
        "hello",
    ]
