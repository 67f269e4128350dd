"""Tokenization that matches the tokenizers library, with a fast path for byte-level BPE vocabularies."""

import json
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from logweir.llm.kernels.texts import TextBatch, list_array
from logweir.llm.kernels.word_cache import TOKEN_IDS_TYPE, WordCache

# The ByteLevel pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Mask of bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.array(
    [value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3) for value in range(256)]
)

# Sentinel that terminates each word passed to tiktoken. No word can contain it, since it would be split at the space.
_WORD_END = "\x01 a\x02"

# tiktoken's regex matching fails on very long runs, so longer words fall back to the tokenizers library.
_MAX_WORD_BYTES = 1000


class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE starts a new token at every space before a word, so texts are encoded word by word through a
    cache. Cache misses are encoded by tiktoken with the same vocabulary, which is several times faster because it
    does not track offsets. All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._json = tokenizer_json
        self._ranks = (
            _to_tiktoken_encoding(spec) if _is_plain_byte_level(spec) else None
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        values = np.frombuffer(texts.data, np.uint8)
        spaces = np.flatnonzero((values[:-1] == ord(" ")) & (self._ranks is not None))
        return self._cache.encode(texts, spaces[_IS_WORD_START[values[spaces + 1]]])

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        runs = groupby(
            words,
            key=lambda word: self._ranks is not None and len(word) <= _MAX_WORD_BYTES,
        )
        return pa.concat_arrays(
            [
                (self._by_rank if fast_path else self._by_library)(list(run))
                for fast_path, run in runs
            ]
        )

    def _by_rank(self, words: list[bytes]) -> pa.ListArray:
        joined = _WORD_END.encode().join([*words, b""]).decode(errors="replace")
        ids = self._ranks.encode_to_numpy(joined, allowed_special="all").view(np.int32)
        ends = np.flatnonzero(ids == ids[-1])
        return list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _by_library(self, words: list[bytes]) -> pa.ListArray:
        texts = (word.decode(errors="replace") for word in words)
        return pa.array(
            [
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            TOKEN_IDS_TYPE,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    merges_cover_vocab = len(_ordinary_tokens(spec)) == 256 + len(merged_ids)
    return (
        not any(unsupported_options)
        and merges_cover_vocab
        and merged_ids == sorted(merged_ids)
    )


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    non_printable = [value for value in range(256) if value not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(non_printable, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in _ordinary_tokens(spec).items()
    }
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_tokens[_WORD_END] = max(*ranks.values(), *added_tokens.values()) + 1
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _ordinary_tokens(spec: dict) -> dict[str, int]:
    added_tokens = {token["content"] for token in spec["added_tokens"]}
    return {
        token: rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
