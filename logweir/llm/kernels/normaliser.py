"""SentencePiece text normalisation that maps each output byte to its offset in the original text."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# SentencePiece's substitutes for a space and for an invalid UTF-8 byte.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_SPACE = ord(" ")


class AlignedText(NamedTuple):
    """Normalised text with source offsets: ``data[i:j]`` maps to bytes ``origins[i]:origins[j]`` of the original."""

    data: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie that maps byte sequences to replacements."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack each unit's bit fields (Darts-clone format).
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = charsmap[trie_end:]

    def longest_rules(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the length and replacement of the longest match.

        The trie traversal is vectorised over all offsets and advances one byte at a time.
        """
        if not len(self._labels):
            return {}
        data, rules = np.frombuffer(text, np.uint8), {}
        starts = np.arange(len(text))
        nodes = np.full(len(text), self._offsets[0])
        length = 0
        while len(starts := starts[starts + length < len(text)]):
            labels = data[starts + length]
            nodes = nodes[: len(starts)] ^ labels
            has_edge = self._labels[nodes] == labels
            starts = starts[has_edge]
            nodes = nodes[has_edge]
            length = length + 1
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            for start, offset in zip(
                starts[is_match].tolist(),
                self._values[nodes[is_match]].tolist(),
                strict=True,
            ):
                rules[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rules


@dataclass(frozen=True)
class Normaliser:
    """Applies rules by repeated longest-prefix matching, then applies the model's whitespace settings."""

    characters: CharacterMap
    protected: Sequence[bytes]
    collapse_spaces: bool
    add_space: bool
    space_is_suffix: bool
    mark_spaces: bool

    def normalise(self, text: bytes) -> AlignedText:
        """Normalise ``text`` into the form that the model's segmenter expects."""
        rules, start = self._rules(text), 0
        while (
            self.collapse_spaces
            and (rule := rules.get(start, (1, text[start : start + 1])))[1] == b" "
        ):
            start += rule[0]
        if start == len(text):
            return AlignedText(b"", np.zeros(1, np.int32))
        data, origins = _apply_rules(text, rules)
        if self.collapse_spaces:
            data, origins = _collapse_spaces(data, origins)
        if self.add_space and not self.space_is_suffix:
            data = b" " + data
            origins = np.concatenate((np.int32([start]), origins))
        space = SPACE_MARK if self.mark_spaces else b" "
        widths = np.where(
            np.frombuffer(data + b"\0", np.uint8) == _SPACE, len(space), 1
        )
        data = data.replace(b" ", space)
        origins = np.repeat(origins, widths)
        end = len(data)
        while self.collapse_spaces and data.endswith(space, 0, end):
            end -= len(space)
        data, origins = data[:end], origins[: end + 1]
        if self.add_space and self.space_is_suffix:
            data = data + space
            origins = np.append(origins, [origins[-1]] * len(space))
        return AlignedText(data, origins)

    def _rules(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Return the matching rule at each offset. Protected symbols take precedence over other rules, longest first."""
        rules = dict.fromkeys(
            _invalid_utf8_offsets(text), (1, _REPLACEMENT)
        ) | self.characters.longest_rules(text)
        for symbol in sorted(self.protected, key=len):
            offset = -1
            while (offset := text.find(symbol, offset + 1)) >= 0:
                rules[offset] = len(symbol), symbol
        return rules


def _apply_rules(text: bytes, rules: dict[int, tuple[int, bytes]]) -> AlignedText:
    """Apply the rules from left to right. All bytes of an unchanged character map to the offset of its first byte."""
    is_continuation = (np.frombuffer(text + b"\0", np.uint8) & 0xC0) == 0x80
    char_starts = np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * ~is_continuation
    )
    parts, origins, cursor = [], [], 0
    for offset, (length, replacement) in sorted(rules.items()):
        if offset >= cursor:
            parts += text[cursor:offset], replacement
            origins += char_starts[cursor:offset], np.full(
                len(replacement), offset, np.int32
            )
            cursor = offset + length
    return AlignedText(
        b"".join([*parts, text[cursor:]]),
        np.concatenate([*origins, char_starts[cursor:]]),
    )


def _collapse_spaces(data: bytes, origins: np.ndarray) -> AlignedText:
    """Strip leading spaces from each normalised unit that starts the text or follows a space."""
    is_space = np.frombuffer(data + b"\0", np.uint8) == _SPACE
    last_non_space = np.maximum.accumulate(
        np.where(is_space, -2, np.arange(len(is_space)))
    )
    keep_mask = last_non_space >= np.searchsorted(origins, origins) - 1
    return AlignedText(
        np.frombuffer(data, np.uint8)[keep_mask[:-1]].tobytes(), origins[keep_mask]
    )


def _invalid_utf8_offsets(text: bytes) -> Iterator[int]:
    try:
        text.decode()
    except UnicodeDecodeError:
        offset = -1
        for valid_run in re.split(
            "[\udc80-\udcff]", text.decode(errors="surrogateescape")
        )[:-1]:
            offset += len(valid_run.encode()) + 1
            yield offset
