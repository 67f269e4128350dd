"""A SentencePiece model that maps each piece to its byte offsets in the original, unnormalised text."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logweir.llm.kernels.normaliser import SPACE_MARK, CharacterMap, Normaliser
from logweir.llm.kernels.texts import (
    TextBatch,
    list_array,
    lengths_to_offsets,
    parent_indices,
)
from logweir.llm.kernels.word_cache import TOKEN_IDS_TYPE, WordCache


@dataclass
class PieceModel:
    """A model split into a normaliser and a segmentation-only copy (``bare``). ``widths`` are piece lengths in bytes."""

    normaliser: Normaliser
    whole: bytes
    bare: bytes
    widths: np.ndarray
    splits_into_words: bool

    def encode(self, texts: TextBatch) -> dict[str, pa.ListArray]:
        """Return each text's token ``ids`` and their ``starts`` and ``ends`` as byte offsets into the original text."""
        aligned = [self.normaliser.normalise(text) for text in texts.to_list()]
        normalised = TextBatch.of(text.data for text in aligned)
        raw_ids, bounds = self._cache.encode(
            normalised, self._word_starts(normalised.data)
        )
        ids = np.where(raw_ids < 0, self._segmenter.unk_id(), raw_ids)
        piece_offsets = lengths_to_offsets(
            np.where(raw_ids < 0, -raw_ids, self.widths[ids])
        )
        # Each text has one more origin than it has bytes, so shift the offsets by the number of preceding texts.
        origins = np.concatenate([text.origins for text in aligned])
        text_indices = parent_indices(bounds)
        starts = origins[piece_offsets[:-1] + text_indices]
        ends = origins[piece_offsets[1:] + text_indices]
        return {
            "ids": list_array(ids, bounds),
            "starts": list_array(starts, bounds),
            "ends": list_array(ends, bounds),
        }

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.widths)), ids, self._decoder.unk_id()
        )
        rows = np.split(
            ids,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())[1:],
        )[:-1]
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [self._decoder.decode(row.tolist()) if len(row) else "" for row in rows],
            pa.string(),
            null_mask,
        )

    def _word_starts(self, data: bytes) -> np.ndarray:
        """Return the start offset of each run of space markers, or no offsets if splitting into words is unsafe."""
        if not self.splits_into_words:
            return np.zeros(0, np.int64)
        values, (first, second, third) = np.frombuffer(data, np.uint8), SPACE_MARK
        marker_offsets = np.flatnonzero(
            (values[:-2] == first) & (values[1:-1] == second) & (values[2:] == third)
        )
        return marker_offsets[np.diff(marker_offsets, prepend=-1) != len(SPACE_MARK)]

    def _segment(self, words: list[bytes]) -> pa.ListArray:
        """Return each word's token ids. Unknown pieces vary in width, so they are encoded as their negated byte length."""
        unk_id = self._segmenter.unk_id()
        segmented = self._segmenter.encode(words, num_threads=1)
        for word, ids in zip(words, segmented, strict=True):
            if unk_id in ids:
                pieces = zip(
                    ids,
                    self._segmenter.encode(word.decode(), out_type=str),
                    strict=True,
                )
                ids[:] = [
                    -len(piece.encode()) if piece_id == unk_id else piece_id
                    for piece_id, piece in pieces
                ]
        return pa.array(segmented, TOKEN_IDS_TYPE)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.bare)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.whole)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segment)


def parse_piece_model(serialised: bytes) -> PieceModel:
    """Parse the contents of a SentencePiece ``.model`` file."""
    model = ModelProto.FromString(serialised)
    piece_types = ModelProto.SentencePiece
    spec = model.normalizer_spec
    normaliser = Normaliser(
        CharacterMap(spec.precompiled_charsmap),
        protected=[
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece_types.USER_DEFINED
        ],
        collapse_spaces=spec.remove_extra_whitespaces,
        add_space=spec.add_dummy_prefix,
        space_is_suffix=model.trainer_spec.treat_whitespace_as_suffix,
        mark_spaces=spec.escape_whitespaces,
    )
    widths = np.array(
        [
            1 if piece.type == piece_types.BYTE else len(piece.piece.encode())
            for piece in model.pieces
        ]
    )
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    return PieceModel(
        normaliser,
        serialised,
        model.SerializeToString(),
        widths,
        _can_segment_by_word(model),
    )


def _can_segment_by_word(model: ModelProto) -> bool:
    """Return whether segmenting word by word gives the same pieces as segmenting the whole text."""
    marker = SPACE_MARK.decode()
    pieces = [piece.piece for piece in model.pieces]
    spans_words = re.compile(f"[^{marker}]{marker}").search
    return (
        model.trainer_spec.model_type == TrainerSpec.BPE
        and marker in pieces
        and not any(map(spans_words, pieces))
    )
