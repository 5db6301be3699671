"""SentencePiece encoding and decoding, with each encoded piece aligned to its source offsets."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfsync.llm.tasks.blocks import offsets
from shelfsync.llm.tasks.normalizer import SPACE_MARK, Normalizer, NormalizerSpec

CHUNK_BYTES = 2048
_WORD_START = re.compile(b"(?<!%s)%s" % (SPACE_MARK, SPACE_MARK))


class PieceModel(NamedTuple):
    """The original serialized model, its normalizer spec, and a copy with normalization disabled."""

    whole: bytes
    rules: NormalizerSpec
    segmenter: bytes


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self._normalize = Normalizer(model.rules)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=model.segmenter
        )
        ids = list(range(segmenter.get_piece_size()))
        pieces = [piece.encode() for piece in segmenter.id_to_piece(ids)]
        self._sizes = np.where(
            segmenter.is_byte(ids), 1, [len(piece) for piece in pieces]
        )
        self._has_phrases = any(_WORD_START.search(piece, 1) for piece in pieces)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's piece ids and the source offsets of the piece boundaries."""
        normalized, source_offsets = self._normalize(text)
        ids, sizes = zip(*map(self._segment, self._chunks(normalized)), strict=True)
        return np.concatenate(ids), source_offsets[
            offsets(np.concatenate(sizes))
        ].astype(np.int32)

    def _chunks(self, normalized: bytes) -> Iterator[bytes]:
        """Split at word boundaries to bound SentencePiece's memory, unless a piece can span words."""
        start = 0
        while not self._has_phrases and (
            match := _WORD_START.search(normalized, start + CHUNK_BYTES)
        ):
            yield normalized[start : match.start()]
            start = match.start()
        yield normalized[start:]

    def _segment(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's piece ids and the length of each piece in normalized bytes."""
        ids = np.array(self._segmenter.encode(chunk), np.int32)
        if (ids == self._segmenter.unk_id()).any():
            pieces = self._segmenter.encode_as_pieces(chunk.decode())
            return ids, np.array([len(piece.encode()) for piece in pieces])
        return ids, self._sizes[ids]


def encode(
    model: PieceModel, round_trip: bool, blocks: Iterator[pa.Array]
) -> Iterator[dict]:
    """Encode texts to ``ids`` with ``begins`` and ``ends`` offsets, optionally decoding them back."""
    encoder = PieceEncoder(model)
    decoder = SentencePieceProcessor(model_proto=model.whole)
    for texts in blocks:
        ids, bounds = zip(
            *map(encoder, texts.cast(pa.large_binary()).to_pylist()), strict=True
        )
        yield {
            "ids": ids,
            "begins": [text_bounds[:-1] for text_bounds in bounds],
            "ends": [text_bounds[1:] for text_bounds in bounds],
            "decoded": (
                [decoder.decode(text_ids.tolist()) or "" for text_ids in ids]
                if round_trip
                else None
            ),
        }


def decode(model: bytes, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    decoder = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        yield pa.array(
            [decoder.decode(ids.as_py()) or "" for ids in batch], pa.string()
        )
