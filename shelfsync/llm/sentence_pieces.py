"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized by longest-prefix matching against the model's precompiled character map, while
recording the source offset of every normalized byte. The sentencepiece library tokenizes the result
with its own normalizer disabled, and piece boundaries are mapped back through that alignment.
The ids match those the library produces for the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from shelfsync.llm.tasks import pieces
from shelfsync.llm.tasks.normalizer import NormalizerSpec
from shelfsync.llm.text import apply_block_udf
from shelfsync.llm.vocabularies import read_vocabulary
from shelfsync.storage.paths import Location

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_WHITESPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_WIRE_TYPE_SIZES = {1: 8, 5: 4}
# A serialized normalizer spec with an empty character map and all three options disabled.
# Appending it to a model overrides the model's own settings.
_DISABLED_NORMALIZER_SPEC = (
    b"\x1a\x08" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00" + b"\x28\x00"
)


@dataclass(frozen=True)
class PieceCodec:
    """Column functions that encode and decode text with a SentencePiece model."""

    model: pieces.PieceModel = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> PieceCodec:
        return cls.from_bytes(read_vocabulary(spark, path))

    @classmethod
    def from_bytes(cls, content: bytes) -> PieceCodec:
        """Load a serialized model. Raises ValueError if its normalizer prevents offset tracking."""
        return cls(
            pieces.PieceModel(
                content,
                _parse_normalizer_spec(content),
                content + _DISABLED_NORMALIZER_SPEC,
            )
        )

    def encode(self, text: Column | str, round_trip: bool = False) -> Column:
        """Encode text as a struct of token ``ids``, without BOS or EOS, and their byte spans.

        Piece n covers the UTF-8 bytes from ``begins[n]`` to ``ends[n]``, exclusive. If a character
        produces several pieces, the last gets its span and the others get empty spans. Null or
        empty text produces no pieces. With ``round_trip``, ``decoded`` holds the decoded ids.
        """
        schema_ddl = "ids array<int>, begins array<int>, ends array<int>"
        encode_fn = partial(pieces.encode, self.model, round_trip)
        return apply_block_udf(
            text,
            encode_fn,
            f"{schema_ddl}, decoded string" if round_trip else schema_ddl,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array to text. Null ids are skipped, and a null array counts as empty."""
        model = self.model.whole

        def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return pieces.decode(model, batches)

        return arrow_udf(evaluate, "string")(coalesce(array_compact(ids), array()))


def encode_documents(
    docs: DataFrame, codec: PieceCodec, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the fields of ``PieceCodec.encode``, without a shuffle.

    Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null text is treated as empty, and long text is not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    encoded = docs.select("doc_id", codec.encode("text", round_trip).alias("encoded"))
    return encoded.select("doc_id", "encoded.*")


def _parse_normalizer_spec(model: bytes) -> NormalizerSpec:
    settings = {_TRAINER: {}, _NORMALIZER: {}}
    has_user_defined_symbols = False
    for field_number, message in _iter_protobuf_fields(model):
        if field_number == _PIECE:
            has_user_defined_symbols |= (
                _PIECE_TYPE,
                _USER_DEFINED,
            ) in _iter_protobuf_fields(message)
        elif field_number in settings:
            settings[field_number].update(_iter_protobuf_fields(message))
    normalizer = settings[_NORMALIZER]
    options = (_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    spec = NormalizerSpec(
        normalizer.get(_CHARACTER_MAP, b""),
        *(bool(normalizer.get(option, True)) for option in options),
    )
    if settings[_TRAINER].get(_WHITESPACE_AS_SUFFIX_FIELD):
        raise ValueError("Models that mark the ends of words are not supported")
    if has_user_defined_symbols and (
        spec.character_map or spec.remove_extra_whitespaces
    ):
        raise ValueError(
            "Models with symbols that bypass their normalizer are not supported"
        )
    return spec


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value, shift = 0, 0
        while (byte := stream.read(1)[0]) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read(_WIRE_TYPE_SIZES.get(wire_type) or read_varint())
        )
