"""Tests that token IDs, byte offsets and decoded text match the sentencepiece library."""

import hashlib
from importlib.resources import files

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfsync.llm.queries import PIECE_MODEL, piece_round_trip
from shelfsync.llm.sentence_pieces import PieceCodec, encode_documents
from shelfsync.llm.tasks.pieces import PieceEncoder
from shelfsync.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    random_text,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

# Characters that the built-in normalization rules delete, expand, compose, or replace with spaces.
EDGE_CASE_CHARACTERS = (
    "  \t\n\x00\x01aAe\u0301\u0323ﬁ㍿ｶﾞ¨\u3000\u200b▁ﷺ\u1100\u1161\u11a8😀²"
)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec.load(spark, resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library(codec):
    return SentencePieceProcessor(model_proto=codec.model.whole)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field (bytes or an embedded message)."""
    size = len(payload)
    header = [field_number << 3 | 2]
    while size >= 0x80:
        size, header = size >> 7, [*header, size & 0x7F | 0x80]
    return bytes([*header, size]) + payload


@pytest.fixture(
    scope="module",
    params=[
        (None, 1, 0),
        (None, 1, 1),
        ("nmt_nfkc", 1, 1),
        ("nfkc_cf", 0, 1),
        ("nmt_nfkc", 1, 0),
    ],
    ids=str,
)
def variant(request, codec):
    """Return our encoder and the reference processor for a model with a patched normalizer spec."""
    rule_name, add_dummy_prefix, remove_extra_whitespaces = request.param
    charsmap = (
        (files("sentencepiece") / f"package_data/{rule_name}.bin").read_bytes()
        if rule_name
        else b""
    )
    options = bytes([3 << 3, add_dummy_prefix, 4 << 3, remove_extra_whitespaces])
    model_proto = codec.model.whole + encode_protobuf_field(
        3, encode_protobuf_field(2, charsmap) + options
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    return PieceEncoder(PieceCodec.from_bytes(model_proto).model), processor


@given(st.text(EDGE_CASE_CHARACTERS) | st.text())
@example(" ¨ a  ﬁ\u3000\u3000ｶﾞ ")
@example("a ▁ ")
@example((random_text(0, 300) + " " * 40) * 9 + " " * 5000)
@settings(deadline=None, max_examples=300)
def test_ids_and_offsets_match_reference_for_each_normalizer(variant, text):
    encoder, processor = variant
    ids, offsets = encoder(text.encode())
    expected = processor.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets[:-1], offsets[1:])) == expected["offsets"]


def test_round_trip_digests_match_reference(spark, sample, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"])
        texts = (",".join(map(str, ids)), library.decode(ids))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        return row["doc_id"], len(ids), *digests, len(row["text"].encode())

    rows = query_duckdb(sample, "FROM documents ORDER BY doc_id")
    assert collect_sorted_tuples(piece_round_trip(spark, sample)) == list(
        map(build_expected_row, rows)
    )


def test_edge_case_encoding_and_decoding_match_reference(spark, codec, library):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)]),
        (99, "a"),
        (99, "a"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), codec, True
    )
    actual = records(encoded_df.withColumn("again", codec.decode("ids")))
    assert len(actual) == len(rows)
    for row in actual:
        text = (dict(rows)[row["doc_id"]] or "").encode()
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == row["again"] == (library.decode(row["ids"]) or "")
        assert (
            b"".join(text[begin:end] for begin, end in zip(row["begins"], row["ends"]))
            == text
        )


def test_null_ids_decode_to_empty_string(spark, codec, library):
    (token_id,) = library.encode("a")
    ids_df = spark.sql(f"VALUES (NULL), (array(NULL, {token_id})) AS rows (ids)")
    assert collect_sorted_tuples(ids_df.select(codec.decode("ids").alias("text"))) == [
        ("",),
        ("a",),
    ]


def test_rejects_model_that_treats_whitespace_as_suffix(codec):
    whitespace_suffix_spec = encode_protobuf_field(2, bytes([0xC0, 0x01, 1]))
    with pytest.raises(ValueError, match="ends of words"):
        PieceCodec.from_bytes(codec.model.whole + whitespace_suffix_spec)


def test_empty_input_returns_no_rows(spark, codec):
    assert records(encode_documents(documents(spark, []), codec)) == []
