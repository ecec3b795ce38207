"""Parity tests for the reimplemented tokenizer against SentencePiece. Small models are synthetic."""

import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from linkloom.errors import SettingsError
from linkloom.llm.corpus import PIECE_MODEL, tokenizer_file
from linkloom.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
)
from linkloom.llm.queries import sentence_piece_round_trip
from linkloom.llm.sentence_pieces import PieceCodec
from tests.llm.support import read_table_rows

TEXT_FRAGMENTS = [
    *"aabbc  \n\t\u00a0\u3000▁é0ﬁＡ日\U0001f9ec\x00",
    " " * 7,
    "the",
    "<s>",
    "<0x41>",
    "<unk>",
]

# Symbols that overlap other pieces and each other, and two that the normalizer would change.
SYMBOLS = [
    (text, 0.0, USER_DEFINED) for text in ("<0", "<0x4", "he", "ca", "▁b", "\n", "ﬁ")
]


def encode_proto_field(field_number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def build_small_model(
    algorithm, byte_fallback=True, prefix=True, squeeze=False, nfkc=False, more=()
):
    rng = Random(1)
    texts = [
        *"▁abcthefiA<>0x41",
        "ab",
        "▁a",
        "bc",
        "abc",
        "th",
        "the",
        "▁the",
        "▁▁",
        "fi",
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        *more,
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.randrange(64, 640) / 64, NORMAL) for text in texts]
    entries = (
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    model_proto = b"".join(encode_proto_field(1, entry) for entry in entries)
    if nfkc:
        model_proto += SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
    model_proto += encode_proto_field(
        2, encode_proto_field(3, algorithm) + encode_proto_field(35, int(byte_fallback))
    )
    return model_proto + encode_proto_field(
        3,
        encode_proto_field(3, int(prefix))
        + encode_proto_field(4, int(squeeze))
        + encode_proto_field(5, 1),
    )


def assert_parity(codec):
    rng = Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)
    ]
    reference = SentencePieceProcessor(model_proto=codec.content)
    ids = codec.encoder()(pa.array(texts))
    for text, encoded, decoded in zip(
        texts, ids.to_pylist(), codec.decoder()(ids).to_pylist()
    ):
        assert encoded == reference.encode(text), repr(text)
        assert decoded == (reference.decode(encoded) or ""), repr(text)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.read(tokenizer_file(PIECE_MODEL))


def test_published_model_matches_sentencepiece(codec):
    assert_parity(codec)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"prefix": False},
        {"squeeze": True},
        {"squeeze": True, "nfkc": True},
        {"more": [("a▁", -1.0, NORMAL), ("a▁b", -0.5, NORMAL)]},
        {"more": SYMBOLS},
        {"more": SYMBOLS, "byte_fallback": False},
        {"more": SYMBOLS, "squeeze": True, "nfkc": True},
    ],
)
def test_model_variants_match_sentencepiece(algorithm, options):
    assert_parity(PieceCodec(build_small_model(algorithm, **options)))


@pytest.mark.parametrize(
    "content",
    [b"", b"{ not a model", build_small_model(BPE, more=[("<spare>", 0.0, UNUSED)])],
)
def test_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(SettingsError):
        PieceCodec(content)


def test_corpus_round_trip_matches_sentencepiece(spark, codec, small_archive):
    reference = SentencePieceProcessor(model_proto=codec.content)
    corpus = read_table_rows(small_archive, "documents")
    expected = {row["doc_id"]: reference.encode(row["text"]) for row in corpus}
    rows = sentence_piece_round_trip(spark, small_archive).collect()
    assert {row.doc_id: row.piece_ids for row in rows} == expected
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
