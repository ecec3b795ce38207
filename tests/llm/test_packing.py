"""Test that sequence packing preserves each document's token IDs exactly."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from linkloom.llm import word_cache
from linkloom.llm.corpus import PACKING_TOKENIZER, tokenizer_file
from linkloom.llm.packing import TOKEN_TYPE
from linkloom.llm.queries import packed_pieces
from tests.brute_force import group_by
from tests.llm.support import read_table_rows

TEXT_FRAGMENTS = [
    *"ab1   \n\n\t\x1f\x85\u00a0\u2003\u3000é日.,!'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(PACKING_TOKENIZER)


def edge_case_texts(seed, count):
    rng = Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(count)
    ]


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_encoder_matches_reference_tokenizer_across_cache_evictions(path, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 100_000)
    encoder = word_cache.ByteLevelEncoder(Tokenizer.from_file(path))
    latin_texts = [f"a{chr(code)}b x{chr(code)}.) {chr(code)}" for code in range(0x180)]
    for texts in [
        [""],
        latin_texts,
        *(edge_case_texts(seed, 1_000) for seed in range(6)),
    ]:
        sliced = pa.array(["cut off", *texts])[1:]
        assert encoder.encode(sliced).to_pylist() == reference_token_ids(path, texts)


def test_splits_documents_by_binary_decomposition_of_length(spark, path, small_archive):
    rows = packed_pieces(spark, small_archive).collect()
    by_document = group_by(sorted(rows), lambda row: row.doc_id)
    corpus = read_table_rows(small_archive, "documents")
    for document, ids in zip(
        corpus, reference_token_ids(path, [row["text"] for row in corpus])
    ):
        ids, start = np.array([*ids, 0], TOKEN_TYPE), 0
        remainder_lengths = [2**bit for bit in range(9, -1, -1) if len(ids) >> bit & 1]
        lengths = [1024] * (len(ids) // 1024) + remainder_lengths
        for piece, length in zip(by_document[document["doc_id"]], lengths, strict=True):
            checksum = zlib.crc32(ids[start : start + length].tobytes())
            assert (*piece[1:5], piece.offset) == (start, length, checksum, len(ids), 0)
            start += length
    sequence_lengths = [
        row.length for row in sorted(rows, key=lambda row: row.sequence_id)
    ]
    assert sequence_lengths == sorted(sequence_lengths, reverse=True)
