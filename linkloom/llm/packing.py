"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into pieces of the maximum sequence length, and the remainder into the powers
of two in its binary representation. Each piece is its own sequence and sequences of equal length
form a bucket, so no sequence spans documents or needs padding (Pouransari et al., "Dataset
decomposition", 2024).
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright, xxhash64
from tokenizers import Tokenizer

from linkloom.errors import SettingsError
from linkloom.llm.batches import lengths_to_offsets, slice_texts_by_bytes
from linkloom.llm.columns import text_or_empty, unique_column_name
from linkloom.llm.word_cache import ByteLevelEncoder, CachingEncoder
from linkloom.sources.scratch import materialize

TOKEN_TYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Split documents with `split_documents`, then number the pieces with `assign_sequences`."""
    return assign_sequences(
        split_documents(documents, tokenizer_path, max_length, eos_id)
    )


def split_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the tokens into pieces, longest first.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `token_ids` (little-endian uint32). A
    null or empty text yields one piece containing only the EOS token. Duplicate rows and rows with
    a null id are processed normally, other columns are ignored, and empty input yields no pieces.
    Executors do not need access to the tokenizer file.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise SettingsError("the sequence length must be a power of two")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _load_encoder(tokenizer_json)
            for row_slice in slice_texts_by_bytes(batch["text"]):
                token_ids = encoder.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], token_ids, max_length, eos_id
                )

    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_and_split,
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY",
    )


def assign_sequences(pieces: DataFrame) -> DataFrame:
    """Add a `sequence_id` to each piece, and its `offset` in that sequence, which is always 0.

    Ids are contiguous from 0 across buckets in descending length order, so a range of ids within a
    bucket is an equal-length batch. Each bucket is ordered by row hash, which shuffles it
    deterministically for training. Ids are assigned in parallel across ranges of that hash.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    hash_col, shard_col, first_id_col = (
        unique_column_name(pieces, name) for name in ("draw", "shard", "first_id")
    )
    shard_bits = (
        int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 1
    )
    hashed = pieces.withColumn(hash_col, xxhash64("*"))
    hashed = hashed.withColumn(shard_col, shiftright(hash_col, 64 - shard_bits))

    # This unpartitioned window only processes one row per (length, shard), regardless of input size.
    global_window = Window.orderBy(desc("length"), shard_col)
    preceding_count = F.sum("count").over(global_window) - col("count")
    shard_offsets = (
        hashed.groupBy("length", shard_col)
        .count()
        .select("length", shard_col, preceding_count.alias(first_id_col))
    )
    shard_window = Window.partitionBy("length", shard_col).orderBy(
        hash_col, "doc_id", "start"
    )
    row_number = F.row_number().over(shard_window)
    return hashed.join(shard_offsets, ["length", shard_col]).select(
        *(f"`{name}`" for name in pieces.columns),
        (col(first_id_col) + row_number - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by sequence length, so a data loader can batch by length."""
    sequences.write.partitionBy("length").parquet(output_path)


def _load_encoder(tokenizer_json: str) -> CachingEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if ByteLevelEncoder.suits(tokenizer):
        return ByteLevelEncoder(tokenizer)
    return CachingEncoder(tokenizer, by_word=False)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    text_lengths = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype(TOKEN_TYPE), text_lengths.cumsum(), eos_id
    )
    doc_lengths = text_lengths + 1

    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // bucket_lengths
    piece_counts[:, 1:] %= 2
    piece_lengths = np.repeat(
        np.tile(bucket_lengths, len(piece_counts)), piece_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts.sum(axis=1))

    offsets = lengths_to_offsets(piece_lengths)
    byte_offsets = pa.array(offsets * TOKEN_TYPE.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": pa.Array.from_buffers(
                pa.binary(), len(piece_lengths), buffers
            ),
        }
    )
