"""SentencePiece encoding and decoding backed by the `tokenizers` library.

The model file is read and converted once. Before any job starts, the converted tokenizer is
validated against the SentencePiece library on edge-case texts. `check_parity` compares the two
encoders on a full corpus.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkloom.errors import SettingsError
from linkloom.llm.batches import slice_by_size, slice_texts_by_bytes
from linkloom.llm.columns import text_or_empty
from linkloom.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from linkloom.llm.word_cache import ID_LIST_TYPE, CachingEncoder

# Edge cases where tokenizers often differ: boundaries, whitespace, special tokens, rare characters.
PROBES = (
    "",
    "Plain words, 12345 digits and can't.",
    "  two  spaces\tand\r\nline ends \n",
    "<s> </s> <unk> <0x41>",
    "ﬁne ½ Ｗide naïve Straße 日本語 \U0001f9ec\U000e0067",
    *(f"a{' ' * width}b" for width in range(1, 40)),
)

_DECODED_IDS_PER_CALL = 200_000


class PieceCodec:
    """Converts between Arrow arrays of texts and token id lists using a SentencePiece model."""

    def __init__(self, model_proto: bytes, num_threads: int = 2):
        """Build a codec from a serialized model. Each task encodes with `num_threads` threads."""
        model = PieceModel.parse(model_proto)
        self.content = model_proto
        self._threads = num_threads
        self._definition = model.tokenizer().to_str()
        self._normalizer = model.normalizer()
        self._by_word = model.keeps_words_apart()
        self._prefix = " " if model.adds_prefix else ""
        self._dropped_prefix = (
            SPACE_MARKER if model.adds_prefix or model.squeezes_spaces else ""
        )
        is_marker = np.array([piece.text == SPACE_MARKER for piece in model.pieces])
        self._starts_text = ~(is_marker & model.squeezes_spaces)
        self._is_visible = np.array([piece.kind != CONTROL for piece in model.pieces])
        self._require_parity([*PROBES, *(f"{s}a {s}{s} b{s}" for s in model.symbols())])

    @classmethod
    def read(cls, path: str, num_threads: int = 2) -> "PieceCodec":
        """Load a codec from a model file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes(), num_threads)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as token id lists, caching words across calls."""
        caching_encoder = CachingEncoder(
            Tokenizer.from_str(self._definition), self._by_word, self._threads
        )

        def encode(texts: pa.Array) -> pa.Array:
            chunks = [
                caching_encoder.encode(self._prepared(texts[s]))
                for s in slice_texts_by_bytes(texts)
            ]
            return pa.chunked_array(chunks, ID_LIST_TYPE).combine_chunks()

        return encode

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes token id lists to texts."""
        tokenizer = Tokenizer.from_str(self._definition)

        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = []
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, _DECODED_IDS_PER_CALL):
                rows = [self._visible_ids(row.values) for row in id_lists[row_slice]]
                raw_texts = tokenizer.decode_batch([ids or [] for ids in rows], False)
                texts = list(map(self._unmarked, raw_texts))
                chunks.append(
                    pa.array(texts, pa.string(), mask=[ids is None for ids in rows])
                )
            return pa.chunked_array(chunks, pa.string()).combine_chunks()

        return decode

    def _prepared(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is not None:
            texts = pa.array(map(self._normalizer, texts.to_pylist()), texts.type)
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _unmarked(self, text: str) -> str:
        return text.removeprefix(self._dropped_prefix).replace(SPACE_MARKER, " ")

    def _visible_ids(self, row: pa.Array | None) -> list[int] | None:
        if row is None or row.null_count:
            return None
        ids = row.to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            return None
        ids = ids[self._is_visible[ids]]
        return ids[np.logical_or.accumulate(self._starts_text[ids])].tolist()

    def _require_parity(self, probes: list[str]) -> None:
        reference = SentencePieceProcessor(model_proto=self.content)
        expected_ids = [reference.encode(text) for text in probes]
        ids = self.encoder()(pa.array(probes))
        if ids.to_pylist() != expected_ids:
            raise SettingsError(
                "the rebuilt tokenizer does not encode as SentencePiece does"
            )
        if self.decoder()(ids).to_pylist() != [
            reference.decode(row) or "" for row in expected_ids
        ]:
            raise SettingsError(
                "the rebuilt tokenizer does not decode as SentencePiece does"
            )


def encode_pieces(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace `piece_ids` with the token ids of each full `text`, without BOS/EOS tokens.

    All rows, including duplicates, and all other columns are preserved. Null or empty text
    encodes to an empty list.
    """
    return documents.withColumn(
        "piece_ids", _apply(codec.encoder, text_or_empty(), "ARRAY<INT>")
    )


def decode_pieces(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `piece_ids`, skipping BOS/EOS tokens.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    return df.withColumn("decoded", _apply(codec.decoder, col("piece_ids"), "STRING"))


def encode_and_verify(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `doc_id`, `piece_ids` and `round_trip` (whether the ids decode to the input text).

    Encoding and decoding run in the same worker, a few megabytes at a time. Null, empty and
    duplicate texts are handled as in `encode_pieces`, and other columns are dropped. The round trip
    is lossy if the model normalises text or the text contains the space marker `▁`.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = codec.encoder(), codec.decoder()
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                rows = batch[row_slice]
                ids = encode(rows["text"])
                is_match = pc.equal(decode(ids), rows["text"])
                yield pa.record_batch(
                    {"doc_id": rows[0], "piece_ids": ids, "round_trip": is_match}
                )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        verify_batches, "doc_id BIGINT, piece_ids ARRAY<INT>, round_trip BOOLEAN"
    )


def check_parity(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Run `encode_pieces` and add `same_ids`, true if the slower SentencePiece library agrees."""

    def make_reference_encoder() -> Callable[[pa.Array], pa.Array]:
        reference = SentencePieceProcessor(model_proto=codec.content)
        return lambda texts: pa.array(
            [np.array(reference.encode(text.as_py()), np.int32) for text in texts],
            ID_LIST_TYPE,
        )

    expected_ids = _apply(make_reference_encoder, text_or_empty(), "ARRAY<INT>")
    return encode_pieces(documents, codec).withColumn(
        "same_ids", col("piece_ids") == expected_ids
    )


def _apply(
    make_converter: Callable[[], Callable], column: Column, return_type: str
) -> Column:
    @arrow_udf(return_type)
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_converter(), batches)

    return convert(column)
