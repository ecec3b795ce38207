"""Rarity ordering, prefix signatures and exact overlap for word shingle sets.

Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set contains its distinct
n-grams of `width` words. A shorter text yields a single shingle, and one with no words yields none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from linkloom.llm.batches import lengths_to_offsets, slice_texts_by_bytes

_WORD_SKETCH_CELLS = 1 << 20
_CELLS_PER_ROW = 1 << 14
_BATCH_BYTES = 1 << 20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SIGNATURE_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "node": pa.binary(),
        "bitmap": pa.binary(),
        "group": pa.int64(),
        "prefix": pa.list_(pa.int64()),
    }
)


class _Shingles:
    """The 64-bit word and shingle hashes for a batch of texts, stored in flat arrays."""

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self.words = hashes[encoded.indices.to_numpy()]

        # Zero-pad each text so shingles never span texts and short texts fill a whole shingle.
        word_counts = np.bincount(text_indices, minlength=len(texts))
        offsets = lengths_to_offsets(word_counts + width - 1)
        self._padded = np.zeros(offsets[-1], np.uint64)
        self._padded[np.arange(len(text_indices)) + text_indices * (width - 1)] = (
            self.words
        )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        self.borders = lengths_to_offsets(shingle_counts)
        self._firsts = np.arange(self.borders[-1]) + np.repeat(
            (offsets - self.borders)[:-1], shingle_counts
        )
        self._width = width

        self.hashes = np.zeros(len(self._firsts), np.uint64)
        for i in range(width):
            self.hashes = (
                self.hashes ^ self._padded[i:][self._firsts]
            ) * _HASH_MULTIPLIER
            self.hashes ^= self.hashes >> np.uint64(29)

    def summed(self, word_sketch: np.ndarray) -> np.ndarray:
        """Sum the `word_sketch` values of the words in each shingle."""
        values = word_sketch[_cell_indices(self._padded, len(word_sketch))].astype(
            np.uint16
        )
        return sum(values[i:][self._firsts] for i in range(self._width))


@dataclass(frozen=True)
class RarityOrder:
    """A global ordering of shingles, rarest first, stored in fixed-size lookup tables.

    Heavy hitters in the count sketch sort last, by log count. The rest sort by word frequency, then
    by hash. The ordering does not affect which pairs match, only the number of candidate pairs.
    This one keeps that number low and can be computed without shuffling the shingles.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    def ranks(self, shingles: _Shingles) -> np.ndarray:
        """Return the rank of each shingle, before tie-breaking by hash."""
        levels = self.shingle_levels[
            _cell_indices(shingles.hashes, len(self.shingle_levels))
        ]
        return (levels.astype(np.uint16) << 9) + np.minimum(
            shingles.summed(self.word_levels), 511
        )


def build_rarity_order(texts: DataFrame, width: int, sketch_bits: int) -> RarityOrder:
    """Build a `RarityOrder` from count sketches of the words and shingles in `text`.

    The shingle sketch has `2**sketch_bits` cells, with a minimum of `_CELLS_PER_ROW`.
    """
    n_cells = max(1 << sketch_bits, _CELLS_PER_ROW)

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_SKETCH_CELLS + n_cells, np.uint32)
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _BATCH_BYTES):
                shingles = _Shingles(batch["text"][row_slice], width)
                np.add.at(
                    counts,
                    _cell_indices(shingles.words, _WORD_SKETCH_CELLS),
                    np.uint32(1),
                )
                np.add.at(
                    counts,
                    _WORD_SKETCH_CELLS + _cell_indices(shingles.hashes, n_cells),
                    np.uint32(1),
                )
        yield _pack_sketch(dict(enumerate(counts.reshape(-1, _CELLS_PER_ROW))))

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in _unpack_sketch(batch):
                sums[part] = sums.get(part, 0) + counts
        yield _pack_sketch(sums)

    schema = "part INT, counts BINARY"
    partial_df = texts.select("text").mapInArrow(build_partial_sketch, schema)
    totals = np.zeros(
        ((_WORD_SKETCH_CELLS + n_cells) // _CELLS_PER_ROW, _CELLS_PER_ROW), np.float32
    )
    for part, counts in _unpack_sketch(
        partial_df.repartition("part").mapInArrow(merge_sketches, schema).toArrow()
    ):
        totals[part] = counts
    word_counts, shingle_counts = np.split(totals.ravel(), [_WORD_SKETCH_CELLS])
    baseline = np.median(shingle_counts)
    excess = np.where(
        shingle_counts > baseline + 4 * np.sqrt(baseline), shingle_counts - baseline, 0
    )
    return RarityOrder(
        *(np.log2(1 + counts).astype(np.uint8) for counts in (word_counts, excess))
    )


def compute_signatures(
    texts: DataFrame, width: int, threshold: Fraction, order: RarityOrder
) -> DataFrame:
    """Replace `text` with the shingle set signature needed for a prefix-filter join.

    Adds the set's `size`, its digest `node`, a `bitmap` for `min_symmetric_difference`, a `prefix`
    with enough of the rarest shingles that any similar set must contain one, and `group`, a digest
    of the prefix and size.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _BATCH_BYTES):
                shingles = _Shingles(batch["text"][row_slice], width)
                ranks, output = order.ranks(shingles), batch[row_slice].drop_columns(
                    "text"
                )
                signatures = [
                    _compute_signature(
                        shingles.hashes[start:end], ranks[start:end], threshold
                    )
                    for start, end in pairwise(shingles.borders.tolist())
                ]
                for field, values in zip(_SIGNATURE_SCHEMA, zip(*signatures)):
                    output = output.append_column(field, pa.array(values, field.type))
                yield output

    signature_ddl = (
        "size BIGINT, node BINARY, bitmap BINARY, group BIGINT, prefix ARRAY<BIGINT>"
    )
    return texts.mapInArrow(
        add_signatures, f"{texts.drop('text').schema.toDDL()}, {signature_ddl}"
    )


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps.

    Each shingle flips one bit, so shared ones cancel out (Sandes et al., "Bitmap filter", 2020).
    """

    def hamming_distance(left_bitmap: bytes, right_bitmap: bytes) -> int:
        # XOR-folding the longer bitmap is equivalent to building it at the shorter length.
        combined = left_bitmap + right_bitmap
        size = min(len(left_bitmap), len(right_bitmap))
        chunks = (
            int.from_bytes(combined[i : i + size], "big")
            for i in range(0, len(combined), size)
        )
        return reduce(xor, chunks).bit_count()

    @arrow_udf("BIGINT")
    def compare(left_bitmaps: pa.Array, right_bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(hamming_distance, left_bitmaps.to_pylist(), right_bitmaps.to_pylist()),
            pa.int64(),
        )

    return compare(left, right)


def overlap(left: Column, right: Column, width: int) -> Column:
    """Return the intersection (`common`) and `union` sizes of two texts' shingle sets.

    Compares words rather than hashes, so the result is exact.
    """

    def to_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(min(width, len(words))))))

    @arrow_udf("STRUCT<common: BIGINT, union: BIGINT>")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sizes, cached_text, right_set = [], None, set()
        for left_text, right_text in zip(left_texts, right_texts):
            # Pairs are sorted by their right side, so reuse its set across consecutive rows.
            if right_text != cached_text:
                cached_text = right_text
                right_set = to_shingle_set(right_text.as_py())
            left_set = to_shingle_set(left_text.as_py())
            n_common = len(left_set & right_set)
            sizes.append((n_common, len(left_set) + len(right_set) - n_common))
        return pa.array(sizes, pa.struct({"common": pa.int64(), "union": pa.int64()}))

    # Mark the UDF nondeterministic so Spark does not evaluate it in both a filter and a projection.
    return compare.asNondeterministic()(left.cast("binary"), right.cast("binary"))


def _compute_signature(
    hashes: np.ndarray, ranks: np.ndarray, threshold: Fraction
) -> tuple:
    hash_order = np.argsort(hashes)
    sorted_hashes = hashes[hash_order]
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    unique_hashes = sorted_hashes[is_first]
    size = int(is_first.sum())
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    prefix = unique_hashes[
        np.argsort(ranks[hash_order[is_first]], kind="stable")[: size - min_overlap + 1]
    ]
    group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=size) - (1 << 63)
    n_bits = max(1 << size.bit_length(), 64)
    bitmap = np.packbits(
        np.bincount(_cell_indices(unique_hashes, n_bits), minlength=n_bits) % 2
    ).tobytes()
    return (
        size,
        xxhash.xxh3_128_digest(unique_hashes.tobytes()),
        bitmap,
        group,
        prefix.view(np.int64),
    )


def _cell_indices(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_cells - 1)


def _pack_sketch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize the nonzero parts of a sketch, each with the smallest integer dtype that fits."""
    nonzero = {part: counts for part, counts in parts.items() if counts.any()}
    packed = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in nonzero.values()
    ]
    columns = {
        "part": pa.array(list(nonzero), pa.int32()),
        "counts": pa.array(packed, pa.binary()),
    }
    return pa.record_batch(columns)


def _unpack_sketch(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for part, packed in zip(batch["part"].to_pylist(), batch["counts"]):
        buffer = packed.as_buffer()
        yield part, np.frombuffer(buffer, f"u{len(buffer) // _CELLS_PER_ROW}").astype(
            np.uint64
        )
