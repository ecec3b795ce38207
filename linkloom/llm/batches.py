"""Split Arrow batches by size, because a fixed row count does not bound the size of text data."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size is at most `limit` plus their last row's size."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts_by_bytes(texts: pa.Array, limit: int = 4 << 20) -> Iterator[slice]:
    """Group whole texts into slices of about `limit` bytes. The texts must not be null."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
