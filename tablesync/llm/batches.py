"""Convert between Arrow and flat NumPy arrays, and slice batches to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_ITEMS = 2 << 20


def slice_batches(
    batches: Iterable[pa.Array], slice_size: int = _SLICE_ITEMS
) -> Iterator[pa.Array]:
    """Split string or list batches on row boundaries, about every ``slice_size`` bytes or elements."""
    for batch in batches:
        slice_ids = row_offsets(batch)[:-1] // slice_size
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def row_offsets(array: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the flattened array, then the end offset."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return lengths_to_offsets(length_fn(array).fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``values`` between consecutive offsets as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
