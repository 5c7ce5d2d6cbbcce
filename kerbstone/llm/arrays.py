"""Small NumPy and Arrow steps that several operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their last entry."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[list[bytes]]:
    """Whole ``texts`` in lists of about ``max_bytes``, which bounds the memory for their arrays."""
    sizes = pc.binary_length(texts).to_numpy()
    return (texts[part].to_pylist() for part in slices_by_weight(sizes, max_bytes))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where an entry differs from the one before it, and for the first."""
    heads = np.ones(len(values), dtype=bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in any of the ranges: the index of its range, and the number."""
    sizes = stops - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (stops - np.cumsum(sizes))[owners]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive ``offsets``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
