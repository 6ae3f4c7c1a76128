"""Conversions between Arrow list arrays and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def as_lists(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def as_binaries(values: np.ndarray, lengths: Sequence[int]) -> pa.BinaryArray:
    """Split ``values`` into consecutive slices of the given lengths, each as raw bytes."""
    offsets = pa.array(np.r_[0, np.cumsum(lengths)] * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def as_tuples(lists: pa.ListArray) -> list[list[tuple]]:
    """Convert lists of structs to lists of tuples; null becomes an empty list."""
    structs = zip(*(field.to_pylist() for field in lists.flatten().flatten()))
    return [list(islice(structs, length)) for length in list_lengths(lists).tolist()]


def as_matrix(lists: pa.ListArray | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to the longest list and to at least ``width``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = list_lengths(lists)
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
