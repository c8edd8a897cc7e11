"""Conversions between Arrow list columns and NumPy matrices for executor-side code."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(vectors: ArrowColumn) -> np.ndarray:
    """L2-normalize the vectors, which must be finite and non-zero."""
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    remaining_slots = k - above_cutoff.sum(axis=1, keepdims=True)
    return np.nonzero(
        above_cutoff
        | (at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
