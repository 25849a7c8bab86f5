"""Convert vector columns between Arrow and NumPy inside a task.

A vector column is either ``array<float>`` or *packed*: the same floats as one binary value. Spark
converts and writes arrays element by element but copies binary values whole, so vectors that are
stored or transferred many times are packed first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This many vectors of 384 doubles take 3 MB.
_ROWS_PER_CHUNK = 1024


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small, non-empty chunks. Arithmetic on a whole batch takes ten times its memory."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield batch.slice(start, _ROWS_PER_CHUNK)


def piecewise(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a row-wise function of Arrow columns so that it processes its input in chunks (see ``pieces``)."""

    @wraps(function)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays([function(*chunk.columns) for chunk in pieces([batch])])

    return apply_in_chunks


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector. The vectors must have equal dimensions and no nulls."""
    if pa.types.is_nested(vectors.type):
        values = pc.list_flatten(vectors).to_numpy()
    else:
        values = np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False)), "<f4")
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the rows scaled to unit length, as doubles. Zero rows stay zero."""
    matrix = np.array(matrix, np.float64)
    norms = np.sqrt(rowwise_dot(matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1.0)[:, None]
    return matrix


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The matrix rows as an ``array<float>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def pack(vectors: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in to_matrix(vectors).astype("<f4", copy=False)],
        pa.binary(),
    )


def unpack_vectors(vectors: Sequence[bytes]) -> np.ndarray:
    """Decode one or more packed vectors into a matrix with one row per vector."""
    return np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1)
