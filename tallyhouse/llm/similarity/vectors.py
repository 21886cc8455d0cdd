"""Validate embeddings, convert them to matrices and normalise them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall

from tallyhouse.llm.arrays import flatten_lists


def is_finite_nonzero(vector: Column) -> Column:
    """Check that the vector is neither null nor zero, and that all its components are finite."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    values, offsets = flatten_lists(vectors)
    if len(values) == len(vectors) * dimension:
        return values.astype(np.float64).reshape(len(vectors), dimension)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Scaling by a power of two first avoids overflow and underflow when squaring."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
