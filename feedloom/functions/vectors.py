"""Vector operations on arrays of doubles, using Spark expressions and NumPy views of Arrow columns."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_vector(values: Column, size: int) -> Column:
    """Check whether an array contains exactly `size` finite, non-null values."""
    # NaN sorts above infinity, and array_contains returns null if there are nulls and no match.
    return (
        (F.size(values) == size)
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
        & F.array_contains(values, math.inf).isNotNull()
    )


def zeros(size: int) -> Column:
    """Return a zero vector of length `size`."""
    return F.array_repeat(F.lit(0.0), size)


def top_k_values(values: Column, k: int) -> Column:
    """Return the `k` largest values in descending order, padded with zeros."""
    return F.slice(F.concat(F.sort_array(values, asc=False), zeros(k)), 1, k)


def total(values: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length vectors."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column) -> Column:
    """Compute the L2 norm of a vector."""
    return F.sqrt(dot(vector, vector))


def vector_literal(values: Sequence[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that treats values as ties if they are equal when rounded to `decimals` places."""
    return F.rint(value * 10.0**decimals)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one vector per row."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), values
    )


def weighted_sums(
    rows: np.ndarray, cols: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix with one vector per row."""
    return np.stack(
        [
            np.bincount(rows, weights * np.ascontiguousarray(component)[cols])
            for component in vectors.T
        ],
        1,
    )
