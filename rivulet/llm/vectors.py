"""Embedding vectors as integers: rounded once, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of whole numbers below this size are exact in double precision.
EXACT = 2**53


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers; never null."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(numbers, F.lit(False))


def whole_matrix(vectors: pa.Array, dims: int, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * x)`` of every entry, one row a vector; shorter vectors end in zeros.

    Entries beyond ``limit`` are held to it.  ``scale`` is a power of two, so
    the product isn't rounded.
    """
    lengths = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    entries = np.asarray(vectors.flatten(), np.float64)
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(entries * scale), -limit, limit).astype(np.int64)
    if (lengths == dims).all():
        return whole.reshape(-1, dims)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(whole)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), dims), np.int64)
    matrix[rows, places] = whole
    return matrix


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers without rounding.

    Double precision serves where no sum can leave its exact range, then
    64-bit integers, then Python's.
    """
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    if largest < 2**63:
        return a @ b
    return a.astype(object) @ b.astype(object)


def squared_lengths(a: np.ndarray) -> np.ndarray:
    """Sum of squares of every row of whole numbers, exact."""
    if int(np.abs(a).max(initial=0)) ** 2 * max(a.shape[1], 1) < 2**63:
        return (a * a).sum(1)
    return (a.astype(object) ** 2).sum(1)
