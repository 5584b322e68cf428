"""Vectors of whole numbers: quantising, and squared distances without rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def finite(vector: Column) -> Column:
    """Whether a vector (array<double>) has components, none of them null, NaN or infinite; never null."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Arrow lists of ``dims`` numbers each, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of doubles; an error if squared distances between such vectors might not fit 64 bits."""
    whole = np.floor(scale * vectors)
    if 4 * vectors.shape[1] * float(np.abs(whole).max(initial=0)) ** 2 >= 1 << 62:
        raise OverflowError(f"a vector component times {scale} is too large for exact distances")
    return whole.astype(np.int64)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each row of ``y``, exact.

    Doubles hold whole numbers exactly up to 2**53 and multiply much faster, so larger ones alone stay integers.
    """
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(y).max(initial=0)))
    kind = float if 4 * x.shape[1] * largest**2 < 1 << 53 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return ((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)).astype(np.int64)
