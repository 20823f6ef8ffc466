"""Vector expressions (JVM side) and the per-block NumPy kernel used by the
similarity joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NORM_EPS = 1e-12


def l2_norm(col: str | Column) -> Column:
    """Euclidean norm of an array column, in double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sqrt(F.aggregate(c, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vector(col: str | Column, norm: Column) -> Column:
    """``v / max(norm, 1e-12)`` in double; a zero vector stays zero."""
    c = F.col(col) if isinstance(col, str) else col
    denom = F.greatest(norm, F.lit(NORM_EPS))
    # the norm is repeated into an array so it is evaluated once per row
    return F.zip_with(c, F.array_repeat(denom, F.size(c)), lambda x, d: x.cast("double") / d)


def list_matrix(arr: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A fixed-length list column as a 2-D NumPy matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0), dtype=dtype)
    offsets = arr.offsets.to_numpy()
    lengths = np.diff(offsets)
    dim = int(lengths[0])
    if not np.all(lengths == dim):
        raise ValueError("vectors of one table must share a length")
    values = arr.values.slice(offsets[0], offsets[-1] - offsets[0])
    return values.to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(n, dim)


def unit_rows(mat: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero so their cosine is 0."""
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    safe = np.where(norms > 0, norms, 1.0)
    return mat / safe[:, None] * (norms > 0)[:, None]


def pairs_above(ids_a: np.ndarray, unit_a: np.ndarray, ids_b: np.ndarray | None,
                unit_b: np.ndarray | None, threshold: float):
    """Index pairs whose cosine is strictly above ``threshold``.

    With ``ids_b`` None the block is compared with itself and each unordered
    pair is reported once. Returns ``(i, j, sim)`` into a and b (or a, a).
    """
    if ids_b is None:
        sims = unit_a @ unit_a.T
        ii, jj = np.nonzero(np.triu(sims > threshold, k=1))
        return ii, jj, sims[ii, jj]
    sims = unit_a @ unit_b.T
    ii, jj = np.nonzero(sims > threshold)
    return ii, jj, sims[ii, jj]
