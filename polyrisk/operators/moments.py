"""Distributed sums of per-row numpy products.

Several fits need sums over rows of small dense products — Gram matrices for
PCA and PLS, gradients and Hessians for Newton steps. Each task computes its
partition's partial sum with numpy on Arrow batches (``mapInArrow``); the
partials are cut into fixed-size chunks and summed per chunk by a grouped
vector aggregate, so the final reduction is itself spread over tasks and only
the reduced result (its size fixed by the model, not the data) reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096
# Tasks that hand in a partial sum, at most: what is shuffled does not grow with the data beyond that.
MAX_PARTIALS = 4096
_PARTIAL_SCHEMA = "chunk int, values array<double>"


def arrow_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A list<double> column of equal-length rows as an (n, p) float64 array."""
    col = batch.column(batch.schema.get_field_index(name))
    n = len(col)
    if n == 0:
        return np.zeros((0, 0))
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    return flat.reshape(n, -1)


def arrow_vector(batch: pa.RecordBatch, name: str, dtype=float) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    return col.to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def upper(m: np.ndarray) -> np.ndarray:
    """The upper triangle of a symmetric matrix, row by row: all that has to be summed."""
    return m[np.triu_indices(len(m))]


def symmetric(values: np.ndarray, d: int) -> np.ndarray:
    """The d x d matrix whose upper triangle ``upper`` returned."""
    m = np.zeros((d, d))
    m[np.triu_indices(d)] = values
    return m + np.triu(m, 1).T


def sum_partials(df: DataFrame, size: int,
                 partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum over all partitions of ``partial(batches)``, a length-``size`` vector.

    ``partial`` runs inside tasks and must only read the batches and
    constants captured in its closure.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.asarray(partial(batches), dtype=float)
        if acc.size != size:
            raise ValueError(f"partial sum has {acc.size} values, expected {size}")
        chunks = list(range(0, size, CHUNK))
        yield pa.RecordBatch.from_arrays(
            [pa.array([i // CHUNK for i in chunks], pa.int32()),
             pa.array([acc[i:i + CHUNK] for i in chunks], pa.list_(pa.float64()))],
            names=["chunk", "values"])

    parts = df.coalesce(MAX_PARTIALS).mapInArrow(emit, _PARTIAL_SCHEMA)
    summed = parts.groupBy("chunk").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
    out = np.zeros(size)
    for row in summed.collect():
        start = row["chunk"] * CHUNK
        vals = np.asarray(row["values"], dtype=float)
        out[start:start + len(vals)] = vals
    return out


def grouped_gram(df: DataFrame, array_col: str, group_col: str | None, groups: Sequence[int],
                 shift: np.ndarray) -> dict[int | None, tuple[int, np.ndarray, np.ndarray]]:
    """Per group: n, sum(x - c) and sum((x - c)(x - c)^T) with shift ``c``.

    One pass over the data for all groups. Shifting by a value near the mean
    (for example the training mean) keeps the Gram sums well conditioned.
    """
    p = len(shift)
    g_list = list(groups) if group_col else [None]
    index = {g: i for i, g in enumerate(g_list)}
    per = 1 + p + p * (p + 1) // 2
    shift = np.asarray(shift, dtype=float)
    cols = [array_col] + ([group_col] if group_col else [])

    def partial(batches):
        acc = np.zeros(per * len(g_list))
        for b in batches:
            if b.num_rows == 0:
                continue
            x = arrow_matrix(b, array_col) - shift
            gs = arrow_vector(b, group_col, dtype=np.int64) if group_col else None
            for g, i in index.items():
                xs = x if gs is None else x[gs == g]
                if len(xs) == 0:
                    continue
                base = i * per
                acc[base] += len(xs)
                acc[base + 1:base + 1 + p] += xs.sum(axis=0)
                acc[base + 1 + p:base + per] += upper(xs.T @ xs)
        return acc

    total = sum_partials(df.select(*cols), per * len(g_list), partial)
    out = {}
    for g, i in index.items():
        base = i * per
        out[g] = (int(round(total[base])), total[base + 1:base + 1 + p],
                  symmetric(total[base + 1 + p:base + per], p))
    return out


def pooled_covariance(parts: Sequence[tuple[int, np.ndarray, np.ndarray]], ddof: int = 0):
    """Mean and covariance of the union of groups from their shifted sums.

    Returns (n, mean_minus_shift, covariance). A column that is constant in
    these groups has variance 0 exactly: what the subtraction leaves of its
    squared distance from the shift is rounding error.
    """
    n = sum(p[0] for p in parts)
    s1 = sum(p[1] for p in parts)
    s2 = sum(p[2] for p in parts)
    m = s1 / n
    cov = (s2 - n * np.outer(m, m)) / (n - ddof)
    flat = np.diag(cov) <= 1e-12 * np.diag(s2) / n
    cov[flat, :] = 0.0
    cov[:, flat] = 0.0
    return n, m, (cov + cov.T) / 2
