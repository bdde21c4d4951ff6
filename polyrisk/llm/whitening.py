"""Embedding whitening: uncorrelated components of unit variance.

Vectors are turned into whole numbers first, so sums, the mean and the deviation
of every vector are exact, in whatever order tasks add them. The covariance is
summed over all vectors in tasks. Its eigenvectors come from a cheap solver in
single precision and are then corrected in double precision by matrix products
alone (Ogita and Aishima), which doubles the number of right digits per round.
Eigenvalues too close to be told apart at that point get a small solve of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024          # steps per unit of an entry
OFFSET = 100_000      # keeps scaled entries positive
COMPONENTS = 8
BATCH_ROWS = 4096     # vectors multiplied at a time
ROUNDS = 12           # of correction, at most; two or three are usual


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and orthonormal eigenvectors in double precision from approximate eigenvectors.

    Each round measures how far the vectors are from orthonormal and from
    diagonalising the matrix, and removes both errors to first order.
    """
    norm, one = np.linalg.norm(matrix, 2), np.eye(len(matrix))
    best = np.inf
    for _ in range(rounds):
        apart = one - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(apart))
        near = 16 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(apart, 2))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= near
        # Half of the first error is removed by each of two vectors; the turn between them removes the second.
        turn = np.where(close, 0, (turned + (values[None, :] + values[:, None]) / 2 * apart) / np.where(close, 1, gap))
        vectors = _solve_clusters(matrix, vectors + vectors @ (apart / 2 + turn), values, near)
        size = np.abs(turn).max() + np.abs(apart).max()
        if size < 1e-15 * len(matrix) or size >= best:
            break  # what is left is rounding
        best = size
    for _ in range(2):
        vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    return values, vectors


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Within each chain of eigenvalues at most ``near`` apart, turn the vectors into eigenvectors."""
    order = np.argsort(values)
    vectors = vectors.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            # Without their common part, the small differences between the eigenvalues keep all their digits.
            centre = values[cluster].mean()
            inner = own.T @ (matrix @ own - centre * own)
            vectors[:, cluster] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def eigen_system(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order with unit eigenvectors as columns, their largest entry positive."""
    norm = np.abs(matrix).max()
    if not norm:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    _, start = np.linalg.eigh((matrix / norm).astype(np.float32))
    values, vectors = refine_eigenvectors(matrix / norm, start.astype(np.float64))
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    sign = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(matrix))])
    return values[order] * norm, vectors * sign


def scaled_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vectors as whole numbers, without those that cannot be used.

    Left out are vectors that are null or empty, hold null or non-finite entries,
    or have another length than most (of equally frequent lengths the largest counts).
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.where(F.size("v") == (usual["dims"] if usual else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterable[pa.RecordBatch], position: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield _matrix(batch.column(position).slice(at, BATCH_ROWS))


def summed(rows: DataFrame, column: str, sums, size: int, kind: pa.DataType = pa.float64()) -> np.ndarray:
    """Add up ``sums(block)``, a vector of ``size`` entries, over all blocks of the matrix in ``column``.

    Each task sends its own total, entry by entry, and Spark adds them; the result has a fixed size.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind.to_pandas_dtype())
        for block in _blocks(batches, 0):
            total += sums(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total, kind)], ["slot", "value"])

    parts = rows.select(column).mapInArrow(run, f"slot long, value {'long' if pa.types.is_integer(kind) else 'double'}")
    found = parts.groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, kind.to_pandas_dtype())
    out[found["slot"].to_numpy()] = found["value"].to_numpy()
    return out


def covariance(rows: DataFrame, column: str, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean distance from ``centre`` and covariance (divisor n) of the vectors in ``column``.

    With whole vectors and a whole centre the sums are exact below 2**53.
    """
    dims = len(centre)
    upper = np.triu_indices(dims)

    def sums(block: np.ndarray) -> np.ndarray:
        y = (block - centre).astype(np.float64)
        return np.concatenate([[len(y)], y.sum(0), (y.T @ y)[upper]])

    total = summed(rows, column, sums, 1 + dims + len(upper[0]))
    mean = total[1:1 + dims] / total[0]
    out = np.zeros((dims, dims))
    out[upper] = total[1 + dims:] / total[0]
    out = np.triu(out) + np.triu(out, 1).T - np.outer(mean, mean)
    return mean, out


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: whole-number sums of ``n`` vectors, and the leading components.

    ``weights`` holds one column per component, divided by the deviation along it;
    a component without variance has null results.
    """

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray

    @property
    def varied(self) -> np.ndarray:
        return np.isfinite(self.weights).all(0)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``rows`` (from ``scaled_vectors``) from all of them; None where there are none."""
    first = rows.select(F.size("x").alias("dims")).first()
    if first is None:
        return None
    dims = first["dims"]
    totals = summed(rows, "x", lambda x: np.append(x.sum(0), len(x)), dims + 1, pa.int64())
    sums, n = totals[:-1], int(totals[-1])
    _, spread = covariance(rows, "x", (2 * sums + n) // (2 * n))
    values, vectors = eigen_system(spread)
    values, vectors = values[:components], vectors[:, :components]
    # Below this, an eigenvalue is the rounding error of the largest one.
    varied = values > max(dims, 64) * np.finfo(float).eps * max(values[0], 0)
    weights = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), np.nan)
    total = np.trace(spread)
    return Whitening(n, sums, weights, np.where(varied, values, 0) / total if total else np.full(len(values), np.nan))


def apply_whitening(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component) for every row.

    ``deviation`` is the exact sum of (n * x - sums) ** 2 over all dimensions.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                apart = model.n * _matrix(batch.column(1).slice(at, BATCH_ROWS)) - model.sums
                squares = (apart * apart).sum(1)
                # Where 64 bits could overflow, Python's whole numbers take over.
                large = np.flatnonzero((apart.astype(float) ** 2).sum(1) > 2.0 ** 62)
                deviation = squares.astype(object)
                for i in large.tolist():
                    deviation[i] = sum(v * v for v in apart[i].tolist())
                whitened = apart / model.n @ np.where(model.varied, model.weights, 0)
                whitened[:, ~model.varied] = np.nan
                width = whitened.shape[1]
                flat = pa.array(whitened.ravel(), pa.float64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, BATCH_ROWS), pa.array([str(v) for v in deviation]),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1, dtype=np.int32) * width), flat)],
                    ["vec_id", "deviation", "whitened"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    found = rows.select("vec_id", "x").mapInArrow(run, f"vec_id {id_type}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, model: Whitening) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance minus the identity; None without any variance."""
    varied = np.flatnonzero(model.varied)
    if not len(varied):
        return None
    kept = whitened.select(F.array(*[F.col("whitened")[int(i)] for i in varied]).alias("w"))
    return float(np.abs(covariance(kept, "w", np.zeros(len(varied)))[1] - np.eye(len(varied))).max())


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: ``vec_id``, ``component``, ``n`` (vectors learnt from), ``deviation``
    (null where it exceeds 64 bits), ``whitened``, ``explained`` (share of the total
    variance) and ``identity_error``. Vectors with fewer dimensions have as many
    components. Where a component has no variance, ``whitened`` is null. Repeated
    rows count and come back as often as they stand; a table without usable vectors
    gives no rows.
    """
    rows = scaled_vectors(embeddings, id_col, vector_col)
    model = fit_whitening(rows, components)
    if model is None:
        id_type = rows.schema["vec_id"].dataType.simpleString()
        return embeddings.sparkSession.createDataFrame([], f"vec_id {id_type}, component int, n long, deviation long, "
                                                           "whitened double, explained double, identity_error double")
    found = apply_whitening(rows, model)
    shares = F.array(*[F.lit(float(share) if np.isfinite(share) else None).cast("double") for share in model.explained])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", shares[F.col("at")].alias("explained"),
        F.lit(identity_error(found, model)).cast("double").alias("identity_error"))
