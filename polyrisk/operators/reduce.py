"""Principal components and partial least squares from distributed Gram sums.

Both methods need only the row count, the column sums and the cross-product
matrix of the features (plus the label for PLS). These come from one pass of
``moments.grouped_gram``, per fold when a job cross-validates, so each fold's
training statistics are pooled from the other folds' sums without another
pass. The p x p eigen-decomposition or PLS recursion runs on the driver;
rows are projected by matrix products on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyrisk.operators.moments import arrow_matrix, grouped_gram, pooled_covariance, sum_partials


@dataclass
class Projection:
    """Rows map to scores = ((x - mean) / divisor) @ weights."""

    mean: np.ndarray
    divisor: np.ndarray
    weights: np.ndarray  # p x k

    def scores(self, x_col: str | Column) -> Column:
        """Array of k scores, one matrix product per Arrow batch.

        The matrix travels with the function (Spark broadcasts it when it is
        large), so the query plan stays small for any number of features. An
        array that is null gives null.
        """
        w = self.weights / self.divisor[:, None]
        offset = -(self.mean / self.divisor) @ self.weights
        p, k = w.shape

        def project(x: pa.Array) -> pa.Array:
            known = x.is_valid()
            rows = x.filter(known).flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            ends = np.cumsum(np.append(0, known.to_numpy(zero_copy_only=False))) * k
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((rows @ w + offset).ravel()),
                                            mask=pc.invert(known))

        return F.arrow_udf(project, "array<double>")(x_col)

    def table_row(self) -> tuple[list[list[float]], list[float]]:
        """(columns of raw-scale weights, offsets) for a joined projection table."""
        w = self.weights / self.divisor[:, None]
        offset = -(self.mean / self.divisor) @ self.weights
        return [[float(v) for v in w[:, j]] for j in range(w.shape[1])], [float(v) for v in offset]


def table_scores(x_col: str = "features") -> Column:
    """Scores from a joined projection row (columns w: array<array<double>>, c: array<double>)."""
    return F.zip_with(F.col("w"), F.col("c"), lambda wj, cj: F.aggregate(
        F.zip_with(F.col(x_col), wj, lambda a, b: a * b), cj, lambda acc, v: acc + v))


def standardized_covariance(n_mean_cov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From (n, mean, population covariance) of x: mean, divisor and covariance of z."""
    n, mean, cov = n_mean_cov
    std = np.sqrt(np.maximum(np.diag(cov), 0.0))
    divisor = np.where(std > 0, std, 1.0)
    zc = cov / np.outer(divisor, divisor)
    zc[std == 0, :] = 0.0
    zc[:, std == 0] = 0.0
    return mean, divisor, zc


def eigen(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending, negatives from rounding set to 0) and unit eigenvectors,
    each signed so its largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.maximum(vals[order], 0.0), vecs[:, order]
    idx = np.argmax(np.abs(vecs), axis=0)
    signs = np.sign(vecs[idx, np.arange(vecs.shape[1])])
    signs[signs == 0] = 1.0
    return vals, vecs * signs


def fold_grams(df: DataFrame, x_col: str, fold_col: str | None, folds: Sequence[int],
               shift: np.ndarray):
    return grouped_gram(df, x_col, fold_col, folds, shift)


def stats_excluding(grams: dict, shift: np.ndarray, exclude=None, ddof: int = 0):
    """(n, mean, covariance) of all groups except ``exclude``."""
    parts = [g for key, g in grams.items() if exclude is None or key != exclude]
    n, m, cov = pooled_covariance(parts, ddof)
    return n, m + shift, cov


def pca_projection(n_mean_cov, k: int) -> tuple[Projection, np.ndarray]:
    """First k components of the standardized features, and all eigenvalues."""
    mean, divisor, zc = standardized_covariance(n_mean_cov)
    p = len(mean)
    if k > p:
        raise ValueError(f"{k} components requested but only {p} features")
    vals, vecs = eigen(zc)
    return Projection(mean, divisor, vecs[:, :k]), vals


def pls_rotation(n_mean_cov_xy, k: int) -> Projection:
    """Single-response PLS rotation W (P'W)^-1 from the covariance of [x, y].

    X and y are centred and divided by their sample deviations (divisor 1 if
    0). The kernel recursion (Dayal and MacGregor, 1997) needs only X'X and
    X'y: w = X'y / |X'y|; r = w minus its projections on earlier loadings;
    t't = r'X'X r; p = X'X r / t't; X'y is deflated by p (r'X'y).
    """
    n, mean, cov = n_mean_cov_xy
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0) * n / max(n - 1, 1))
    div = np.where(sd > 0, sd, 1.0)
    scaled = cov * n / np.outer(div, div)  # centred cross products of the scaled columns
    p = len(mean) - 1
    if k > p:
        raise ValueError(f"{k} components requested but only {p} features")
    xx, xy = scaled[:p, :p], scaled[:p, p].copy()
    rs, ps = [], []
    for _ in range(k):
        norm = np.linalg.norm(xy)
        w = xy / norm if norm > 0 else np.zeros(p)
        r = w.copy()
        for pj, rj in zip(ps, rs):
            r -= (pj @ w) * rj
        tt = r @ xx @ r
        if tt <= 0:
            pa = np.zeros(p)
        else:
            pa = (xx @ r) / tt
        xy = xy - pa * (r @ xy)
        rs.append(r)
        ps.append(pa)
    return Projection(mean[:p], div[:p], np.column_stack(rs))


def randomized_pca(df: DataFrame, x_col: str, n_mean_std: tuple[int, np.ndarray, np.ndarray], k: int,
                   oversample: int = 10, power_iters: int = 2, seed: int = 42) -> tuple[Projection, np.ndarray]:
    """Approximate leading components without forming the p x p covariance.

    Halko-Martinsson-Tropp range finder on the standardized rows z: each pass
    computes sum_i z_i (z_i' Q) (a p x l matrix) as a distributed partial
    sum; after power iterations the small l x l problem is solved on the
    driver. Cost per pass is n * p * l instead of n * p^2.
    """
    n, mean, std = n_mean_std
    divisor = np.where(std > 0, std, 1.0)
    p = len(mean)
    if k > p:
        raise ValueError(f"{k} components requested but only {p} features")
    ell = min(p, k + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((p, ell)))

    def product(qm):
        def partial(batches):
            acc = np.zeros(p * qm.shape[1])
            for b in batches:
                if b.num_rows == 0:
                    continue
                z = (arrow_matrix(b, x_col) - mean) / divisor
                acc += (z.T @ (z @ qm)).ravel()
            return acc
        return sum_partials(df.select(x_col), p * qm.shape[1], partial).reshape(p, qm.shape[1])

    for _ in range(power_iters):
        q, _ = np.linalg.qr(product(q))
    y = product(q)
    small = q.T @ y
    vals, vecs = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(vals)[::-1]
    comps = q @ vecs[:, order]
    idx = np.argmax(np.abs(comps), axis=0)
    signs = np.sign(comps[idx, np.arange(comps.shape[1])])
    signs[signs == 0] = 1.0
    comps = comps * signs
    return Projection(mean, divisor, comps[:, :k]), np.maximum(vals[order], 0.0) / n
