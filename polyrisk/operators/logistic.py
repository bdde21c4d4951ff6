"""Exact L2-penalized logistic regression for many models at once.

Objectives (intercept unpenalized, b on the model's feature scale):

* C form:      C * sum_i w_i * logloss_i + |b|^2 / 2
* alpha form:  mean_i logloss_i + alpha * |b|^2 / 2, which is the C form
  with unit weights and C = 1 / (n * alpha).

Weights are 1, or "balanced": n / (2 * n_class) from the rows of that fit.
Features are optionally standardized by the fit's own rows (population
deviation, divisor 1 for a constant column).

A cross-validated grid is dozens of small fits over the same rows. Instead of
running them one by one, every Newton step of every model is computed in one
pass over the cached rows: each task accumulates loss, gradient and Hessian
for all models on its partition (numpy on Arrow batches), the partial sums
are reduced by ``moments.sum_partials``, and the driver solves one small
(p+1)-dimensional system per model. Newton converges in a handful of passes;
a step that does not lower the objective is halved.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.functions.columns import dot, sigmoid
from polyrisk.operators.encode import combine_moments, moments_by_group
from polyrisk.operators.moments import arrow_matrix, arrow_vector, sum_partials, symmetric, upper


class SingleClassError(ValueError):
    """A fit's rows hold only one class."""


@dataclass(frozen=True)
class LogisticSpec:
    """One model to fit: objective, weighting, scaling and excluded fold."""

    key: Hashable
    c: float | None = None
    alpha: float | None = None
    balanced: bool = False
    standardize: bool = True
    holdout_fold: int | None = None
    columns: tuple[int, ...] | None = None  # 0-based positions of x to use; None = all
    group: int | None = None  # with a group column: fit only rows of this group

    def __post_init__(self):
        if (self.c is None) == (self.alpha is None):
            raise ValueError("give exactly one of c and alpha")


@dataclass
class LogisticFit:
    """A fitted model: coefficients on the (optionally standardized) features."""

    spec: LogisticSpec
    intercept: float
    coef: np.ndarray
    mean: np.ndarray
    divisor: np.ndarray
    n: int
    iterations: int
    objective: float = field(default=float("nan"))

    def raw_form(self, width: int | None = None) -> tuple[float, np.ndarray]:
        """Intercept and coefficients applying directly to unscaled x.

        With a column subset the coefficients are spread back to x's full
        ``width`` (zeros elsewhere).
        """
        coef = self.coef / self.divisor
        a = float(self.intercept - np.dot(coef, self.mean))
        if self.spec.columns is None:
            return a, coef
        full = np.zeros(width if width is not None else max(self.spec.columns) + 1)
        full[np.asarray(self.spec.columns, dtype=int)] = coef
        return a, full

    def probability(self, x_col: str | Column) -> Column:
        """Positive-class probability as a JVM-side expression."""
        a, b = self.raw_form()
        return sigmoid(F.lit(a) + dot(x_col, b))


def _fold_stats(df: DataFrame, x_col: str, label: str, fold_col: str | None, group_col: str | None):
    fold = F.col(fold_col) if fold_col else F.lit(0)
    group = F.col(group_col) if group_col else F.lit(0)
    g = (group.cast("bigint") * 1_000_000 + fold.cast("bigint") * 2 + F.col(label)).cast("bigint")
    stats = moments_by_group(df.withColumn("_g", g), x_col, "_g")
    out = {}
    for key, mom in stats.items():
        grp, rest = divmod(int(key), 1_000_000)
        out[(rest // 2 if fold_col else None, rest % 2, grp if group_col else None)] = mom
    return out


def _setup(spec: LogisticSpec, stats: dict, p: int):
    cols = np.arange(p) if spec.columns is None else np.asarray(spec.columns, dtype=int)
    parts = {k: m.at(cols) for k, m in stats.items()
             if (spec.holdout_fold is None or k[0] != spec.holdout_fold)
             and (spec.group is None or k[2] == spec.group)}
    p = len(cols)
    n0 = sum(m.n for (f, c, g), m in parts.items() if c == 0)
    n1 = sum(m.n for (f, c, g), m in parts.items() if c == 1)
    if n0 == 0 or n1 == 0:
        raise SingleClassError(f"model {spec.key!r}: its rows hold only one class")
    n = n0 + n1
    if spec.standardize:
        pooled = combine_moments([m for m in parts.values() if m.n > 0])
        mean, divisor = pooled.mean, pooled.divisor
    else:
        mean, divisor = np.zeros(p), np.ones(p)
    if spec.balanced:
        w0, w1 = n / (2.0 * n0), n / (2.0 * n1)
    else:
        w0 = w1 = 1.0
    c = spec.c if spec.c is not None else 1.0 / (n * spec.alpha)
    return dict(n=n, mean=mean, divisor=divisor, w0=w0, w1=w1, c=c, cols=cols)


def fit_logistic(df: DataFrame, specs: Sequence[LogisticSpec], x_col: str = "x",
                 label: str = "y", fold_col: str | None = None, tol: float = 1e-10,
                 max_iter: int = 100, group_col: str | None = None) -> dict[Hashable, LogisticFit]:
    """Fit every spec on ``df`` (rows with a 0/1 label and an x array).

    A spec with ``holdout_fold`` skips rows of that fold; with ``group`` (and
    ``group_col``) it uses only rows of that group, so models whose features
    differ (for example per-fold projections) share one pass over stacked rows.
    ``df`` should be cached by the caller: it is read once per Newton pass.
    """
    if not specs:
        return {}
    cols = [x_col, label] + ([fold_col] if fold_col else []) + ([group_col] if group_col else [])
    data = df.select(*cols).filter(F.col(label).isin(0, 1))
    stats = _fold_stats(data, x_col, label, fold_col, group_col)
    if not stats:
        raise SingleClassError("no rows to fit")
    p = len(next(iter(stats.values())).mean)
    setups = {s.key: _setup(s, stats, p) for s in specs}
    theta = {s.key: np.zeros(len(setups[s.key]["cols"]) + 1) for s in specs}
    state = {s.key: dict(prev=None, f_prev=None, step=None, done=False, it=0, obj=float("nan"))
             for s in specs}
    by_key = {s.key: s for s in specs}

    for _ in range(max_iter):
        active = [k for k in theta if not state[k]["done"]]
        if not active:
            break
        models = [(setups[k]["mean"], setups[k]["divisor"], setups[k]["w0"], setups[k]["w1"],
                   by_key[k].holdout_fold, theta[k].copy(), setups[k]["cols"], by_key[k].group)
                  for k in active]
        offsets = np.cumsum([0] + [_block_size(len(m[6])) for m in models])
        sums = sum_partials(data, int(offsets[-1]),
                            _newton_partial(models, x_col, label, fold_col, group_col))
        for i, k in enumerate(active):
            block = sums[offsets[i]:offsets[i + 1]]
            d = len(theta[k])
            st, su = state[k], setups[k]
            th = theta[k]
            b = th[1:]
            f_val = su["c"] * block[0] + 0.5 * float(b @ b)
            st["it"] += 1
            if st["f_prev"] is not None and f_val > st["f_prev"] + 1e-12 * abs(st["f_prev"]):
                st["step"] = st["step"] * 0.5
                theta[k] = st["prev"] + st["step"]
                if np.max(np.abs(st["step"])) < tol:
                    theta[k] = st["prev"]
                    st["done"] = True
                continue
            grad = su["c"] * block[1:1 + d]
            grad[1:] += b
            hess = su["c"] * symmetric(block[1 + d:], d)
            hess[np.arange(1, d), np.arange(1, d)] += 1.0
            try:
                step = -np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = -np.linalg.lstsq(hess, grad, rcond=None)[0]
            st["obj"] = f_val
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(th))):
                theta[k] = th + step
                st["done"] = True
                continue
            st["prev"], st["f_prev"], st["step"] = th.copy(), f_val, step
            theta[k] = th + step

    open_fits = [k for k in theta if not state[k]["done"]]
    if open_fits:
        raise RuntimeError(f"no optimum after {max_iter} steps for {open_fits}")
    fits = {}
    for s in specs:
        su, th = setups[s.key], theta[s.key]
        fits[s.key] = LogisticFit(s, float(th[0]), th[1:].copy(), su["mean"], su["divisor"],
                                  su["n"], state[s.key]["it"], state[s.key]["obj"])
    return fits


def _block_size(p: int) -> int:
    d = p + 1
    return 1 + d + d * (d + 1) // 2


def _newton_partial(models, x_col, label, fold_col, group_col=None):
    """Per-partition loss, gradient and Hessian sums for each model (runs in tasks)."""
    sizes = [_block_size(len(m[6])) for m in models]
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def partial(batches):
        acc = np.zeros(int(starts[-1]))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = arrow_matrix(batch, x_col)
            y = arrow_vector(batch, label)
            folds = arrow_vector(batch, fold_col, dtype=np.int64) if fold_col else None
            groups = arrow_vector(batch, group_col, dtype=np.int64) if group_col else None
            for i, (mean, divisor, w0, w1, hold, th, cols, grp) in enumerate(models):
                d = len(cols) + 1
                per = _block_size(len(cols))
                keep = np.ones(len(y), dtype=bool)
                if hold is not None and folds is not None:
                    keep &= folds != hold
                if grp is not None and groups is not None:
                    keep &= groups == grp
                xs, ys = x[keep][:, cols], y[keep]
                if len(ys) == 0:
                    continue
                z = (xs - mean) / divisor
                eta = th[0] + z @ th[1:]
                prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
                w = np.where(ys == 1, w1, w0)
                base = int(starts[i])
                acc[base] += float(np.sum(w * (np.logaddexp(0.0, eta) - ys * eta)))
                r = w * (prob - ys)
                acc[base + 1] += r.sum()
                acc[base + 2:base + 1 + d] += z.T @ r
                h = w * prob * (1.0 - prob)
                zh = z * h[:, None]
                hm = np.empty((d, d))
                hm[0, 0] = h.sum()
                hm[0, 1:] = zh.sum(axis=0)
                hm[1:, 0] = hm[0, 1:]
                hm[1:, 1:] = z.T @ zh
                acc[base + 1 + d:base + per] += upper(hm)
        return acc

    return partial


def model_table(spark: SparkSession, fits: dict[Hashable, LogisticFit],
                key_cols: Sequence[str], width: int | None = None) -> DataFrame:
    """Small table of fitted models in raw form: key columns, holdout fold, intercept, coef.

    Its size is models x features, fixed by the grid, not by the data.
    """
    rows = []
    for key, fit in fits.items():
        a, b = fit.raw_form(width)
        parts = key if isinstance(key, tuple) else (key,)
        rows.append((*parts, fit.spec.holdout_fold, a, [float(v) for v in b]))
    schema_cols = ", ".join(f"{c} {_sql_type(v)}" for c, v in zip(key_cols, rows[0][:len(key_cols)]))
    schema = f"{schema_cols}, holdout_fold int, intercept double, coef array<double>"
    return spark.createDataFrame(rows, schema)


def _sql_type(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, np.integer)):
        return "bigint"
    if isinstance(v, (float, np.floating)):
        return "double"
    return "string"


def table_probability(x_col: str = "x") -> Column:
    """Probability from a joined model row (columns intercept and coef)."""
    eta = F.col("intercept") + F.aggregate(
        F.zip_with(F.col(x_col), F.col("coef"), lambda x, w: x * w), F.lit(0.0), lambda a, v: a + v)
    return sigmoid(eta)
