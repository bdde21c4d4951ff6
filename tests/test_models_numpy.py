"""Fitted models against independent NumPy solutions on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyrisk.operators import encode, reduce
from polyrisk.operators.logistic import LogisticSpec, fit_logistic
from polyrisk.plans import models, reduction, splits
from polyrisk.plans.cohort import training_set


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    ts = training_set(spark, sf001)
    rows = ts.encoded.orderBy("id").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["breast_cancer"] for r in rows], dtype=float)
    ids = np.array([r["id"] for r in rows])
    return ts, x, y, ids


def newton_logistic(z, y, c, w):
    """Minimize c * sum(w * logloss) + |b|^2 / 2 with a free intercept."""
    a = np.column_stack([np.ones(len(z)), z])
    th = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ th)))
        g = c * a.T @ (w * (p - y))
        g[1:] += th[1:]
        h = c * (a * (w * p * (1 - p))[:, None]).T @ a
        h[np.arange(1, len(th)), np.arange(1, len(th))] += 1
        step = np.linalg.solve(h, g)
        th -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return th


def standardized(x):
    mu, sd = x.mean(0), x.std(0)
    return (x - mu) / np.where(sd > 0, sd, 1.0)


def test_balanced_logistic_matches_newton(spark, sf001, matrix):
    _, x, y, _ = matrix
    got = models.logistic_regression(spark, sf001, c=2.0, balanced=True).orderBy("position").collect()
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    want = newton_logistic(standardized(x), y, 2.0, w)
    assert np.max(np.abs(np.array([r["coefficient"] for r in got]) - want)) < 1e-6


def test_alpha_objective_is_c_form(spark, sf001, matrix):
    _, x, y, _ = matrix
    got = models.logistic_alpha(spark, sf001, alpha=0.01).orderBy("position").collect()
    want = newton_logistic(standardized(x), y, 1.0 / (len(y) * 0.01), np.ones(len(y)))
    assert np.max(np.abs(np.array([r["coefficient"] for r in got]) - want)) < 1e-6


def test_held_out_rows_never_affect_a_fold_fit(spark, matrix):
    ts, x, y, _ = matrix
    df = spark.createDataFrame([(float(y[i]), int(i % 3), [float(v) for v in x[i, :5]]) for i in range(len(y))],
                               "y double, fold int, x array<double>").withColumn("y", F.col("y").cast("int"))
    spec = LogisticSpec(key="m", c=1.0, balanced=True, holdout_fold=1)
    fit = fit_logistic(df, [spec], "x", "y", "fold")["m"]
    changed = df.withColumn("x", F.when(F.col("fold") == 1, F.array(*[F.lit(99.0)] * 5)).otherwise(F.col("x")))
    fit2 = fit_logistic(changed, [spec], "x", "y", "fold")["m"]
    assert np.allclose(fit.coef, fit2.coef, atol=1e-10) and abs(fit.intercept - fit2.intercept) < 1e-10


def test_pca_spectrum_matches_eigh(spark, sf001, matrix):
    _, x, _, _ = matrix
    got = np.array([r["variance_ratio"] for r in reduction.pca_spectrum(spark, sf001).orderBy("component").collect()])
    z = standardized(x)
    vals = np.sort(np.maximum(np.linalg.eigvalsh(np.cov(z.T, bias=True)), 0))[::-1]
    assert np.max(np.abs(got - vals / vals.sum())) < 1e-10
    assert np.all(np.diff(got) <= 1e-12) and abs(got.sum() - 1) < 1e-9


def test_pca_scores_match_eigh(spark, sf001, matrix):
    _, x, _, ids = matrix
    got = {r["id"]: r["pc"] for r in reduction.pca_project(spark, sf001, k=3).filter("source = 'train'").collect()}
    z = standardized(x)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    vecs = vecs[:, np.argsort(vals)[::-1][:3]]
    vecs *= np.sign(vecs[np.argmax(np.abs(vecs), axis=0), np.arange(3)])
    want = z @ vecs
    assert np.max(np.abs(np.array([got[i] for i in ids]) - want)) < 1e-8


def nipals_pls_scores(x, y, k):
    sd = x.std(0, ddof=1)
    xs = (x - x.mean(0)) / np.where(sd > 0, sd, 1.0)
    ys = (y - y.mean()) / y.std(ddof=1)
    xk, yk, ws, ps = xs.copy(), ys.copy(), [], []
    for _ in range(k):
        w = xk.T @ yk
        w /= np.linalg.norm(w)
        t = xk @ w
        p = xk.T @ t / (t @ t)
        xk = xk - np.outer(t, p)
        yk = yk - t * (yk @ t) / (t @ t)
        ws.append(w)
        ps.append(p)
    w, p = np.column_stack(ws), np.column_stack(ps)
    return xs @ (w @ np.linalg.inv(p.T @ w))


def test_pls_scores_match_nipals(spark, sf001, matrix):
    _, x, y, ids = matrix
    got = {r["id"]: r["pls"] for r in reduction.pls_project(spark, sf001, k=4).filter("source = 'train'").collect()}
    want = nipals_pls_scores(x, y, 4)
    assert np.max(np.abs(np.array([got[i] for i in ids]) - want)) < 1e-7


def test_folds_balanced_and_independent_of_partitioning(spark, sf001):
    a = splits.stratified_kfold(spark, sf001)
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    per_class = a.groupBy("breast_cancer", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in per_class if r["breast_cancer"] == label]
        assert max(s) - min(s) <= 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = splits.stratified_kfold(spark, sf001)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_cross_val_auc_matches_numpy(spark, sf001, matrix):
    ts, x, y, ids = matrix
    got = {r["fold"]: r["auc"] for r in models.cross_val_auc(spark, sf001, c=2.0, threshold=0.5175).collect()}
    folds = {r["id"]: r["fold"] for r in splits.stratified_kfold(spark, sf001).collect()}
    f = np.array([folds[i] for i in ids])
    kept = [p - 1 for p, _, _ in models.screened(ts, 0.5175)]
    xs = x[:, kept]
    for fold, auc in got.items():
        tr, te = f != fold, f == fold
        mu, sd = xs[tr].mean(0), xs[tr].std(0)
        sd = np.where(sd > 0, sd, 1.0)
        n1 = y[tr].sum()
        w = np.where(y[tr] == 1, tr.sum() / (2 * n1), tr.sum() / (2 * (tr.sum() - n1)))
        th = newton_logistic((xs[tr] - mu) / sd, y[tr], 2.0, w)
        p = 1 / (1 + np.exp(-(th[0] + ((xs[te] - mu) / sd) @ th[1:])))
        pos, neg = p[y[te] == 1], p[y[te] == 0]
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(auc - want) < 1e-9
