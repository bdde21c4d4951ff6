"""Mutual information against a brute-force all-pairs NumPy estimate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyrisk.functions.special import digamma_value
from polyrisk.operators.mutual_info import mutual_information
from polyrisk.plans.cohort import clean_train


def brute_force_mi(x, y, k=3, seed=0):
    rng = np.random.default_rng(seed)
    x = x / (x.std() or 1.0)
    x = x + 1e-10 * max(1.0, np.mean(np.abs(x))) * rng.standard_normal(len(x))
    n_total = len(x)
    keep, ks, ms, ncs = [], [], [], []
    for i in range(n_total):
        same = np.flatnonzero(y == y[i])
        nc = len(same)
        if nc == 1:
            continue
        kk = min(k, nc - 1)
        d_same = np.sort(np.abs(x[same] - x[i]))[1:]
        r = d_same[kk - 1]
        m = int(np.sum(np.abs(x - x[i]) < r))
        keep.append(i)
        ks.append(kk)
        ms.append(max(m, 1))
        ncs.append(nc)
    n = len(keep)
    psi = np.vectorize(digamma_value)
    return max(0.0, digamma_value(n) + psi(ks).mean() - psi(ncs).mean() - psi(ms).mean())


def test_small_blocks_and_distant_values_change_nothing(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 700)
    rows = [(name, place, i, float(v), int(y[i])) for place, (name, x) in enumerate(
        {"plain": y + rng.normal(size=700), "far": 1e4 + y + rng.normal(size=700),
         "tied": (y + rng.normal(size=700)).round(1)}.items(), 1) for i, v in enumerate(x)]
    long = spark.createDataFrame(rows, "feature string, position int, id long, value double, y int").persist()
    whole = {r.feature: r.mi for r in mutual_information(long, "y").collect()}
    blocks = {r.feature: r.mi for r in mutual_information(long, "y", block_rows=40).collect()}
    assert whole == {name: pytest.approx(mi, abs=1e-12) for name, mi in blocks.items()}
    for name in ("plain", "far"):
        x = np.array([r[3] for r in rows if r[0] == name])
        assert abs(whole[name] - brute_force_mi(x, y)) < 1e-4


def test_values_are_shuffled_once_and_rare_classes_reach_across_ranges(spark, capsys):
    rng = np.random.default_rng(3)
    y = np.array([2] + [1] * 3 + [0] * 296)  # one row without others of its class, and a class of three
    x = rng.normal(size=300) + y
    long = spark.createDataFrame([("a", 1, i, float(v), int(c)) for i, (v, c) in enumerate(zip(x, y))],
                                 "feature string, position int, id long, value double, y int")
    found = mutual_information(long, "y", block_rows=60)
    assert found.first()["mi"] == pytest.approx(brute_force_mi(x, y), abs=1e-6)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count(" Exchange ") <= 4 and "Window" not in plan
