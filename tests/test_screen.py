"""Screening of all features at once: exact values, ranges of a feature, and how often rows are shuffled."""

import numpy as np
import pytest

from polyrisk.operators.screen import feature_auc
from tests.test_auc import pairwise

NAMES = ("fine", "rounded", "constant", "rare")


@pytest.fixture(scope="module")
def cohort(spark):
    rng = np.random.default_rng(3)
    n = 1500
    label = rng.integers(0, 3, n)  # rows labelled 2 do not count
    fine = rng.normal(size=n) + 0.3 * (label == 1)
    x = np.stack([fine, fine.round(1), np.full(n, 7.0), (rng.random(n) < 0.01).astype(float)], axis=1)
    part = rng.choice(["a", "b"], n)
    rows = [(str(g), int(y), [float(v) for v in r]) for g, y, r in zip(part, label, x)]
    return spark.createDataFrame(rows, "part string, y int, features array<double>").repartition(5), part, label, x


@pytest.mark.parametrize("range_rows", [1_000_000, 100])
def test_same_as_all_pairs(cohort, range_rows):
    rows, part, label, x = cohort
    found = feature_auc(rows, NAMES, "y", extra_keys=["part"], range_rows=range_rows).collect()
    assert sorted((r.part, r.position, r.feature) for r in found) == [(g, i, n) for g in "ab" for i, n in enumerate(NAMES, 1)]
    for r in found:
        own = (part == r.part) & (label < 2)
        assert r.auc == pytest.approx(pairwise(x[own, r.position - 1], label[own]), abs=1e-12)
        assert (r.positives, r.negatives) == ((label[own] == 1).sum(), (label[own] == 0).sum())


def test_one_class_has_no_auc(cohort):
    rows = cohort[0].filter("y = 1")
    assert [r.auc for r in feature_auc(rows, NAMES, "y").collect()] == [None] * len(NAMES)
    assert feature_auc(rows.filter("y = 0"), NAMES, "y").collect() == []


def test_values_are_shuffled_once_and_never_sampled_for_an_order(cohort):
    plan = feature_auc(cohort[0], NAMES, "y")._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "rangepartitioning" not in plan
