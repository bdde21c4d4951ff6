"""Forests: smaller ones read off larger ones, and layouts of the input that must not matter."""

import os

import numpy as np
import pytest
from polyrisk.operators.boosting_fit import BoostingRules, grow_boosting


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 6))
    y = (x[:, 0] * x[:, 1] + rng.normal(size=600) * 0.4 > 0).astype(int)
    return spark.createDataFrame([(i, int(y[i]), x[i].tolist()) for i in range(600)], "id long, y int, x array<double>").persist()


def test_boosted_trees_are_the_same_from_one_task_and_from_many(rows):
    rules = BoostingRules(rounds=4, max_depth=4, learning_rate=0.3, row_sampling=0.8, tried=5, bins=32, seed=3)
    one, many = grow_boosting(rows, rules), grow_boosting(rows.repartition(5), rules, task_rows=250)
    assert one.trees.depth.max() == 4 and len(one.trees.roots) == 4
    for name in ("feature", "threshold", "left", "right", "share"):
        assert np.array_equal(getattr(one.trees, name), getattr(many.trees, name))
