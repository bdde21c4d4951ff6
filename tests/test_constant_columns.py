"""Features that are constant in the training folds only."""

import numpy as np
import pytest

from polyrisk.operators import encode, reduce


@pytest.mark.parametrize("value", [0.0, 0.1, 1e6 + 0.3])
def test_constant_outside_the_held_out_fold(spark, value):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=300), np.full(300, value), rng.normal(1e6, 1e-2, 300)])
    fold = np.arange(300) % 3
    x[fold == 0, 1] += rng.random(100)  # only fold 0 varies
    rows = spark.createDataFrame([(int(f), r.tolist()) for f, r in zip(fold, x)], "fold int, x array<double>")
    parts = encode.moments_by_group(rows, "x", "fold")
    pooled = encode.combine_moments([parts[1], parts[2]])
    train = x[fold != 0]
    assert pooled.divisor[1] == 1.0
    np.testing.assert_allclose(pooled.std[[0, 2]], train.std(0)[[0, 2]], rtol=1e-4)
    shift = encode.fit_moments(rows, "x").mean
    grams = reduce.fold_grams(rows, "x", "fold", [0, 1, 2], shift)
    _, divisor, z = reduce.standardized_covariance(reduce.stats_excluding(grams, shift, exclude=0))
    assert divisor[1] == 1.0 and not z[1].any()
    np.testing.assert_allclose(divisor[[0, 2]], train.std(0)[[0, 2]], rtol=1e-4)
