"""Exact AUC against all pairs, and how its work is spread."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyrisk.operators.auc import grouped_auc, range_sums, score_counts


def pairwise(score, label):
    pos, neg = score[label == 1], score[label == 0]
    if not len(pos) or not len(neg):
        return None
    return ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg))


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for run, (n, digits) in enumerate([(900, 2), (900, 9), (1, 1), (2, 3), (40, 0)]):
        score = rng.normal(size=n).round(digits)
        rows += [(run, name, float(s), int(y)) for name in "ab" for s, y in zip(score, rng.integers(0, 3, n))]
    found = grouped_auc(spark.createDataFrame(rows, "run int, part string, s double, y int"), ["run", "part"], "s", "y")
    assert found.count() == len({(r, p) for r, p, _, y in rows if y < 2})
    for row in found.collect():
        score, label = (np.array([r[i] for r in rows if r[:2] == (row.run, row.part) and r[3] < 2]) for i in (2, 3))
        want = pairwise(score, label)
        assert row.auc == (want if want is None else pytest.approx(want, abs=1e-12))
        assert (row.positives, row.negatives) == ((label == 1).sum(), (label == 0).sum())


def test_nearly_equal_scores_spread_over_tasks(spark):
    rows = spark.range(200_000, numPartitions=4).select(
        F.lit(1).alias("run"), (0.7 + F.col("id") * 1e-9).alias("s"), (F.xxhash64("id") % 2 == 0).cast("int").alias("y"))
    # Ranges this small would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = range_sums(score_counts(rows, ["run"], "s", "y"), ["run"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) >= 6 and max(r.p + r.q for r in ranges) < 60_000
    assert sum(r.p + r.q for r in ranges) == 200_000


def test_counts_beyond_64_bits(spark):
    counts = spark.createDataFrame([(1, 0.1, 0, 3 << 40), (1, 0.2, 1 << 40, 0), (1, 0.3, 1 << 40, 5)],
                                   "run int, score double, p long, q long").coalesce(1)
    total, below = 0, 0
    for r in sorted(range_sums(counts, ["run"]).collect(), key=lambda r: r.score):
        total, below = total + int(r.pairs) + 2 * r.p * below, below + r.q
    assert total == (1 << 40) * 2 * (3 << 40) * 2 + (1 << 40) * 5
