"""Prepared tables, cleaning in one aggregation and projection by matrix products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyrisk.layout import CohortLayout
from polyrisk.operators.clean import clean_rows
from polyrisk.operators.moments import symmetric, upper
from polyrisk.operators.reduce import Projection
from polyrisk.plans import cohort
from polyrisk.sources.prepared import file_version, prepared


def test_table_is_made_once_per_version_of_its_files(spark, tmp_path):
    source, made = str(tmp_path / "source"), []

    def job():
        rows = prepared(spark, "test", file_version(spark, source), lambda: made.append(1) or spark.read.parquet(source))
        return sorted(r[0] for r in rows.collect())

    spark.range(3).write.parquet(source)
    assert job() == job() == [0, 1, 2] and len(made) == 1
    spark.range(7, 9).write.mode("append").parquet(source)
    assert job() == job() == [0, 1, 2, 7, 8] and len(made) == 2


def test_table_of_a_failed_job_is_not_read(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    version = file_version(spark, source)
    with pytest.raises(ZeroDivisionError):
        prepared(spark, "test", version, lambda: 1 / 0)
    assert prepared(spark, "test", version, lambda: spark.range(5)).count() == 5


def test_valid_rows_equal_a_fresh_cleaning(spark, sf0001):
    for kept, fresh in ((cohort.valid_train, cohort.clean_train), (cohort.valid_test, cohort.clean_test)):
        a, b = (sorted(job(spark, sf0001).collect()) for job in (kept, fresh))
        assert a == b and a


def test_an_id_is_kept_only_if_all_its_rows_are_valid_and_equal(spark):
    layout = CohortLayout(score_cols=("a", "b"))
    nan = float("nan")
    rows = [
        (1, "EUR", 1, [0.0, 1.0]), (1, "EUR", 1, [-0.0, 1.0]),    # signed zeros are equal
        (2, "EUR", 1, [1.0, 2.0]), (2, "EUR", 1, [2.0, 1.0]),     # other order
        (3, "EUR", 1, [1.0, None]), (3, "EUR", 1, [None, 1.0]),   # hashes pass over nulls
        (4, "EUR", 1, [1.0, 2.0]), (4, "EUR", 1, [1.0, nan]),     # one valid row of two
        (5, "EUR", 1, [1.0, 2.0]), (5, " eur", 1, [1.0, 2.0]),    # as written they differ
        (6, " afr ", 0, [3.0, 4.0]),
        (7, None, 0, [3.0, 4.0]), (8, "AFR", None, [3.0, 4.0]), (9, "AFR", 2, [3.0, 4.0]),
        (None, "AFR", 0, [5.0, 6.0]),
    ]
    raw = spark.createDataFrame(rows, "id long, predicted_ancestry string, breast_cancer int, scores array<double>")
    got = {tuple(r[:3]): r["scores"] for r in clean_rows(raw, True, layout).collect()}
    assert got == {(1, "EUR", 1): [0.0, 1.0], (6, "AFR", 0): [3.0, 4.0], (None, "AFR", 0): [5.0, 6.0]}
    assert str(got[1, "EUR", 1][0]) == "0.0"


def test_cleaning_moves_rows_once(spark, sf0001):
    plan = cohort.clean_train(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("p,k", [(3, 1), (5464, 100)])
def test_projection_equals_numpy(spark, p, k):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4, p))
    proj = Projection(rng.normal(size=p), rng.uniform(1, 2, size=p), rng.normal(size=(p, k)))
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(4, None)]
    df = spark.createDataFrame(rows, "id int, x array<double>").select("id", proj.scores("x").alias("s"))
    assert len(df._jdf.queryExecution().optimizedPlan().toString()) < 2000
    got = [r["s"] for r in df.orderBy("id").collect()]
    assert got[4] is None
    np.testing.assert_allclose(got[:4], ((x - proj.mean) / proj.divisor) @ proj.weights, atol=1e-9)
    assert df.filter(F.lit(False)).count() == 0


def test_upper_triangle_round_trip():
    m = np.arange(16.0).reshape(4, 4)
    np.testing.assert_array_equal(symmetric(upper(m + m.T), 4), m + m.T)
