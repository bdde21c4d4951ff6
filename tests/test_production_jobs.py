"""Whole jobs: the main workflow with its files, and summaries that must agree with what they summarize."""

import csv
import math

import numpy as np
import pytest

from polyrisk.plans import cohort, production, reduction


def test_main_job_scores_every_valid_participant(spark, sf001, tmp_path):
    out = str(tmp_path)
    found = production.train_and_score(spark, sf001, out_dir=out).collect()
    valid = sorted(r.id for r in cohort.clean_test(spark, sf001).select("id").collect())
    assert [r.id for r in found] == valid
    assert all(0 <= r.breast_cancer_prob <= 1 for r in found)
    with open(f"{out}/submission.csv", newline="") as file:
        lines = list(csv.reader(file))
    assert lines[0] == ["id", "breast_cancer_prob"] and [int(row[0]) for row in lines[1:]] == valid

    # The best candidate has the highest mean AUC, and the final scores are those of its refit.
    report = spark.read.parquet(f"{out}/search_report").toPandas()
    means = report.groupby("params")["auc"].mean()
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary.cv_auc_mean == pytest.approx(means.max()) and report[report["is_best"]]["params"].nunique() == 1
    again = {r.id: r.breast_cancer_prob for r in production.write_submission(
        spark, sf001, c=summary.best_c, path=f"{out}/again.csv").collect()}
    assert max(abs(again[r.id] - r.breast_cancer_prob) for r in found) < 1e-9

    # Every raw row is either valid or in the quarantine.
    kept = sum(spark.read.parquet(f"{out}/cohort/{name}").count() for name in ("clean_train", "clean_test", "quarantine"))
    assert kept == sum(spark.read.parquet(f"{sf001}/{name}.parquet").count() for name in ("prs_train", "prs_test"))


def test_variance_tables_agree(spark, sf0001):
    ratios = np.array([r.variance_ratio for r in reduction.pca_spectrum(spark, sf0001).orderBy("component").collect()])
    total = np.cumsum(ratios)
    assert total[-1] == pytest.approx(1)
    report = {r.component: r.cumulative_pct for r in reduction.variance_report(spark, sf0001).collect()}
    assert report == {i + 1: pytest.approx(100 * total[i], abs=0.0051) for i in range(0, len(total), 10)}
    for row in reduction.components_for_variance(spark, sf0001).collect():
        assert math.isclose(row.cumulative, total[row.components - 1]) and row.cumulative >= row.target
        assert row.components == 1 or total[row.components - 2] < row.target
