"""Reviews of features, logged runs and the production model."""

import math
import os

import numpy as np
import pytest

from polyrisk.plans import feature_review, model_review, models, run_review
from polyrisk.plans.cohort import training_set
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [(run_review.run_calibration, run_review.RUN_CALIBRATION_SQL),
                                      (run_review.run_auc_difference, run_review.RUN_AUC_DIFFERENCE_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_reviews_match_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = feature_review.feature_shift(spark, data_dir).where("position <= 256")
    assert_same(found, feature_review.SCORE_SHIFT_SQL, data_dir)


def test_recalibrated_risk_is_the_best_rising_function(spark, sf001):
    current = run_review.scorelog.current_scores(run_review.score_log(spark, sf001).where("run_id = 4117"))
    known = run_review._labelled(spark, sf001, current).toPandas().groupby("prob")["label"].agg(["sum", "count"])
    pools = []
    for prob, total, count in known.itertuples():
        pools.append([total, count, [prob]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, probs = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + probs]
    x = [p for _, _, probs in pools for p in probs]
    y = [total / count for total, count, probs in pools for _ in probs]
    found = run_review.recalibrate_scores(spark, sf001).toPandas()
    assert len(found) > 50
    assert np.allclose(found["risk"], np.interp(found["prob"], x, y), atol=1e-9)


def test_screening_per_fold(spark, sf001):
    found = feature_review.feature_auc_by_fold(spark, sf001).toPandas()
    assert len(found) == 5 * 259
    honest = {r.fold: r.features for r in models.honest_cv_auc(spark, sf001).collect()}
    assert found[found.kept].groupby("fold").size().to_dict() == honest
    rows = models.folded_training(spark, sf001).rows.where("fold != 2").toPandas()
    values, y = np.array([f[6] for f in rows.features]), rows.y.to_numpy()
    gap = values[y == 1][:, None] - values[y == 0]
    one = found[(found.fold == 2) & (found.position == 7)].auc.item()
    assert one == pytest.approx(((gap > 0) + 0.5 * (gap == 0)).mean(), abs=1e-12)


def test_logged_run_and_its_explanation(spark, sf001, tmp_path):
    for _ in range(2):  # a rerun replaces the run
        rows = model_review.log_model_run(spark, sf001, run_id=9, out_dir=str(tmp_path)).toPandas()
    fixed = {r.id: r.breast_cancer_prob for r in models.score_fixed_c(spark, sf001).collect()}
    test = rows[rows.source == "test"]
    assert dict(zip(test.id, test.prob)) == pytest.approx(fixed)
    train = rows[rows.source == "train"]
    assert not train.id.duplicated().any() and sorted(train.fold.unique()) == [0, 1, 2, 3, 4]
    labels = {r.id: r.breast_cancer for r in training_set(spark, sf001).clean.select("id", "breast_cancer").collect()}
    for r in models.cross_val_auc(spark, sf001).collect():
        part = train[train.fold == r.fold]
        y = part.id.map(labels)
        gap = part.prob[y == 1].to_numpy()[:, None] - part.prob[y == 0].to_numpy()
        assert ((gap > 0) + 0.5 * (gap == 0)).mean() == pytest.approx(r.auc, abs=1e-9)

    parts = model_review.explain_scores(spark, sf001, k=1000).toPandas()
    intercept = models.fit_production(spark, sf001, 2.0, 0.5175).fit.intercept
    for person, total in parts.groupby("id").contribution.sum().items():
        assert total + intercept == pytest.approx(math.log(fixed[person] / (1 - fixed[person])), abs=1e-6)
    sizes = parts.sort_values(["id", "rank"]).groupby("id").contribution
    assert all(np.all(np.diff(np.abs(v)) <= 1e-12) for _, v in sizes)


def test_nested_search(spark, sf001):
    found = {r.fold: r for r in model_review.nested_cv_auc(spark, sf001, grid=(0.1, 2.0)).collect()}
    honest = {r.fold: r for r in models.honest_cv_auc(spark, sf001).collect()}
    for fold, r in found.items():
        assert r.features == honest[fold].features and 0.5 < r.tuning_auc <= 1
        if r.best_c == 2.0:
            assert r.auc == pytest.approx(honest[fold].auc, abs=1e-9)
