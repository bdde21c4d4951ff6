"""Probability-log jobs against their reference SQL."""

import os

import pytest

from polyrisk.plans import models, scorelog, scorelog_sql
from tests.oracle import assert_same

CASES = [
    (scorelog.latest_scores, scorelog_sql.LATEST_SCORES_SQL),
    (scorelog.probability_check, scorelog_sql.PROBABILITY_CHECK_SQL),
    (scorelog.run_auc, scorelog_sql.RUN_AUC_SQL),
    (scorelog.run_fold_auc, scorelog_sql.RUN_FOLD_AUC_SQL),
    (scorelog.auc_by_ancestry, scorelog_sql.AUC_BY_ANCESTRY_SQL),
    (scorelog.compare_models, scorelog_sql.COMPARE_MODELS_SQL),
    (scorelog.run_roc_curve, scorelog_sql.RUN_ROC_CURVE_SQL),
    (scorelog.run_params, scorelog_sql.RUN_PARAMS_SQL),
    (scorelog.score_log_quality, scorelog_sql.SCORE_LOG_QUALITY_SQL),
    (scorelog.production_submission_check, scorelog_sql.PRODUCTION_SUBMISSION_CHECK_SQL),
    (models.roc_of_feature, scorelog_sql.ROC_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), sql, data_dir)
