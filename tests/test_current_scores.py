"""The kept table of current probabilities, and single copies of logged runs."""

import os

from pyspark.sql import functions as F

from polyrisk.plans import model_review, scorelog, scorelog_sql
from polyrisk.streaming import score_table
from tests.oracle import assert_same


def test_rerun_changes_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "current")
    assert_same(scorelog.latest_scores(spark, sf001, table), scorelog_sql.LATEST_SCORES_SQL, sf001)
    assert_same(scorelog.latest_scores(spark, sf001, table), scorelog_sql.LATEST_SCORES_SQL, sf001)
    assert spark.read.parquet(f"{table}/merged/v=000000000001").isEmpty()


def test_merges_in_any_order_and_with_repeats(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(score_table, "FOLD_AFTER", 3)
    log = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    table = str(tmp_path / "current")
    for number, part in enumerate((3, 0, 4, 1, 1, 2, 0)):
        score_table.merge_scores(spark, log.where(F.abs(F.hash("scored_at")) % 5 == part), table, number)
    score_table.merge_scores(spark, log.where(F.abs(F.hash("scored_at")) % 5 == 0), table, 6)  # the last merge again
    assert sorted(os.listdir(f"{table}/folded"))[-1] == "v=000000000005"
    assert_same(score_table.read_current(spark, table).select(*scorelog.scorelog.CURRENT_COLUMNS),
                scorelog_sql.LATEST_SCORES_SQL, sf001)


def test_rerun_of_a_logged_run_leaves_one_copy(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = sorted(map(tuple, model_review.log_model_run(spark, sf001, run_id=7, out_dir=out).collect()), key=str)
    again = sorted(map(tuple, model_review.log_model_run(spark, sf001, run_id=7, out_dir=out).collect()), key=str)
    assert first == again
    assert spark.read.parquet(f"{out}/model_scores").count() == len(first)
    assert [(r.run_id, r.complete) for r in spark.read.parquet(f"{out}/model_runs").collect()] == [(7, True)]
