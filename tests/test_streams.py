"""Streaming jobs: final tables equal the batch jobs, also when files arrive one by one
and the job is restarted between arrivals."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polyrisk.plans import scorelog, scorelog_sql, streams
from polyrisk.streaming import scores
from tests.oracle import assert_same, normalized


def test_stream_tables_match_sql(spark, sf001):
    assert_same(streams.stream_latest_scores(spark, sf001), scorelog_sql.LATEST_SCORES_SQL, sf001)
    assert_same(streams.stream_score_validation(spark, sf001), scorelog_sql.STREAM_SCORE_VALIDATION_SQL, sf001)
    assert_same(streams.stream_daily_counts(spark, sf001), scorelog_sql.STREAM_DAILY_COUNTS_SQL, sf001)
    assert_same(streams.stream_run_auc(spark, sf001), scorelog_sql.RUN_AUC_SQL, sf001)


def test_restart_between_arrivals_neither_loses_nor_repeats(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    log = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    # split the log into four arrival files in logged_at order
    parts = log.withColumn("_part", F.ntile(4).over(Window.orderBy("logged_at", "run_id", "id")))
    staged = tempfile.mkdtemp(prefix="staged-")
    parts.write.partitionBy("_part").parquet(staged + "/all")
    for i in range(1, 5):
        spark.read.parquet(f"{staged}/all/_part={i}").coalesce(1).write.parquet(f"{staged}/p{i}")
    for i in range(1, 5):
        src = [f for f in os.listdir(f"{staged}/p{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{staged}/p{i}/{src}", f"{landing}/log-{i}.parquet")
        # each call is a fresh run that resumes from the checkpoint
        current = scores.stream_latest_scores(spark, landing, state, "*.parquet", max_files=1)
    want = scorelog.latest_scores(spark, sf001)
    assert normalized([tuple(r) for r in current.collect()]) == normalized([tuple(r) for r in want.collect()])


def test_folder_table_landing_newest_first(spark, sf001, tmp_path):
    """A table of part files that land in reverse order, with a restart after each, gives the batch results."""
    log = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    parts = log.withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("logged_at"), "run_id", "id"))).persist()
    folder = tmp_path / "tables"
    table = folder / "model_scores.parquet"
    table.mkdir(parents=True)
    shutil.copytree(os.path.join(sf001, "model_runs.parquet"), folder / "model_runs.parquet") if os.path.isdir(
        os.path.join(sf001, "model_runs.parquet")) else shutil.copy(os.path.join(sf001, "model_runs.parquet"), folder)
    for i in (1, 2, 3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        for name in os.listdir(tmp_path / f"p{i}"):
            if name.endswith(".parquet"):
                shutil.copy(tmp_path / f"p{i}" / name, table / f"part-{i}.parquet")
        daily = streams.stream_daily_counts(spark, str(folder))
        latest = streams.stream_latest_scores(spark, str(folder))
    assert_same(daily, scorelog_sql.STREAM_DAILY_COUNTS_SQL, sf001)
    assert_same(latest, scorelog_sql.LATEST_SCORES_SQL, sf001)
