"""Streaming jobs run over a data folder until every file present has been read.

Each job keeps its checkpoint and sinks in a folder derived from the job
name and the source folder, so running it again on the same folder resumes
from its checkpoint (finding nothing new) and returns the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from polyrisk.layout import table_path
from polyrisk.plans.cohort import valid_train
from polyrisk.plans.models import fit_production
from polyrisk.session import work_dir
from polyrisk.sources.scores import model_runs
from polyrisk.streaming import cohort as cohort_streams
from polyrisk.streaming import scores
from polyrisk.streaming.sinks import exists, table_files


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return work_dir(spark, "streams", job, hashlib.sha1(data_dir.encode()).hexdigest()[:16])


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    return table_files(spark, table_path(data_dir, table))


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current probability per (run, participant), kept up to date by a keyed upsert per micro-batch."""
    source, files = _source(spark, data_dir, "model_scores")
    return scores.stream_latest_scores(spark, source, state_dir(spark, "latest_scores", data_dir), files)


def stream_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid arriving log rows with their reason (valid rows go to a second sink)."""
    source, files = _source(spark, data_dir, "model_scores")
    return scores.stream_score_validation(spark, source, state_dir(spark, "score_validation", data_dir), files)


def stream_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold AUC per run, recomputed as scores arrive."""
    labels = valid_train(spark, data_dir).select("id", "breast_cancer")
    source, files = _source(spark, data_dir, "model_scores")
    return scores.stream_run_auc(spark, source, state_dir(spark, "run_auc", data_dir), labels,
                                 model_runs(spark, data_dir), files)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored per run and UTC day, late arrivals (over 24 hours) counted apart."""
    source, files = _source(spark, data_dir, "model_scores")
    return scores.stream_daily_counts(spark, source, state_dir(spark, "daily_counts", data_dir), 24, files)


def stream_ingest_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated training rows kept current as cohort files land (ids retracted when copies conflict)."""
    source, files = _source(spark, data_dir, "prs_train")
    return cohort_streams.stream_ingest_cohort(spark, source, state_dir(spark, "ingest_cohort", data_dir), files)


def stream_score_arrivals(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175) -> DataFrame:
    """Scoring-file rows scored as their files land, by the production model fitted once and loaded."""
    base = state_dir(spark, "score_arrivals", data_dir)
    model_path = f"{base}/model"
    if not exists(spark, f"{model_path}/_SUCCESS"):  # a restart goes on with the model it began with
        model = fit_production(spark, data_dir, c, threshold)
        a, b = model.fit.raw_form()
        cohort_streams.save_linear_model(spark, model_path, list(model.ts.encoder.levels),
                                         [p for p, _, _ in model.kept], a, list(b))
    source, files = _source(spark, data_dir, "prs_test")
    return cohort_streams.stream_score_arrivals(spark, source, base, model_path, files)
