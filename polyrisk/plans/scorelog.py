"""Evaluation jobs over the probability log of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import scorelog
from polyrisk.operators.auc import binned_auc, grouped_auc, roc_curve
from polyrisk.plans.cohort import valid_test, valid_train
from polyrisk.session import work_dir
from polyrisk.sources.scores import model_runs, score_log
from polyrisk.streaming.score_table import merge_scores, read_current

LAYOUT = DEFAULT_LAYOUT
PRODUCTION_RUN = 4117


def latest_scores(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the log into the table of current probabilities per (run, participant) and return the table.

    ``table_dir`` names a table that is kept between runs; running again on the same
    log changes nothing. By default a new table is made.
    """
    table = table_dir or work_dir(spark, "latest_scores", unique=True)
    merge_scores(spark, score_log(spark, data_dir), table)
    return read_current(spark, table).select(*scorelog.CURRENT_COLUMNS)


def probability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: null, NaN and out-of-range probabilities; a run passes with none."""
    return scorelog.probability_check(score_log(spark, data_dir))


def _oof(spark, data_dir):
    labels = valid_train(spark, data_dir).select(LAYOUT.id_col, LAYOUT.label_col, LAYOUT.category_col)
    return scorelog.out_of_fold(scorelog.current_scores(score_log(spark, data_dir)), labels)


def run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold AUC of every registered run against the valid training labels."""
    aucs = grouped_auc(_oof(spark, data_dir), ["run_id"], "prob", LAYOUT.label_col)
    return runs_with_auc(model_runs(spark, data_dir), aucs)


def runs_with_auc(runs: DataFrame, aucs: DataFrame) -> DataFrame:
    return runs.select("run_id", "model").join(aucs, "run_id", "left").select(
        "run_id", "model", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc")


def run_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run and fold, with each run's mean and population deviation over folds."""
    oof = _oof(spark, data_dir)
    aucs = grouped_auc(oof, ["run_id", "fold"], "prob", LAYOUT.label_col)
    rows = oof.groupBy("run_id", "fold").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    per_run = aucs.groupBy("run_id").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    return (rows.join(aucs, ["run_id", "fold"], "left").join(per_run, "run_id", "left")
            .select("run_id", F.col("fold").cast("int"), "rows", "auc", "mean_auc", "std_auc"))


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every run's out-of-fold probabilities."""
    return roc_curve(_oof(spark, data_dir), ["run_id"], "prob", LAYOUT.label_col).select(
        "run_id", "point", "threshold", "fpr", "tpr")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of runs by cross-validated mean AUC, with the best run per model family."""
    folds = run_fold_auc(spark, data_dir).select("run_id", "mean_auc", "std_auc").distinct()
    runs = model_runs(spark, data_dir).select("run_id", "model", "n_folds")
    board = runs.join(folds, "run_id", "left")
    overall = Window.orderBy(F.col("mean_auc").desc_nulls_last(), "run_id")
    family = Window.partitionBy("model").orderBy(F.col("mean_auc").desc_nulls_last(), "run_id")
    return board.select(
        "run_id", "model", F.col("n_folds").cast("int"), "mean_auc", "std_auc",
        F.row_number().over(overall).cast("int").alias("rank"),
        ((F.row_number().over(family) == 1) & F.col("mean_auc").isNotNull()).alias("best_in_model"))


def auc_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold AUC of each run within each ancestry group."""
    return grouped_auc(_oof(spark, data_dir), ["run_id", LAYOUT.category_col], "prob", LAYOUT.label_col)


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's JSON settings as typed columns."""
    return scorelog.run_params(model_runs(spark, data_dir))


def score_log_quality(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per run: repeats, re-scored participants, late arrivals and invalid probabilities."""
    return scorelog.quality(score_log(spark, data_dir), lateness_seconds)


def production_submission_check(spark: SparkSession, data_dir: str, run_id: int = PRODUCTION_RUN) -> DataFrame:
    """Coverage and mean probability of the production run's current scoring rows."""
    current = scorelog.current_scores(score_log(spark, data_dir).filter(F.col("run_id") == run_id))
    scored = current.filter(F.col("fold").isNull()).select("id", "prob").withColumn("_s", F.lit(True))
    test = valid_test(spark, data_dir).select("id").withColumn("_t", F.lit(True))
    both = test.join(scored, "id", "full")
    return both.agg(
        F.count_if(F.col("_t")).cast("bigint").alias("test_participants"),
        F.count_if(F.col("_t") & F.col("_s")).cast("bigint").alias("scored"),
        F.count_if(F.col("_t") & F.col("_s").isNull()).cast("bigint").alias("missing"),
        F.count_if(F.col("_s") & F.col("_t").isNull()).cast("bigint").alias("extra"),
        F.avg(F.when(F.col("_t") & F.col("_s"), F.col("prob"))).alias("mean_prob"))


def distinct_participants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants per run (0.5% standard error)."""
    return score_log(spark, data_dir).groupBy("run_id").agg(
        F.approx_count_distinct("id", 0.005).cast("bigint").alias("participants"))


def run_auc_approx(spark: SparkSession, data_dir: str, bins: int = 100_000) -> DataFrame:
    """Per-run AUC from fixed-width probability bins, for very large logs.

    Probabilities are valid (in [0, 1]) after the current-score rule, so
    ``floor(prob * bins)`` is a fixed binning; each run's window has at most
    ``bins`` rows whatever its size.
    """
    oof = _oof(spark, data_dir).withColumn(
        "_bin", F.least(F.floor(F.col("prob") * bins), F.lit(bins - 1)).cast("int"))
    return binned_auc(oof, ["run_id"], LAYOUT.label_col, "_bin").select("run_id", "auc")
