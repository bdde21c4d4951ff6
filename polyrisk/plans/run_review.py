"""Reviews of logged model runs: calibration, significance of AUC gaps and realistic risks."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import scorelog
from polyrisk.operators.auc import score_counts
from polyrisk.operators.ranking import log_bucket, prefix_sums
from polyrisk.plans.cohort import valid_train
from polyrisk.plans.scorelog import PRODUCTION_RUN
from polyrisk.plans.scorelog_sql import _OOF_CTE
from polyrisk.sources.scores import model_runs, score_log

LAYOUT = DEFAULT_LAYOUT


def _labelled(spark: SparkSession, data_dir: str, current: DataFrame) -> DataFrame:
    """run_id, id, prob and label of the current out-of-fold scores."""
    labels = valid_train(spark, data_dir).select(LAYOUT.id_col, F.col(LAYOUT.label_col).alias("label"))
    return scorelog.out_of_fold(current, labels).select("run_id", "id", "prob", "label")


def _ranked(rows: DataFrame, score: str) -> DataFrame:
    """Positives ``p`` and negatives ``q`` per run and score, and those below it."""
    counts = score_counts(rows, ["run_id"], score, "label")
    return prefix_sums(counts.withColumn("_bucket", log_bucket("score")), ["run_id"], "_bucket", [F.col("score")],
                       ["p", "q"])


def run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed positive rate against mean probability, per run and probability decile.

    Equal probabilities share a decile, so a run with heavy ties may lack some.
    """
    ranked = _ranked(_labelled(spark, data_dir, scorelog.current_scores(score_log(spark, data_dir))), "prob")
    ranked = ranked.withColumn("n", F.col("p") + F.col("q"))
    totals = ranked.groupBy("run_id").agg(F.sum("n").alias("total"))
    decile = F.floor(10 * (F.col("before_p") + F.col("before_q")) / F.col("total")) + 1
    return (ranked.join(F.broadcast(totals), "run_id")  # one row per run
            .groupBy("run_id", decile.cast("int").alias("decile"))
            .agg(F.sum("n").cast("bigint").alias("rows"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_prob"),
                 (F.sum("p") / F.sum("n")).alias("positive_rate")))


def run_auc_difference(spark: SparkSession, data_dir: str, baseline: int = PRODUCTION_RUN) -> DataFrame:
    """Each run's AUC against the baseline's on the participants both scored, with DeLong's standard error.

    A row's placement comes from running counts per run and score, so no pair of
    participants is ever formed.
    """
    rows = _labelled(spark, data_dir, scorelog.current_scores(score_log(spark, data_dir)))
    base = rows.where(F.col("run_id") == baseline).select("id", F.col("prob").alias("base_prob"))
    pairs = rows.where(F.col("run_id") != baseline).join(base, "id")

    def placed(score: str, prefix: str) -> DataFrame:
        return _ranked(pairs, score).select(
            "run_id", F.col("score").alias(score), (F.col("before_q") + F.col("q") / 2).alias(f"{prefix}_negatives"),
            (F.col("before_p") + F.col("p") / 2).alias(f"{prefix}_positives"))

    both = (pairs.join(placed("prob", "own"), ["run_id", "prob"]).join(placed("base_prob", "base"), ["run_id", "base_prob"]))
    positive, negative = F.col("label") == 1, F.col("label") == 0
    stats = both.groupBy("run_id").agg(
        F.count_if(positive).alias("p"), F.count_if(negative).alias("n"),
        F.avg(F.when(positive, F.col("own_negatives"))).alias("own"),
        F.avg(F.when(positive, F.col("base_negatives"))).alias("base"),
        F.var_samp(F.when(positive, F.col("own_negatives") - F.col("base_negatives"))).alias("var_p"),
        F.var_samp(F.when(negative, F.col("own_positives") - F.col("base_positives"))).alias("var_n"))
    p, n = (F.when(F.col(c) > 0, F.col(c).cast("double")) for c in ("p", "n"))
    error = F.when((F.col("p") > 1) & (F.col("n") > 1), F.sqrt(F.col("var_p") / (n * n * p) + F.col("var_n") / (p * p * n)))
    measured = stats.select("run_id", (F.col("p") + F.col("n")).alias("participants"), (F.col("own") / n).alias("auc"),
                            (F.col("base") / n).alias("baseline_auc"), ((F.col("own") - F.col("base")) / n).alias("difference"),
                            error.alias("std_error"))
    runs = model_runs(spark, data_dir).where(F.col("run_id") != baseline).select("run_id")
    return runs.join(measured, "run_id", "left").select(
        "run_id", F.coalesce("participants", F.lit(0)).cast("bigint").alias("participants"), "auc", "baseline_auc",
        "difference", "std_error", F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error")).alias("z"))


def recalibrate_scores(spark: SparkSession, data_dir: str, run_id: int = PRODUCTION_RUN) -> DataFrame:
    """Realistic risks for the scoring participants, by isotonic regression on the run's out-of-fold outcomes.

    Balanced class weights push a model's probabilities too high. The fitted
    function never falls; between known probabilities it is linear. Without
    outcomes to learn from the risk is null.
    """
    current = scorelog.current_scores(score_log(spark, data_dir).where(F.col("run_id") == run_id))
    known = _labelled(spark, data_dir, current).groupBy("prob").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    scoring = current.where("fold is null").select("id", "prob")
    if known.isEmpty():
        return scoring.withColumn("risk", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="prob", labelCol="label", weightCol="weight", predictionCol="risk").fit(known)
    return model.transform(scoring).select("id", "prob", "risk")


RUN_CALIBRATION_SQL = f"""{_OOF_CTE},
placed AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS n, rank() OVER (PARTITION BY run_id ORDER BY prob) - 1 AS b
           FROM oof)
SELECT run_id, CAST(1 + (10 * b) // n AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS rows,
       avg(prob) AS mean_prob, avg(y) AS positive_rate
FROM placed GROUP BY 1, 2"""

RUN_AUC_DIFFERENCE_SQL = f"""{_OOF_CTE},
pairs AS (SELECT r.run_id, r.y, r.prob AS a, b.prob AS b FROM oof r JOIN oof b USING (id)
          WHERE r.run_id <> {PRODUCTION_RUN} AND b.run_id = {PRODUCTION_RUN}),
placed AS (SELECT x.run_id, x.y,
    (SELECT avg(CASE WHEN o.a = x.a THEN 0.5 WHEN (o.a < x.a) = (x.y = 1) THEN 1.0 ELSE 0.0 END)
     FROM pairs o WHERE o.run_id = x.run_id AND o.y <> x.y) AS own,
    (SELECT avg(CASE WHEN o.b = x.b THEN 0.5 WHEN (o.b < x.b) = (x.y = 1) THEN 1.0 ELSE 0.0 END)
     FROM pairs o WHERE o.run_id = x.run_id AND o.y <> x.y) AS base
  FROM pairs x),
stats AS (SELECT run_id, count(*) AS participants, avg(own) FILTER (y = 1) AS auc, avg(base) FILTER (y = 1) AS baseline_auc,
                 sqrt(var_samp(own - base) FILTER (y = 1) / count(*) FILTER (y = 1)
                      + var_samp(own - base) FILTER (y = 0) / count(*) FILTER (y = 0)) AS std_error
          FROM placed GROUP BY run_id)
SELECT run_id, CAST(coalesce(participants, 0) AS BIGINT) AS participants, auc, baseline_auc,
       auc - baseline_auc AS difference, std_error,
       CASE WHEN std_error > 0 THEN (auc - baseline_auc) / std_error END AS z
FROM model_runs LEFT JOIN stats USING (run_id) WHERE run_id <> {PRODUCTION_RUN}"""
