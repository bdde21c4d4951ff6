"""Operators over the probability log of model runs.

The log holds one row per (run, participant) scoring event, with repeats,
late arrivals, re-scored participants and invalid probabilities. The
*current* score of a (run, participant) is the valid row with the latest
scored_at, then the latest logged_at, then the largest prob. Because that
choice is a maximum, it is an associative merge: applying the log in any
order or in any batches yields the same table, and it runs as a partial
aggregate (no sort, no window) however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.functions.columns import invalid_probability

CURRENT_COLUMNS = ("run_id", "id", "fold", "prob", "scored_at")


def current_scores(log: DataFrame) -> DataFrame:
    """One row per (run_id, id) with any valid row: the preferred one."""
    valid = log.filter(~invalid_probability("prob"))
    best = valid.groupBy("run_id", "id").agg(
        F.max(F.struct("scored_at", "logged_at", "prob", "fold")).alias("_b"))
    return best.select("run_id", "id", "_b.fold", "_b.prob", "_b.scored_at", F.col("_b.logged_at"))


def probability_check(log: DataFrame) -> DataFrame:
    """Per run: raw rows and counts of null, NaN and out-of-range probabilities."""
    p = F.col("prob")
    agg = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_prob"),
        F.count_if(F.isnan(p)).alias("nan_prob"),
        F.count_if(~F.isnan(p) & ((p < 0) | (p > 1))).alias("out_of_range"))
    return agg.select(
        "run_id", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_prob", "nan_prob", "out_of_range")],
        ((F.col("null_prob") == 0) & (F.col("nan_prob") == 0) & (F.col("out_of_range") == 0)).alias("passed"))


def out_of_fold(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Current out-of-fold rows of labelled participants: run_id, id, fold, prob, label, category.

    ``labels`` has one row per participant (id, breast_cancer,
    predicted_ancestry); Spark chooses a broadcast or a shuffle join by its
    measured size.
    """
    return current.filter(F.col("fold").isNotNull()).join(labels, "id")


def quality(log: DataFrame, lateness_seconds: int) -> DataFrame:
    """Per run: rows, repeats, participants, re-scored participants, late rows, invalid probabilities.

    Three partial aggregations: exact rows with their copies, then per
    (run, participant), then per run.
    """
    cols = ["run_id", "id", "fold", "prob", "scored_at", "logged_at"]
    rows = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    late = (F.unix_micros("logged_at") - F.unix_micros("scored_at")) > F.lit(lateness_seconds * 1_000_000)
    per_id = rows.groupBy("run_id", "id").agg(
        F.sum("c").alias("rows"), F.sum(F.col("c") - 1).alias("repeat_rows"),
        F.count_distinct("scored_at").alias("scored_times"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(invalid_probability("prob"), F.col("c")).otherwise(0)).alias("invalid_prob"))
    out = per_id.groupBy("run_id").agg(
        F.sum("rows").alias("rows"), F.sum("repeat_rows").alias("repeat_rows"),
        F.count(F.lit(1)).alias("participants"), F.count_if(F.col("scored_times") > 1).alias("rescored"),
        F.sum("late_rows").alias("late_rows"), F.sum("invalid_prob").alias("invalid_prob"))
    return out.select("run_id", *[F.col(c).cast("bigint").alias(c) for c in
                                  ("rows", "repeat_rows", "participants", "rescored", "late_rows",
                                   "invalid_prob")])


# Settings read from a run's JSON parameters, with their output names and types.
RUN_PARAM_FIELDS = (
    ("c", "C", "double"),
    ("alpha", "alpha", "double"),
    ("n_estimators", "n_estimators", "int"),
    ("max_depth", "max_depth", "int"),
    ("min_samples_leaf", "min_samples_leaf", "int"),
    ("learning_rate", "learning_rate", "double"),
    ("auc_threshold", "auc_threshold", "double"),
    ("pca_components", "pca_components", "int"),
    ("folds", "folds", "int"),
    ("class_weight", "class_weight", "string"),
)


def run_params(runs: DataFrame) -> DataFrame:
    """Flatten each run's JSON settings into typed columns (null when absent or JSON null)."""
    m = F.from_json("params", "map<string,string>")
    cols = [F.element_at(F.col("_m"), F.lit(key)).cast(typ).alias(out) if typ != "string"
            else F.element_at(F.col("_m"), F.lit(key)).alias(out)
            for out, key, typ in RUN_PARAM_FIELDS]
    return runs.select("run_id", "model", m.alias("_m")).select("run_id", "model", *cols)
