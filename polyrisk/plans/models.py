"""Logistic model jobs: fit, cross-validate, tune, refit and score.

Shared preparation: the valid training rows are encoded, assigned to
stratified folds and cached once; screening by single-feature AUC runs on all
of them (as the production job does) unless a job refits it per fold. Every
grid is fitted by the batched Newton solver, so a whole cross-validated
search costs a handful of passes over the cached rows. Held-out rows are
scored by joining the small table of fitted models on the fold and computing
each probability with JVM-side array expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polyrisk.functions.columns import invalid_probability, pick
from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import encode, screen, split
from polyrisk.operators.auc import grouped_auc, roc_curve
from polyrisk.operators.fold_screen import complement_auc
from polyrisk.operators.logistic import LogisticSpec, fit_logistic, model_table, table_probability
from polyrisk.plans.cohort import TrainingSet, training_set, valid_test
from polyrisk.sources.prepared import prepared

LAYOUT = DEFAULT_LAYOUT
PRODUCTION_C_GRID = (0.1, 0.5, 0.75, 1.0, 1.5, 2.0, 5.0)
LINEAR_C_GRID = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)
WIDE_C_GRID = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
ALPHA_GRID = (0.0001, 0.001, 0.01)
SWEEP_THRESHOLDS = (0.5, 0.5175, 0.52, 0.55, 0.6)


class InvalidProbability(ValueError):
    """A scored probability is null, NaN or outside [0, 1]."""


@dataclass
class FoldedData:
    """Encoded training rows with folds: columns id, y, fold, features (cached)."""

    ts: TrainingSet
    rows: DataFrame
    k: int


def folded_training(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> FoldedData:
    """Encoded training rows with folds, dealt once per version of the training file."""
    ts = training_set(spark, data_dir, persist=True)
    rows = prepared(spark, "folds", f"{ts.version}-{k}-{seed}", lambda: fold_rows(ts, k, seed))
    return FoldedData(ts, rows.persist(StorageLevel.MEMORY_AND_DISK), k)


def folded_from(ts: TrainingSet, k: int = 5, seed: int = 42) -> FoldedData:
    """Encoded rows of a training set with stratified folds, cached."""
    return FoldedData(ts, fold_rows(ts, k, seed).persist(StorageLevel.MEMORY_AND_DISK), k)


def fold_rows(ts: TrainingSet, k: int, seed: int) -> DataFrame:
    """id, y, fold and features of the training rows in stratified folds."""
    folds = split.stratified_kfold(ts.encoded.select(LAYOUT.id_col, LAYOUT.label_col), k, seed,
                                   LAYOUT.id_col, LAYOUT.label_col)
    return ts.encoded.join(folds.select(LAYOUT.id_col, "fold"), LAYOUT.id_col).select(
        LAYOUT.id_col, F.col(LAYOUT.label_col).alias("y"), "fold", "features")


def screened(ts: TrainingSet, threshold: float) -> list[tuple[int, str, float]]:
    """Kept features at a threshold, screened on all valid training rows."""
    aucs = screen.feature_auc(ts.encoded, ts.names, LAYOUT.label_col)
    return screen.selected_positions(aucs, threshold)


def with_x(rows: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add x: the selected features (1-based positions) as one array."""
    return rows.withColumn("x", pick("features", [p - 1 for p in positions]))


def cv_fold_aucs(spark: SparkSession, data: DataFrame, specs: Sequence[LogisticSpec],
                 key_cols: Sequence[str], width: int | None = None) -> DataFrame:
    """Fit specs (each holding out one fold) and AUC of each on its held-out fold.

    ``data`` has id, y, fold and x. Returns key columns, fold, auc.
    """
    fits = fit_logistic(data, specs, "x", "y", "fold")
    models = model_table(spark, fits, key_cols, width)
    scored = data.join(models, data["fold"] == models["holdout_fold"]).select(
        *key_cols, data["fold"], "y", table_probability("x").alias("prob"))
    return grouped_auc(scored, [*key_cols, "fold"], "prob", "y").select(*key_cols, "fold", "auc")


def summarize_candidates(fold_aucs: DataFrame, key: str) -> DataFrame:
    """Mean and population deviation of fold AUCs per candidate; best = highest mean,
    ties to the earlier candidate (smaller ``_order``)."""
    per = fold_aucs.groupBy(key, "_order").agg(F.avg("auc").alias("cv_auc_mean"),
                                               F.stddev_pop("auc").alias("cv_auc_std"))
    w = Window.orderBy(F.col("cv_auc_mean").desc_nulls_last(), "_order")
    return per.withColumn("is_best", F.row_number().over(w) == 1)


def _grid_job(spark, data_dir, grid, threshold, *, alpha=False, balanced=True, standardize=True,
              k=5, name="c"):
    fd = folded_training(spark, data_dir, k)
    kept = screened(fd.ts, threshold)
    data = with_x(fd.rows, [p for p, _, _ in kept])
    specs = []
    for i, v in enumerate(grid):
        for f in range(k):
            kw = dict(alpha=v) if alpha else dict(c=v)
            specs.append(LogisticSpec(key=(i,), balanced=balanced, standardize=standardize,
                                      holdout_fold=f, **kw))
    # one spec per (candidate, fold); the model key must be unique
    specs = [LogisticSpec(key=(s.key[0], s.holdout_fold), c=s.c, alpha=s.alpha, balanced=s.balanced,
                          standardize=s.standardize, holdout_fold=s.holdout_fold) for s in specs]
    aucs = cv_fold_aucs(spark, data, specs, ["_order", "_fold_key"])
    values = F.element_at(F.array(*[F.lit(float(v)) for v in grid]), (F.col("_order") + 1).cast("int"))
    summary = summarize_candidates(aucs.withColumn(name, values), name)
    return summary.orderBy("_order").select(name, "cv_auc_mean", "cv_auc_std", "is_best")


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced, standardized logistic regression cross-validated over a grid of C (threshold 0.52)."""
    return _grid_job(spark, data_dir, LINEAR_C_GRID, 0.52)


def logistic_c_grid_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide C grid on unscaled features screened at 0.6, balanced weights."""
    return _grid_job(spark, data_dir, WIDE_C_GRID, 0.6, standardize=False)


def tune_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted alpha-penalized logistic regression over its grid (threshold 0.52)."""
    return _grid_job(spark, data_dir, ALPHA_GRID, 0.52, alpha=True, balanced=False, name="alpha")


def _cross_validated(fd: FoldedData, positions: Sequence[int], c: float) -> DataFrame:
    data = with_x(fd.rows, positions)
    specs = [LogisticSpec(key=(f,), c=c, balanced=True, holdout_fold=f) for f in range(fd.k)]
    return cv_fold_aucs(fd.rows.sparkSession, data, specs, ["_key"]).drop("_key")


def cross_val_auc(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175,
                  k: int = 5) -> DataFrame:
    """Per fold: rows used to fit, held-out rows and the held-out AUC of the refitted model."""
    fd = folded_training(spark, data_dir, k)
    aucs = _cross_validated(fd, [p for p, _, _ in screened(fd.ts, threshold)], c)
    sizes = fd.rows.groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows"))
    total = F.sum("test_rows").over(Window.partitionBy())
    sizes = sizes.select("fold", (total - F.col("test_rows")).cast("bigint").alias("train_rows"),
                         F.col("test_rows").cast("bigint"))
    return aucs.join(sizes, "fold").select(F.col("fold").cast("int"), "train_rows", "test_rows", "auc")


def cv_summary(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175, k: int = 5) -> DataFrame:
    """Mean and population deviation of the production model's fold AUCs."""
    fd = folded_training(spark, data_dir, k)
    positions = [p for p, _, _ in screened(fd.ts, threshold)]
    return _cross_validated(fd, positions, c).agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.lit(len(positions)).cast("int").alias("features"),
        F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std"))


def preprocessing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC (C = 2, balanced, standardized) as the screening threshold moves.

    Kept sets are nested, so all thresholds share one x (the loosest set) and
    each model uses its own column subset; one batched fit covers all.
    """
    k = 5
    fd = folded_training(spark, data_dir, k)
    aucs = screen.feature_auc(fd.ts.encoded, fd.ts.names, LAYOUT.label_col)
    rows = aucs.filter(F.col("auc").isNotNull() & ~F.isnan("auc")).select("position", "auc") \
        .orderBy("position").collect()
    loosest = min(SWEEP_THRESHOLDS)
    base = [(int(r["position"]), float(r["auc"])) for r in rows if r["auc"] >= loosest]
    data = with_x(fd.rows, [p for p, _ in base])
    specs, counts = [], {}
    for i, t in enumerate(SWEEP_THRESHOLDS):
        cols = tuple(j for j, (_, a) in enumerate(base) if a >= t)
        counts[i] = len(cols)
        if cols:
            specs += [LogisticSpec(key=(i, f), c=2.0, balanced=True, holdout_fold=f, columns=cols)
                      for f in range(k)]
    schema = "_order bigint, threshold double, features int"
    info = spark.createDataFrame([(i, float(t), counts[i]) for i, t in enumerate(SWEEP_THRESHOLDS)], schema)
    if not specs:
        return info.select("threshold", "features", F.lit(None).cast("double").alias("cv_auc_mean"),
                           F.lit(None).cast("double").alias("cv_auc_std"))
    fold_aucs = cv_fold_aucs(spark, data, specs, ["_order", "_f"], width=len(base))
    per = fold_aucs.groupBy("_order").agg(F.avg("auc").alias("cv_auc_mean"),
                                          F.stddev_pop("auc").alias("cv_auc_std"))
    return info.join(per, "_order", "left").orderBy("_order").select(
        "threshold", "features", "cv_auc_mean", "cv_auc_std")


def honest_cv_auc(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175,
                  k: int = 5) -> DataFrame:
    """Cross-validation with screening refitted on each fold's training rows.

    Feature AUCs for every fold complement come from one table of counts per fold.
    """
    fd = folded_training(spark, data_dir, k)
    names = fd.ts.names
    aucs = complement_auc(fd.rows, names, "y", k).withColumnRenamed("fold", "excluded")
    kept = aucs.filter(F.col("auc").isNotNull() & ~F.isnan("auc") & (F.col("auc") >= threshold)) \
        .select("excluded", "position").collect()
    per_fold = {f: sorted(int(r["position"]) - 1 for r in kept if r["excluded"] == f) for f in range(k)}
    data = fd.rows.withColumnRenamed("features", "x")
    specs = [LogisticSpec(key=(f,), c=c, balanced=True, holdout_fold=f, columns=tuple(cols))
             for f, cols in per_fold.items() if cols]
    counts = spark.createDataFrame([(f, len(per_fold[f])) for f in range(k)], "fold int, features int")
    fold_aucs = cv_fold_aucs(spark, data, specs, ["_key"], width=len(names)).drop("_key") \
        if specs else spark.createDataFrame([], "fold int, auc double")
    return counts.join(fold_aucs, "fold", "left").select("fold", "features", "auc")


@dataclass
class ProductionModel:
    """A fitted production model and the features it uses."""

    kept: list[tuple[int, str, float]]
    fit: object
    ts: TrainingSet


def fit_production(spark: SparkSession, data_dir: str, c: float, threshold: float,
                   balanced: bool = True) -> ProductionModel:
    """Screen on all valid rows, then fit balanced standardized logistic regression on them."""
    return fit_production_on(training_set(spark, data_dir, persist=True), c, threshold, balanced)


def fit_production_on(ts: TrainingSet, c: float, threshold: float, balanced: bool = True,
                      kept: list | None = None) -> ProductionModel:
    kept = kept if kept is not None else screened(ts, threshold)
    data = ts.encoded.select(F.col(LAYOUT.label_col).alias("y"),
                             pick("features", [p - 1 for p, _, _ in kept]).alias("x"))
    fit = fit_logistic(data, [LogisticSpec(key="production", c=c, balanced=balanced)], "x", "y")["production"]
    return ProductionModel(kept, fit, ts)


def coefficient_table(spark: SparkSession, model: ProductionModel) -> DataFrame:
    rows = [("intercept", 0, float(model.fit.intercept))]
    rows += [(name, pos, float(b)) for (pos, name, _), b in zip(model.kept, model.fit.coef)]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def score_rows(model: ProductionModel, encoded: DataFrame) -> DataFrame:
    """id, breast_cancer_prob for encoded rows (features in training order)."""
    x = pick("features", [p - 1 for p, _, _ in model.kept])
    return encoded.select(LAYOUT.id_col, model.fit.probability(x).alias("breast_cancer_prob"))


def check_probabilities(df: DataFrame, col: str = "breast_cancer_prob") -> None:
    """Fail when any probability is null, NaN or outside [0, 1]."""
    bad = df.filter(invalid_probability(col)).limit(1).collect()
    if bad:
        raise InvalidProbability(f"invalid probability in {col}: {bad[0][col]!r}")


def score_fixed_c(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175) -> DataFrame:
    """Refit the production model with C on all valid rows and score the scoring file."""
    model = fit_production(spark, data_dir, c, threshold)
    test = encode.encode(valid_test(spark, data_dir), model.ts.encoder, labelled=False, layout=LAYOUT)
    scored = score_rows(model, test)
    check_probabilities(scored)
    return scored


def logistic_regression(spark: SparkSession, data_dir: str, c: float = 2.0, balanced: bool = True) -> DataFrame:
    """Coefficients of penalized logistic regression on all 259 standardized features."""
    ts = training_set(spark, data_dir, persist=True)
    data = ts.encoded.select(F.col(LAYOUT.label_col).alias("y"), F.col("features").alias("x"))
    fit = fit_logistic(data, [LogisticSpec(key="m", c=c, balanced=balanced)], "x", "y")["m"]
    kept = [(i, n, 0.0) for i, n in enumerate(ts.names, 1)]
    return coefficient_table(spark, ProductionModel(kept, fit, ts))


def logistic_alpha(spark: SparkSession, data_dir: str, alpha: float = 0.0001) -> DataFrame:
    """Coefficients minimizing mean log loss + alpha |b|^2 / 2 on standardized features."""
    ts = training_set(spark, data_dir, persist=True)
    data = ts.encoded.select(F.col(LAYOUT.label_col).alias("y"), F.col("features").alias("x"))
    fit = fit_logistic(data, [LogisticSpec(key="m", alpha=alpha)], "x", "y")["m"]
    kept = [(i, n, 0.0) for i, n in enumerate(ts.names, 1)]
    return coefficient_table(spark, ProductionModel(kept, fit, ts))


def refit_best(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    """Refit the best C of the linear grid on all valid rows: coefficients and the chosen C."""
    best = tune_linear(spark, data_dir).filter("is_best").first()
    c = float(best["c"])
    model = fit_production(spark, data_dir, c, threshold)
    return coefficient_table(spark, model).withColumn("c", F.lit(c))


def holdout_roc(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.6) -> DataFrame:
    """ROC points and AUC of unscaled balanced logistic regression on the 20% holdout."""
    ts = training_set(spark, data_dir, persist=True)
    kept = screened(ts, threshold)
    parts = split.stratified_holdout(ts.encoded.select(LAYOUT.id_col, LAYOUT.label_col), 0.2, 42,
                                     LAYOUT.id_col, LAYOUT.label_col)
    # Only the screened features are joined, and once for all passes of the fit.
    x = ts.encoded.select(LAYOUT.id_col, F.col(LAYOUT.label_col).alias("y"),
                          pick("features", [p - 1 for p, _, _ in kept]).alias("x"))
    data = x.join(parts.select(LAYOUT.id_col, "split"), LAYOUT.id_col).persist(StorageLevel.MEMORY_AND_DISK)
    fit = fit_logistic(data.filter(F.col("split") == "train"),
                       [LogisticSpec(key="m", c=c, balanced=True, standardize=False)], "x", "y")["m"]
    scored = data.filter(F.col("split") == "holdout").select("y", fit.probability("x").alias("prob"))
    scored = scored.withColumn("_g", F.lit(0))
    auc = grouped_auc(scored, ["_g"], "prob", "y").select("_g", "auc")
    roc = roc_curve(scored, ["_g"], "prob", "y")
    return roc.join(auc, "_g").select("point", "threshold", "fpr", "tpr", "auc")


def roc_of_feature(spark: SparkSession, data_dir: str, feature: str = "prs_0001") -> DataFrame:
    """ROC points of one encoded feature against the label."""
    ts = training_set(spark, data_dir)
    i = ts.names.index(feature)
    pairs = ts.encoded.select(F.lit(0).alias("_g"), F.col("features")[i].alias("score"),
                              F.col(LAYOUT.label_col).alias("y"))
    return roc_curve(pairs, ["_g"], "score", "y").select("point", "threshold", "fpr", "tpr")
