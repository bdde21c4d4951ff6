"""Dimension-reduction jobs: variance spectrum, PCA and PLS scores, and
cross-validated linear models on reduced features."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import encode, reduce
from polyrisk.operators.auc import grouped_auc
from polyrisk.operators.logistic import LogisticSpec, fit_logistic, table_probability
from polyrisk.operators.stages import PenalizedLogistic, PrincipalComponents, Standardizer
from polyrisk.plans.cohort import training_set, valid_test
from polyrisk.plans.models import folded_training
from polyrisk.session import work_dir

LAYOUT = DEFAULT_LAYOUT
TARGETS = (0.80, 0.85, 0.90, 0.95)


def _train_stats(ts):
    mom = encode.fit_moments(ts.encoded)
    grams = reduce.fold_grams(ts.encoded, "features", None, [None], mom.mean)
    return reduce.stats_excluding(grams, mom.mean), mom


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance of every principal component of the standardized features."""
    ts = training_set(spark, data_dir, persist=True)
    stats, _ = _train_stats(ts)
    _, vals = reduce.pca_projection(stats, 0)
    total = vals.sum()
    rows = [(i + 1, float(v / total) if total > 0 else 0.0) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "component int, variance_ratio double")


def cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of the variance ratios (the data of the variance plot)."""
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return pca_spectrum(spark, data_dir).withColumn("cumulative", F.sum("variance_ratio").over(w))


def variance_report(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Cumulative explained variance in percent at components 1, 1 + step, ..."""
    cum = cumulative_variance(spark, data_dir)
    return cum.filter((F.col("component") - 1) % step == 0).select(
        "component", F.round(F.lit(100.0) * F.col("cumulative"), 2).alias("cumulative_pct"))


def components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest components whose cumulative variance reaches each target."""
    cum = cumulative_variance(spark, data_dir)
    targets = spark.createDataFrame([(t,) for t in TARGETS], "target double")
    hit = targets.join(cum, cum["cumulative"] >= targets["target"])
    return hit.groupBy("target").agg(F.min_by(F.struct("component", "cumulative"), "component").alias("m")) \
        .select("target", F.col("m.component").alias("components"), F.col("m.cumulative").alias("cumulative"))


def _train_and_test(spark, data_dir, ts):
    test = encode.encode(valid_test(spark, data_dir), ts.encoder, labelled=False, layout=LAYOUT)
    return (ts.encoded.select(LAYOUT.id_col, F.lit("train").alias("source"), "features")
            .unionByName(test.select(LAYOUT.id_col, F.lit("test").alias("source"), "features")))


def pca_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Scores of every training and scoring participant on the first k components."""
    ts = training_set(spark, data_dir, persist=True)
    stats, _ = _train_stats(ts)
    proj, _ = reduce.pca_projection(stats, k)
    return _train_and_test(spark, data_dir, ts).select(LAYOUT.id_col, "source", proj.scores("features").alias("pc"))


def pca_project_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Principal component scores from a randomized range finder (no p x p matrix)."""
    ts = training_set(spark, data_dir, persist=True)
    mom = encode.fit_moments(ts.encoded)
    proj, _ = reduce.randomized_pca(ts.encoded, "features", (mom.n, mom.mean, mom.std), k)
    return _train_and_test(spark, data_dir, ts).select(LAYOUT.id_col, "source", proj.scores("features").alias("pc"))


def _xy(ts):
    return ts.encoded.select(F.concat("features", F.array(F.col(LAYOUT.label_col).cast("double"))).alias("xy"))


def pls_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """PLS scores (k components, single response) of every training and scoring participant."""
    ts = training_set(spark, data_dir, persist=True)
    xy = _xy(ts)
    mom = encode.fit_moments(xy, "xy")
    grams = reduce.fold_grams(xy, "xy", None, [None], mom.mean)
    proj = reduce.pls_rotation(reduce.stats_excluding(grams, mom.mean), k)
    return _train_and_test(spark, data_dir, ts).select(LAYOUT.id_col, "source", proj.scores("features").alias("pls"))


def _fold_projected_cv(spark, fd, projections: dict, specs, model_names: dict) -> DataFrame:
    """Stack rows under each fold's projection, fit all specs, AUC on held-out rows."""
    table = spark.createDataFrame(
        [(g, *p.table_row()) for g, p in projections.items()],
        "group int, w array<array<double>>, c array<double>")
    stacked = fd.rows.select("id", "y", "fold", "features", F.explode(
        F.sequence(F.lit(0), F.lit(fd.k - 1))).alias("group"))
    stacked = stacked.join(table, "group").select("id", "y", "fold", "group",
                                                  reduce.table_scores("features").alias("pc"))
    stacked = stacked.persist(StorageLevel.MEMORY_AND_DISK)
    fits = fit_logistic(stacked, specs, "pc", "y", "fold", group_col="group")
    rows = []
    for key, fit in fits.items():
        a, b = fit.raw_form()
        rows.append((model_names[key[0]], int(key[1]), a, [float(v) for v in b]))
    models = spark.createDataFrame(rows, "model string, group int, intercept double, coef array<double>")
    held = stacked.filter(F.col("fold") == F.col("group")).join(models, "group")
    scored = held.select("model", "fold", "y", table_probability("pc").alias("prob"))
    return grouped_auc(scored, ["model", "fold"], "prob", "y").select(
        "model", F.col("fold").cast("int"), "auc")


def pca_linear(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per fold: standardize, PCA (k), then unweighted C = 0.01 and alpha = 1e-4 logistic models."""
    fd = folded_training(spark, data_dir)
    mom = encode.fit_moments(fd.rows)
    grams = reduce.fold_grams(fd.rows, "features", "fold", range(fd.k), mom.mean)
    projections = {f: reduce.pca_projection(reduce.stats_excluding(grams, mom.mean, f), k)[0]
                   for f in range(fd.k)}
    specs = []
    for f in range(fd.k):
        specs.append(LogisticSpec(key=(0, f), c=0.01, standardize=False, holdout_fold=f, group=f))
        specs.append(LogisticSpec(key=(1, f), alpha=0.0001, standardize=False, holdout_fold=f, group=f))
    return _fold_projected_cv(spark, fd, projections, specs, {0: "logistic_regression", 1: "logistic_alpha"})


def pls_linear(spark: SparkSession, data_dir: str, k: int = 10, c: float = 0.5) -> DataFrame:
    """Per fold: PLS (k) fitted on the fold's training rows, then unweighted logistic regression."""
    fd = folded_training(spark, data_dir)
    xy = fd.rows.select("fold", F.concat("features", F.array(F.col("y").cast("double"))).alias("xy"))
    mom = encode.fit_moments(xy, "xy")
    grams = reduce.fold_grams(xy, "xy", "fold", range(fd.k), mom.mean)
    projections = {f: reduce.pls_rotation(reduce.stats_excluding(grams, mom.mean, f), k) for f in range(fd.k)}
    specs = [LogisticSpec(key=(0, f), c=c, standardize=False, holdout_fold=f, group=f) for f in range(fd.k)]
    aucs = _fold_projected_cv(spark, fd, projections, specs, {0: "pls"})
    return aucs.select("fold", "auc", F.avg("auc").over(Window.partitionBy()).alias("cv_auc_mean"))


def saved_model_unit(spark: SparkSession, data_dir: str, k: int = 10, c: float = 0.01,
                     path: str | None = None) -> DataFrame:
    """Fit standardize -> PCA -> logistic as one pipeline, save it, reload it and score the scoring file."""
    ts = training_set(spark, data_dir, persist=True)
    train = ts.encoded.select(F.col("features"), F.col(LAYOUT.label_col).alias("y"))
    unit = Pipeline(stages=[Standardizer(inputCol="features", outputCol="z"),
                            PrincipalComponents(inputCol="z", outputCol="pc", k=k),
                            PenalizedLogistic(inputCol="pc", outputCol="prob", labelCol="y", c=c)])
    fitted = unit.fit(train)
    target = path or work_dir(spark, "saved_model_unit")
    fitted.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    test = encode.encode(valid_test(spark, data_dir), ts.encoder, labelled=False, layout=LAYOUT)
    return reloaded.transform(test).select(LAYOUT.id_col, "prob")
