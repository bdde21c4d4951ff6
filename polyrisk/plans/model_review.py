"""Jobs around the production model: log it as a run, explain its scores, estimate its AUC honestly."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.functions.columns import literal_array, pick
from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import encode, split
from polyrisk.operators.auc import grouped_auc
from polyrisk.operators.fold_screen import complement_auc
from polyrisk.operators.logistic import LogisticSpec, fit_logistic, model_table, table_probability
from polyrisk.operators.screen import NothingSelected
from polyrisk.plans.cohort import valid_test
from polyrisk.plans.models import (PRODUCTION_C_GRID, check_probabilities, cv_fold_aucs, fit_production,
                                   folded_training, screened, with_x)
from polyrisk.session import work_dir

LAYOUT = DEFAULT_LAYOUT
SCORE_COLUMNS = ("source", "id", "fold", "prob")


def log_model_run(spark: SparkSession, data_dir: str, run_id: int = 1, c: float = 2.0, threshold: float = 0.5175,
                  k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Cross-validate and fit the production model and log its probabilities under ``run_id``.

    Training participants get the probability of the model that did not see
    their fold, scoring participants that of the final model. The rows are
    checked before anything is written. The run counts as registered once all
    its rows are there; a rerun replaces the rows and the registration.
    """
    out = out_dir or work_dir(spark, "log_model_run")
    fd = folded_training(spark, data_dir, k)
    positions = [p for p, _, _ in screened(fd.ts, threshold)]
    data = with_x(fd.rows, positions)
    specs = [LogisticSpec(key=f, c=c, balanced=True, holdout_fold=f) for f in [*range(k), None]]
    fits = fit_logistic(data, specs, "x", "y", "fold")
    final = fits.pop(None)
    models = model_table(spark, fits, ["_key"])
    train = data.join(models, data["fold"] == models["holdout_fold"]).select(
        F.lit("train").alias("source"), "id", F.col("fold").cast("int"), table_probability("x").alias("prob"))
    test = encode.encode(valid_test(spark, data_dir), fd.ts.encoder, labelled=False, layout=LAYOUT).select(
        F.lit("test").alias("source"), "id", F.lit(None).cast("int").alias("fold"),
        final.probability(pick("features", [p - 1 for p in positions])).alias("prob"))
    scored = train.unionByName(test).persist()
    check_probabilities(scored, "prob")
    settings = json.dumps({"C": c, "auc_threshold": threshold, "class_weight": "balanced", "folds": k}, sort_keys=True)
    run = spark.createDataFrame([("logistic_regression", settings, k)], "model string, params string, n_folds int").select(
        "*", F.current_timestamp().alias("started_at"))

    def register(complete: bool) -> None:
        run.withColumn("complete", F.lit(complete)).write.mode("overwrite").parquet(f"{out}/model_runs/run_id={run_id}")

    register(complete=False)  # a rerun that stops halfway leaves no run that counts
    scored.withColumn("scored_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{out}/model_scores/run_id={run_id}")
    register(complete=True)
    scored.unpersist()
    return logged_run(spark, out, run_id)


def logged_run(spark: SparkSession, out_dir: str, run_id: int) -> DataFrame:
    """The probabilities of a registered run: source, id, fold, prob."""
    runs = spark.read.parquet(f"{out_dir}/model_runs").where((F.col("run_id") == run_id) & F.col("complete"))
    if runs.isEmpty():
        raise ValueError(f"run {run_id} is not registered")
    return spark.read.parquet(f"{out_dir}/model_scores").where(F.col("run_id") == run_id).select(*SCORE_COLUMNS)


def explain_scores(spark: SparkSession, data_dir: str, k: int = 5, c: float = 2.0, threshold: float = 0.5175) -> DataFrame:
    """The k features that move each scoring participant's probability most, and their signed contributions.

    All contributions of a participant and the intercept add up to the log odds
    of the production model's probability.
    """
    model = fit_production(spark, data_dir, c, threshold)
    test = encode.encode(valid_test(spark, data_dir), model.ts.encoder, labelled=False, layout=LAYOUT)
    x = pick("features", [p - 1 for p, _, _ in model.kept])
    centred = F.zip_with("x", literal_array(model.fit.mean), lambda v, m: v - m)
    parts = F.zip_with(centred, literal_array(model.fit.coef / model.fit.divisor), lambda v, w: v * w)
    sized = F.transform(parts, lambda v, i: F.struct((-F.abs(v)).alias("size"), i.alias("at"), v.alias("contribution")))
    top = test.select("id", x.alias("x")).select("id", "x", F.posexplode(F.slice(F.array_sort(sized), 1, k)).alias("n", "part"))
    name = F.array(*[F.lit(n) for _, n, _ in model.kept])
    return top.select("id", (F.col("n") + 1).cast("int").alias("rank"), name[F.col("part.at")].alias("feature"),
                      F.col("x")[F.col("part.at")].alias("value"), "part.contribution")


def nested_cv_auc(spark: SparkSession, data_dir: str, threshold: float = 0.5175, k: int = 5,
                  grid: tuple[float, ...] = PRODUCTION_C_GRID) -> DataFrame:
    """AUC of the whole production job on unseen participants.

    For every outer fold, screening, the search for C and the final fit see only
    the other folds' rows; the left-out fold is scored once.
    """
    fd = folded_training(spark, data_dir, k)
    kept = complement_auc(fd.rows, fd.ts.names, "y", k).where(F.col("auc") >= threshold).select("fold", "position").collect()
    results = []
    for outer in range(k):
        positions = sorted(r.position for r in kept if r.fold == outer)
        if not positions:
            raise NothingSelected(f"no feature has AUC >= threshold {threshold} without fold {outer}")
        rest = with_x(fd.rows.where(F.col("fold") != outer), positions).select("id", "y", "x")  # all that is shuffled
        inner = split.stratified_kfold(rest.select("id", "y"), k, 42, "id", "y").select("id", "fold")
        data = rest.join(inner, "id").select("id", "y", "fold", "x").persist()
        specs = [LogisticSpec(key=(i, f), c=value, balanced=True, holdout_fold=f)
                 for i, value in enumerate(grid) for f in range(k)]
        means = {r["_c"]: r["mean"] for r in cv_fold_aucs(spark, data, specs, ["_c", "_f"])
                 .groupBy("_c").agg(F.avg("auc").alias("mean")).collect()}  # one row per candidate
        best = min(i for i in means if means[i] >= max(means.values()) - 1e-9)
        fit = fit_logistic(data, [LogisticSpec(key="best", c=grid[best], balanced=True)], "x", "y")["best"]
        data.unpersist()
        unseen = with_x(fd.rows.where(F.col("fold") == outer), positions).select("fold", "y", fit.probability("x").alias("prob"))
        auc = grouped_auc(unseen, ["fold"], "prob", "y").first()["auc"]
        results.append((outer, len(positions), float(grid[best]), means[best], auc))
    return spark.createDataFrame(results, "fold int, features int, best_c double, tuning_auc double, auc double")
