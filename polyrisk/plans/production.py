"""The production workflow: ingest, validate, tune, refit, score and submit.

``load_cohort`` writes curated training and scoring tables and a quarantine
table of every raw row set aside, with its reason. ``train_and_score`` starts
from those tables, screens features, tunes C by stratified cross-validation
(every (candidate, fold) AUC is persisted), refits the winner on all valid
rows, checks the probabilities and writes the submission CSV. Reruns
overwrite their outputs, so the same input always leaves the same tables.
"""

from __future__ import annotations

import hashlib
import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import clean, encode
from polyrisk.operators.logistic import LogisticSpec
from polyrisk.plans.cohort import training_set, training_set_from, valid_test
from polyrisk.plans.models import (PRODUCTION_C_GRID, check_probabilities, cv_fold_aucs,
                                   fit_production_on, folded_from, screened, score_rows, with_x)
from polyrisk.session import work_dir
from polyrisk.sources.cohort import raw_test, raw_train
from polyrisk.sources.csv import write_single_csv

LAYOUT = DEFAULT_LAYOUT
SUBMISSION_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                                  T.StructField("breast_cancer_prob", T.DoubleType())])


def load_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both cohort files, write curated and quarantine tables, return row counts.

    Schemas are checked by name (a missing or mistyped column fails the job
    naming it). Tables are overwritten, never appended, so a rerun leaves the
    same tables.
    """
    out = out_dir or work_dir(spark, "load_cohort")
    tr, te = raw_train(spark, data_dir), raw_test(spark, data_dir)
    clean.clean_train_rows(tr, LAYOUT).write.mode("overwrite").parquet(f"{out}/clean_train")
    clean.clean_test_rows(te, LAYOUT).write.mode("overwrite").parquet(f"{out}/clean_test")
    quarantine = (clean.quarantine_rows(tr, True, LAYOUT).withColumn("table_name", F.lit("prs_train"))
                  .unionByName(clean.quarantine_rows(te, False, LAYOUT).withColumn("table_name", F.lit("prs_test"))))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = []
    for name, raw, curated in (("prs_train", tr, "clean_train"), ("prs_test", te, "clean_test")):
        counts.append((name, raw.count(), spark.read.parquet(f"{out}/{curated}").count()))
    return spark.createDataFrame(counts, "table_name string, raw_rows bigint, valid_rows bigint")


def candidate_grid(grid: dict) -> list[dict]:
    """Candidates in grid order: parameter names sorted, the last varying fastest."""
    names = sorted(grid)
    return [dict(zip(names, combo)) for combo in product(*[grid[n] for n in names])]


def search_key(ts, threshold: float, k: int) -> str:
    """Fingerprint of everything that the fold results of a search depend on besides the candidate."""
    rows = ts.encoded.agg(F.count(F.lit(1)), F.sum(F.xxhash64(LAYOUT.id_col, LAYOUT.label_col, "features")
                                                   .cast("decimal(38,0)"))).first()
    return hashlib.sha256(json.dumps([*map(str, rows), list(ts.names), threshold, k]).encode()).hexdigest()[:24]


def grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None, threshold: float = 0.5175,
                k: int = 5, out_dir: str | None = None, ts=None) -> DataFrame:
    """Cross-validate every C candidate (balanced, standardized), keep each fold's AUC, pick the best.

    The results of a candidate are stored under ``out_dir`` as soon as its fits
    are done, in a folder named by a fingerprint of the training rows, the threshold
    and k. A restart with the same input fits only what is missing and returns
    the same output; other rows or settings start anew.
    """
    grid = grid or {"C": list(PRODUCTION_C_GRID)}
    out = out_dir or work_dir(spark, "grid_search")
    ts = ts or training_set(spark, data_dir, persist=True)
    results_path = f"{out}/results/{search_key(ts, threshold, k)}"
    cands = candidate_grid(grid)
    params_text = [json.dumps(c, sort_keys=True) for c in cands]
    done = set()
    try:
        for r in spark.read.parquet(results_path).select("candidate", "params", "fold").collect():
            done.add((int(r["candidate"]), r["params"], int(r["fold"])))
    except Exception as exc:  # no results yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    missing = [(i, f) for i in range(1, len(cands) + 1) for f in range(k)
               if (i, params_text[i - 1], f) not in done]
    if missing:
        fd = folded_from(ts, k)
        kept = screened(ts, threshold)
        data = with_x(fd.rows, [p for p, _, _ in kept])
        for i in sorted({i for i, _ in missing}):
            specs = [LogisticSpec(key=(i, f), c=float(cands[i - 1]["C"]), balanced=True, holdout_fold=f)
                     for j, f in missing if j == i]
            aucs = cv_fold_aucs(spark, data, specs, ["candidate", "_f"])
            new = aucs.select(F.col("candidate").cast("int"), F.lit(params_text[i - 1]).alias("params"),
                              F.col("fold").cast("int"), "auc")
            (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("candidate", "fold").parquet(results_path))
    stored = spark.read.parquet(results_path)
    current = spark.createDataFrame([(i + 1, t) for i, t in enumerate(params_text)], "candidate int, params string")
    rows = stored.join(current, ["candidate", "params"]).filter(F.col("fold") < k)
    per = Window.partitionBy("candidate")
    scored = rows.withColumn("mean_auc", F.avg("auc").over(per))
    best = scored.select("candidate", "mean_auc").distinct() \
        .withColumn("_r", F.row_number().over(Window.orderBy(F.col("mean_auc").desc_nulls_last(), "candidate")))
    return scored.join(best.select("candidate", (F.col("_r") == 1).alias("is_best")), "candidate").select(
        F.col("candidate").cast("int"), "params", F.col("fold").cast("int"), "auc", "mean_auc", "is_best")


def train_and_score(spark: SparkSession, data_dir: str, threshold: float = 0.5175, k: int = 5,
                    out_dir: str | None = None) -> DataFrame:
    """The main job: validate and quarantine, screen, tune C by CV, refit, score and write the submission."""
    out = out_dir or work_dir(spark, "train_and_score")
    load_cohort(spark, data_dir, f"{out}/cohort")
    ts = training_set_from(spark.read.parquet(f"{out}/cohort/clean_train"), persist=True)
    kept = screened(ts, threshold)  # fails naming the threshold when nothing passes
    report = grid_search(spark, data_dir, {"C": list(PRODUCTION_C_GRID)}, threshold, k,
                         out_dir=f"{out}/search", ts=ts)
    report.write.mode("overwrite").parquet(f"{out}/search_report")
    summary = report.filter("is_best").groupBy("candidate", "params").agg(
        F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std")).first()
    best_c = float(json.loads(summary["params"])["C"])
    spark.createDataFrame([(best_c, summary["cv_auc_mean"], summary["cv_auc_std"], len(kept))],
                          "best_c double, cv_auc_mean double, cv_auc_std double, features int") \
        .write.mode("overwrite").parquet(f"{out}/summary")
    model = fit_production_on(ts, best_c, threshold, kept=kept)
    test_rows = spark.read.parquet(f"{out}/cohort/clean_test")
    test = encode.encode(test_rows, ts.encoder, labelled=False, layout=LAYOUT)
    scored = score_rows(model, test)
    check_probabilities(scored)
    write_single_csv(spark, scored.orderBy("id"), f"{out}/submission.csv", f"{out}/_submission_parts")
    return read_submission(spark, f"{out}/submission.csv")


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(SUBMISSION_SCHEMA).csv(path)


def write_submission(spark: SparkSession, data_dir: str, c: float = 2.0, threshold: float = 0.5175,
                     path: str | None = None) -> DataFrame:
    """Score the scoring file with the production model (C = 2) and write one headed CSV, ordered by id."""
    ts = training_set(spark, data_dir, persist=True)
    model = fit_production_on(ts, c, threshold)
    test = encode.encode(valid_test(spark, data_dir), ts.encoder, labelled=False, layout=LAYOUT)
    scored = score_rows(model, test)
    check_probabilities(scored)
    base = work_dir(spark, "write_submission")
    target = path or f"{base}/submission.csv"
    write_single_csv(spark, scored.orderBy("id"), target, f"{base}/_parts")
    return read_submission(spark, target)
