"""Streaming validation of cohort files as they land.

Cohort rows arrive as files. Whether an id is valid depends on every copy of
it seen so far: exact repeats count once, and a later copy that differs from
an earlier one makes the id invalid even if it was kept before. That history
lives in per-id streaming state (``applyInPandasWithState``): the fingerprint
of the id's first version and whether it has turned conflicting. Each id's
state is a few bytes; groups are the copies of one id within one batch.

The state function emits the id's first version (``status = 'version'``) or,
once versions differ, every copy that arrives (``status = 'conflict'``). A
``foreachBatch`` sink applies those to a versioned curated table and keeps what
is set aside, as whole rows, in a quarantine.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from polyrisk.functions.columns import any_missing, canonical_category, dot, invalid_probability, sigmoid
from polyrisk.layout import DEFAULT_LAYOUT, CohortLayout
from polyrisk.sources.cohort import declared_schema, pack
from polyrisk.streaming.sinks import read_batches, read_version, write_batch, write_version

EVENT_SCHEMA = ("id bigint, status string, predicted_ancestry string, breast_cancer int, "
                "scores array<double>")
STATE_SCHEMA = "first_key string, conflicting boolean"


def cohort_stream(spark: SparkSession, folder: str, labelled: bool, file_glob: str,
                  layout: CohortLayout = DEFAULT_LAYOUT, max_files: int | None = None) -> DataFrame:
    """Packed cohort rows of arriving files, read under the declared schema, with a row fingerprint."""
    reader = spark.readStream.schema(declared_schema(labelled, layout)).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = pack(reader.parquet(folder), labelled, layout)
    # Adding zero turns -0.0 into 0.0: the two are one value, but not one text.
    scores = F.transform("scores", lambda s: s + F.lit(0.0)).alias("scores")
    payload = F.to_json(F.struct(layout.category_col, layout.label_col, scores), {"ignoreNullFields": "false"})
    return rows.withColumn("row_key", F.sha2(payload, 256))


def _track(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    first_key, conflicting = state.get if state.exists else (None, False)
    columns, held = ["predicted_ancestry", "breast_cancer", "scores"], None

    def event(status: str, rows: pd.DataFrame) -> pd.DataFrame:
        out = rows[columns].assign(scores=rows["scores"].map(list))
        out.insert(0, "status", status)
        out.insert(0, "id", key[0])
        return out

    for rows in batches:
        rows = rows.drop_duplicates("row_key")
        if first_key is None and len(rows):
            held, first_key = rows.iloc[:1], rows["row_key"].iloc[0]
            rows = rows.iloc[1:]
        if not conflicting:
            rows = rows[rows["row_key"] != first_key]
        if len(rows):
            conflicting = True
            yield event("conflict", rows if held is None else pd.concat([held, rows]))
            held = None
    state.update((first_key, conflicting))
    if held is not None:
        yield event("version", held)


def id_events(rows: DataFrame, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per-id first versions and conflicting copies from a stream of fingerprinted rows."""
    return rows.groupBy(layout.id_col).applyInPandasWithState(
        _track, EVENT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def judged_events(events: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``reason``: null for a valid first version, else why the row is set aside."""
    canon = canonical_category(layout.category_col)
    reason = F.when(F.col("status") == "conflict", F.lit("conflicting_id")).when(
        canon.isNull() | ~canon.isin(*layout.category_levels), F.lit("bad_ancestry"))
    if labelled:
        reason = reason.when(F.col(layout.label_col).isNull() | ~F.col(layout.label_col).isin(0, 1),
                             F.lit("bad_label"))
    reason = reason.when(any_missing("scores"), F.lit("bad_score"))
    return events.withColumn("reason", reason)


def apply_to_curated(spark: SparkSession, judged: DataFrame, table_dir: str, quarantine_dir: str, batch_id: int,
                     columns: list[str], layout: CohortLayout = DEFAULT_LAYOUT) -> None:
    """New curated version: previous rows minus this batch's ids, plus its valid first versions.

    Rows that are set aside go to the quarantine with their reason, as they came
    (but a NaN score is null there); so do curated rows of ids that turn conflicting.
    """
    previous = read_version(spark, table_dir, before=batch_id)
    valid = judged.filter(F.col("reason").isNull()).withColumn(
        layout.category_col, canonical_category(layout.category_col)).select(*columns)
    aside = judged.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    if previous is not None:
        touched = judged.select(layout.id_col).distinct()
        valid = previous.join(touched, layout.id_col, "left_anti").select(*columns).unionByName(valid)
        aside = aside.unionByName(previous.join(touched, layout.id_col, "left_semi").select(
            *columns, F.lit("conflicting_id").alias("reason")))
    write_batch(aside, quarantine_dir, batch_id)
    write_version(valid, table_dir, batch_id)


def stream_ingest_cohort(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                         max_files: int | None = None, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keep the curated training table current as cohort files land; returns the table."""
    table, quarantine = f"{out_dir}/curated", f"{out_dir}/quarantine"
    columns = [layout.id_col, layout.category_col, layout.label_col, "scores"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        judged = judged_events(batch, True, layout).persist()
        apply_to_curated(spark, judged, table, quarantine, batch_id, columns, layout)
        judged.unpersist()

    events = id_events(cohort_stream(spark, source, True, file_glob, layout, max_files), layout)
    q = (events.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    current = read_version(spark, table)
    if current is None:
        current = spark.createDataFrame([], "id bigint, predicted_ancestry string, breast_cancer int, scores array<double>")
    return current.select(*columns)


def save_linear_model(spark: SparkSession, path: str, levels: list[str], positions: list[int],
                      intercept: float, coef: list[float]) -> None:
    """Store a fitted logistic model (encoder levels, kept 1-based feature positions, raw-scale
    coefficients) as a one-row table."""
    spark.createDataFrame(
        [(list(levels), [int(p) for p in positions], float(intercept), [float(c) for c in coef])],
        "levels array<string>, positions array<int>, intercept double, coef array<double>",
    ).coalesce(1).write.mode("overwrite").parquet(path)


def stream_score_arrivals(spark: SparkSession, source: str, out_dir: str, model_path: str,
                          file_glob: str = "*.parquet", max_files: int | None = None,
                          layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Score scoring-file rows as their files land, with a model loaded once from ``model_path``.

    Ids follow the scoring-file rules across batches (a later differing copy
    retracts the id's prediction). Predictions are appended per batch with
    their status; the current prediction of an id is its latest record.
    Every batch fails if a probability is null, NaN or outside [0, 1].
    """
    model = spark.read.parquet(model_path).first()
    levels, positions = list(model["levels"]), list(model["positions"])
    coef, intercept = list(model["coef"]), float(model["intercept"])
    preds = f"{out_dir}/predictions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        judged = judged_events(batch, False, layout)
        indicators = [F.when(canonical_category(layout.category_col) == lv, 1.0).otherwise(0.0) for lv in levels[1:]]
        features = F.concat("scores", F.array(*indicators).cast("array<double>"))
        x = F.array(*[features[p - 1] for p in positions])
        prob = F.when(F.col("reason").isNull(), sigmoid(F.lit(intercept) + dot(x, coef)))
        out = judged.select(layout.id_col, prob.alias("breast_cancer_prob"),
                            F.when(F.col("reason").isNull(), F.lit("score")).otherwise(F.lit("retract")).alias("status"),
                            F.lit(batch_id).cast("bigint").alias("batch")).persist()
        bad = out.filter((F.col("status") == "score") & invalid_probability("breast_cancer_prob")).limit(1).collect()
        if bad:
            raise ValueError(f"invalid probability for id {bad[0]['id']}")
        write_batch(out, preds, batch_id)
        out.unpersist()

    events = id_events(cohort_stream(spark, source, False, file_glob, layout, max_files), layout)
    q = (events.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    records = read_batches(spark, preds, "id bigint, breast_cancer_prob double, status string, batch bigint")
    latest = records.groupBy("id").agg(F.max_by(F.struct("status", "breast_cancer_prob"), "batch").alias("r"))
    return latest.filter(F.col("r.status") == "score").select("id", F.col("r.breast_cancer_prob").alias("breast_cancer_prob"))
