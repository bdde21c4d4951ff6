"""Streaming jobs over the probability log.

The log is read as a file stream of its parquet files (in arrival order).
Each job keeps its progress in a checkpoint folder and writes through
idempotent ``foreachBatch`` sinks, so a restart neither loses nor repeats
rows. All final tables equal the batch jobs on the whole log, because each
rule is an order-free merge (maximum, sum) or is judged per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polyrisk.functions.columns import probability_reason
from polyrisk.operators import scorelog
from polyrisk.operators.auc import grouped_auc
from polyrisk.sources.scores import SCORE_LOG_SCHEMA
from polyrisk.streaming.score_table import merge_scores, read_current
from polyrisk.streaming.sinks import read_batches, read_version, write_batch, write_version


def log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
               max_files: int | None = None) -> DataFrame:
    """The probability log as a stream of the parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(SCORE_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_latest_scores(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                         max_files: int | None = None) -> DataFrame:
    """Keep the current-score table up to date from the arriving log; returns the table."""
    table = f"{out_dir}/current"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_scores(spark, batch, table, batch_id)

    _run(log_stream(spark, source, file_glob, max_files).writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return read_current(spark, table).select(*scorelog.CURRENT_COLUMNS)


def stream_score_validation(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                            max_files: int | None = None) -> DataFrame:
    """Split arriving log rows into a valid sink and a quarantine with reasons; returns the quarantine."""
    valid_dir, bad_dir = f"{out_dir}/valid", f"{out_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", probability_reason("prob")).persist()
        write_batch(tagged.filter(F.col("reason").isNull()).drop("reason"), valid_dir, batch_id)
        write_batch(tagged.filter(F.col("reason").isNotNull()), bad_dir, batch_id)
        tagged.unpersist()

    _run(log_stream(spark, source, file_glob, max_files).writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    schema = T.StructType(SCORE_LOG_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return read_batches(spark, bad_dir, schema).select("run_id", "id", "scored_at", "logged_at", "prob", "reason")


def stream_run_auc(spark: SparkSession, source: str, out_dir: str, labels: DataFrame, runs: DataFrame,
                   file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Running out-of-fold AUC per run as scores arrive.

    Arriving rows are joined to the static labels (stream-static join) and
    merged into a current-score table of labelled participants; after each
    batch the runs' AUCs are recomputed exactly from that table and stored
    as a new version.
    """
    table, aucs = f"{out_dir}/current", f"{out_dir}/auc"
    lab = labels.select("id", F.col("breast_cancer").alias("label"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_scores(spark, batch, table, batch_id)
        current = read_current(spark, table).filter(F.col("fold").isNotNull()).join(lab, "id")
        write_version(grouped_auc(current, ["run_id"], "prob", "label"), aucs, batch_id)

    labelled = log_stream(spark, source, file_glob, max_files).join(lab.select("id"), "id")
    _run(labelled.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    result = read_version(spark, aucs)
    if result is None:
        result = spark.createDataFrame([], "run_id bigint, positives bigint, negatives bigint, auc double")
    return runs.select("run_id", "model").join(result, "run_id", "left").select(
        "run_id", "model", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc")


def stream_daily_counts(spark: SparkSession, source: str, out_dir: str, lateness_hours: int = 24,
                        file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Rows scored per run and UTC day; rows logged more than the lateness after scoring count as late.

    Every batch counts its rows per run and day window and writes the counts to a sink
    of its own; the counts add up whatever the arrival order, and no state is kept.
    """
    late = F.unix_micros("logged_at") - F.unix_micros("scored_at") > F.lit(lateness_hours * 3_600_000_000)
    counts_dir = f"{out_dir}/counts"

    def count(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("run_id", F.window("scored_at", "1 day").alias("w")).agg(
            F.count(F.when(late, 1)).alias("late"), F.count(F.lit(1)).alias("n"))
        write_batch(days.select("run_id", F.to_date("w.start").alias("day"), (F.col("n") - F.col("late")).alias("on_time"),
                                "late"), counts_dir, batch_id)

    _run(log_stream(spark, source, file_glob, max_files).writeStream.foreachBatch(count), f"{out_dir}/_checkpoint")
    counts = read_batches(spark, counts_dir, "run_id bigint, day date, on_time bigint, late bigint")
    return counts.groupBy("run_id", "day").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
