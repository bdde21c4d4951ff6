"""The model-run registry and the probability log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from polyrisk.layout import table_path

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_scores"))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_runs"))
