"""The table of current probabilities, kept by keyed merges.

A merge adds a part with only those rows that replace or extend what the table
holds, so its cost follows the new log rows, not the table. The current row of a
(run, participant) is the preferred one of all parts. After every ``FOLD_AFTER``
parts they are folded into one. Parts carry the number of their merge: a merge
that is repeated after a failure replaces its own part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.operators.scorelog import current_scores
from polyrisk.streaming.sinks import committed_versions, write_version

FOLD_AFTER = 16
COLUMNS = "run_id bigint, id bigint, fold int, prob double, scored_at timestamp, logged_at timestamp"


def read_current(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """One row per (run_id, id): the table after all merges, or after those numbered below ``before``."""
    def numbers(kind):
        return [v for v in committed_versions(spark, f"{table_dir}/{kind}") if before is None or v < before]

    folded = numbers("folded")[-1:]
    later = [v for v in numbers("merged") if not folded or v > folded[0]]
    paths = [*(f"{table_dir}/folded/v={v:012d}" for v in folded), *(f"{table_dir}/merged/v={v:012d}" for v in later)]
    if not paths:
        return spark.createDataFrame([], COLUMNS)
    parts = [spark.read.schema(COLUMNS).parquet(path) for path in paths]
    return current_scores(reduce(DataFrame.unionByName, parts)) if len(parts) > 1 else parts[0]


def merge_scores(spark: SparkSession, log: DataFrame, table_dir: str, number: int | None = None) -> None:
    """Merge log rows into the table in ``table_dir``, as merge ``number`` (by default the next one).

    The order of merges does not matter, and rows merged before change nothing.
    """
    if number is None:
        number = max(committed_versions(spark, f"{table_dir}/merged"), default=-1) + 1
    new, old = current_scores(log), read_current(spark, table_dir, before=number)
    rank = [F.struct(*(F.col(f"{side}.{c}") for c in ("scored_at", "logged_at", "prob", "fold"))) for side in ("new", "old")]
    same_key = (F.col("new.run_id") == F.col("old.run_id")) & (F.col("new.id") == F.col("old.id"))
    won = new.alias("new").join(old.alias("old"), same_key, "left").where(F.col("old.id").isNull() | (rank[0] > rank[1]))
    write_version(won.select("new.*"), f"{table_dir}/merged", number)
    if number % FOLD_AFTER == FOLD_AFTER - 1:
        write_version(read_current(spark, table_dir, before=number + 1), f"{table_dir}/folded", number)
