"""Tables that many jobs need, written once per version of the files they come from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.session import work_dir

# Part of every version: raise it when cleaning, encoding or fold rules change.
RULES = 1


def file_version(spark: SparkSession, path: str) -> str:
    """A fingerprint of the names, sizes and times of a table's files; their content is not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark")))
    n, marks = files.agg(F.count("*"), F.sum("mark")).first()
    return f"r{RULES}-{n}-{marks}"


def prepared(spark: SparkSession, name: str, version: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` returns, read from the shared folder if an earlier job wrote this version.

    A table is registered only after all of it is written, so what a failed job
    leaves is never read. Jobs that prepare a table at the same time write one copy
    each, and later jobs all read the same one.
    """
    register = f"{work_dir(spark, 'prepared', name)}/{version}"

    def registered() -> str | None:
        try:
            return spark.read.schema("path string").parquet(register).agg(F.min("path")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    path = registered()
    if path is None:
        path = work_dir(spark, "prepared", "tables", unique=True) + "/rows"
        make().write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(register)
    return spark.read.parquet(path)
