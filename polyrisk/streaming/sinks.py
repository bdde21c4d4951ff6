"""Idempotent sinks for ``foreachBatch``.

A micro-batch may run again after a failure (its id is re-used from the
checkpoint). Writing each batch's output to a location named by its batch id,
in overwrite mode, makes a replay replace its own earlier attempt: output is
exactly once. Keyed tables are kept as numbered versions; batch N reads the
newest version older than N and writes version N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds a table: a folder of part files, or one file."""
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, table_dir: str, before: int | None = None, schema=None) -> DataFrame | None:
    """Newest committed version (older than ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/v={versions[-1]:012d}")


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id:012d}")


def write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Append-only sink: one folder per batch id, replaced on replay."""
    df.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    fs, root = _fs(spark, sink_dir)
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink_dir)
