"""Headed CSV cohort files and single-file CSV outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from polyrisk.layout import DEFAULT_LAYOUT, CohortLayout
from polyrisk.sources.cohort import check_schema, declared_schema, pack


def write_cohort_csv(df: DataFrame, path: str) -> None:
    """Write a cohort table as headed CSV: empty field for null, 'NaN' for NaN.

    Doubles are written by Spark's shortest exact decimal text, so reading
    them back gives the same values.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_cohort_csv(spark: SparkSession, path: str, labelled: bool, infer: bool = False,
                    layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Read headed CSV cohort files under the declared schema (or by inference) and pack them.

    Columns are matched by name from the header, so column order in the file
    does not matter. White space inside quoted values is kept.
    """
    reader = (spark.read.option("header", True).option("nanValue", "NaN").option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", False))
    if infer:
        df = reader.option("inferSchema", True).csv(path)
        df = df.select(*[df[c].cast(f.dataType).alias(c) if c in df.columns else df[c]
                         for c, f in ((f.name, f) for f in declared_schema(labelled, layout).fields)])
    else:
        header = spark.read.option("header", True).csv(path).columns
        fields = {f.name: f for f in declared_schema(labelled, layout).fields}
        schema = T.StructType([fields.get(c, T.StructField(c, T.StringType())) for c in header])
        df = reader.schema(schema).csv(path)
    check_schema(df, labelled, layout)
    return pack(df, labelled, layout)


def write_single_csv(spark: SparkSession, df: DataFrame, target_file: str, scratch_dir: str) -> str:
    """Write rows as one headed CSV file at ``target_file``, replacing it if present.

    Spark writes a one-partition folder under ``scratch_dir`` (a folder this
    call owns); its single part file is then renamed to the target path with
    Hadoop's file-system API, so any cluster store works. The caller orders
    the rows; one file means one writer task, so this is for results, not
    for bulk data.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(scratch_dir)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = folder.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch_dir}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(target_file)
    if fs.exists(target):
        fs.delete(target, False)
    fs.mkdirs(target.getParent())
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the CSV part file to {target_file}")
    return target_file
