"""Cohort files under a declared schema.

Columns are matched by name, never by position, so a scoring file whose score
columns come in another order reads the same. A missing or mistyped column
fails the read with an error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polyrisk.layout import DEFAULT_LAYOUT, CohortLayout, table_path


class SchemaMismatch(ValueError):
    """A cohort file lacks a declared column or stores it with another type."""


def declared_schema(labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> T.StructType:
    """The schema a cohort file must carry: id, scores, category, label."""
    fields = [T.StructField(layout.id_col, T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in layout.score_cols]
    fields.append(T.StructField(layout.category_col, T.StringType()))
    if labelled:
        fields.append(T.StructField(layout.label_col, T.IntegerType()))
    return T.StructType(fields)


def check_schema(df: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> None:
    """Raise ``SchemaMismatch`` naming the first missing or mistyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared_schema(labelled, layout).fields:
        if field.name not in actual:
            raise SchemaMismatch(f"missing column {field.name!r}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def pack(df: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Narrow a wide cohort frame to id, category, label and a scores array.

    The array holds the score columns in layout order, looked up by name.
    Packing once keeps later plans narrow: one array column instead of
    hundreds of doubles.
    """
    label = (F.col(layout.label_col) if labelled
             else F.lit(None).cast("int")).alias(layout.label_col)
    return df.select(
        F.col(layout.id_col),
        F.col(layout.category_col),
        label,
        F.array(*[F.col(c) for c in layout.score_cols]).alias("scores"),
    )


def read_cohort(spark: SparkSession, path: str, labelled: bool,
                layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Read a parquet cohort file, check its schema and pack its scores."""
    df = spark.read.parquet(path)
    check_schema(df, labelled, layout)
    return pack(df, labelled, layout)


def raw_cohort(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The packed raw rows of ``prs_train`` or ``prs_test`` in a data folder."""
    return read_cohort(spark, table_path(data_dir, table), labelled=(table == "prs_train"))


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_cohort(spark, data_dir, "prs_train")


def raw_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_cohort(spark, data_dir, "prs_test")
