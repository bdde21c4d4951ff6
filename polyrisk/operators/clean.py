"""De-duplication and validation of raw cohort rows.

Rules, applied to the packed rows of one cohort file:

1. Rows equal in every column count once (null equals null, NaN equals NaN).
2. An id that still has more than one row is invalid as a whole.
3. A row is invalid when its category, after trimming white space and
   upper-casing, is not one of the known levels; when (labelled file only)
   its label is null or not 0/1; or when a score is null or NaN.

Every raw row not kept gets the first reason that applies: ``repeat``,
``conflicting_id``, ``bad_ancestry``, ``bad_label``, ``bad_score``.

The aggregations below are partial (map-side) aggregations, so an id or row
repeated a huge number of times is collapsed inside each task before any
shuffle; no id's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.functions.columns import any_missing, canonical_category
from polyrisk.layout import DEFAULT_LAYOUT, CohortLayout

REASONS = ("repeat", "conflicting_id", "bad_ancestry", "bad_label", "bad_score")


def distinct_rows(raw: DataFrame, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct packed rows with ``copies``, the raw rows equal to each."""
    keys = [layout.id_col, layout.category_col, layout.label_col, "scores"]
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def _row_reason(labelled: bool, layout: CohortLayout) -> F.Column:
    canon = canonical_category(layout.category_col)
    label = F.col(layout.label_col)
    reason = F.when(canon.isNull() | ~canon.isin(*layout.category_levels), F.lit("bad_ancestry"))
    if labelled:
        reason = reason.when(label.isNull() | ~label.isin(0, 1), F.lit("bad_label"))
    return reason.when(any_missing("scores"), F.lit("bad_score"))


def judged_ids(raw: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per id: raw row count, distinct versions, and the judged row.

    ``reason`` is null for a valid id; ``conflicting_id`` when it has more
    than one distinct row; else the first failing row rule.
    """
    rows = distinct_rows(raw, layout)
    per_id = rows.groupBy(layout.id_col).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("raw_rows"),
        F.first(layout.category_col).alias(layout.category_col),
        F.first(layout.label_col).alias(layout.label_col),
        F.first("scores").alias("scores"),
    )
    reason = F.when(F.col("versions") > 1, F.lit("conflicting_id")).otherwise(_row_reason(labelled, layout))
    return per_id.withColumn("reason", reason)


def clean_rows(raw: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Valid, de-duplicated rows: id, canonical category, label, scores.

    An id is kept if all its rows are valid and equal, so one aggregation by id is
    enough. Rows count as equal if two 64-bit hashes agree; hashes pass over nulls,
    but a row with a null is not valid in the first place.
    """
    row = [F.col(layout.category_col), F.col(layout.label_col), F.col("scores")]
    marks = {"_m1": F.xxhash64(*row), "_m2": F.xxhash64(F.lit("second"), *row)}
    per_id = (raw.withColumns({"_bad": _row_reason(labelled, layout).isNotNull(), **marks})
              .groupBy(layout.id_col).agg(
                  F.max("_bad").alias("_bad"),
                  *(f(m).alias(f"{m}_{f.__name__}") for m in marks for f in (F.min, F.max)),
                  *(F.first(c).alias(c) for c in (layout.category_col, layout.label_col, "scores"))))
    equal = (F.col("_m1_min") == F.col("_m1_max")) & (F.col("_m2_min") == F.col("_m2_max"))
    return per_id.filter(~F.col("_bad") & equal).select(
        layout.id_col,
        canonical_category(layout.category_col).alias(layout.category_col),
        F.col(layout.label_col).cast("int").alias(layout.label_col),
        F.transform("scores", lambda s: s + F.lit(0.0)).alias("scores"),  # -0.0 and 0.0 are one value
    )


def clean_train_rows(raw_train: DataFrame, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    return clean_rows(raw_train, True, layout)


def clean_test_rows(raw_test: DataFrame, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    return clean_rows(raw_test, False, layout).drop(layout.label_col)


def quarantine_counts(raw: DataFrame, table_name: str, labelled: bool,
                      layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows set aside per reason: (table_name, reason, rows), reasons with rows only."""
    judged = judged_ids(raw, labelled, layout)
    per_reason = judged.select(
        F.explode(F.array(
            F.struct(F.lit("repeat").alias("reason"),
                     (F.col("raw_rows") - F.col("versions")).alias("rows")),
            F.struct(F.col("reason").alias("reason"),
                     F.when(F.col("reason").isNotNull(), F.col("versions")).otherwise(0).alias("rows")),
        )).alias("r"))
    return (per_reason.filter(F.col("r.reason").isNotNull() & (F.col("r.rows") > 0))
            .groupBy(F.col("r.reason").alias("reason"))
            .agg(F.sum("r.rows").cast("bigint").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "reason", "rows"))


def quarantine_rows(raw: DataFrame, labelled: bool, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every raw row not kept, with its reason.

    Extra copies of a repeated row come out as ``repeat`` rows; the copy that
    stays to be judged carries the id's or the row's reason. The join with the
    per-id versions is a skew-prone key join only for ids with many distinct
    rows; adaptive skew-join splitting handles those.
    """
    rows = distinct_rows(raw, layout)
    versions = rows.groupBy(layout.id_col).agg(F.count(F.lit(1)).alias("versions"))
    judged = rows.join(versions, layout.id_col)
    reason = F.when(F.col("versions") > 1, F.lit("conflicting_id")).otherwise(_row_reason(labelled, layout))
    judged = judged.withColumn("judged", reason)
    tags = F.concat(F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int")),
                    F.when(F.col("judged").isNotNull(), F.array(F.col("judged")))
                    .otherwise(F.array().cast("array<string>")))
    return judged.select(layout.id_col, layout.category_col, layout.label_col, "scores",
                         F.explode(tags).alias("reason"))


def duplicate_ids(raw: DataFrame, table_name: str, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ids on more than one raw row: copies, distinct versions, conflicting."""
    per_id = distinct_rows(raw, layout).groupBy(layout.id_col).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(layout.id_col).alias("id"),
        F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("versions") > 1).alias("conflicting"))


def id_overlap(raw_train: DataFrame, raw_test: DataFrame, layout: CohortLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ids present in both files with their raw row counts in each.

    Both sides are reduced to one row per id before the join, so a hot id
    cannot skew it.
    """
    a = raw_train.groupBy(layout.id_col).agg(F.count(F.lit(1)).alias("train_rows"))
    b = raw_test.groupBy(layout.id_col).agg(F.count(F.lit(1)).alias("test_rows"))
    return a.join(b, layout.id_col).select(F.col(layout.id_col).alias("id"), "train_rows", "test_rows")
