"""Cohort validation, profiling and encoding jobs.

Every job reads ``prs_train`` / ``prs_test`` from a data folder under the
declared schema and starts from the same validated rows: exact repeats count
once, ids with differing copies are dropped, and rows with a bad category,
label or score are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.layout import DEFAULT_LAYOUT, table_path
from polyrisk.operators import clean, encode, profile
from polyrisk.sources.cohort import raw_test, raw_train
from polyrisk.sources.prepared import file_version, prepared

LAYOUT = DEFAULT_LAYOUT


@dataclass
class TrainingSet:
    """Validated training rows, their encoder and the encoded feature rows."""

    clean: DataFrame
    encoder: encode.OneHot
    names: list[str]
    encoded: DataFrame  # id, breast_cancer, features
    version: str | None = None  # of the file the rows come from


def clean_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated labelled rows: id, canonical ancestry, label, scores."""
    return clean.clean_train_rows(raw_train(spark, data_dir), LAYOUT)


def clean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated scoring rows, score columns matched by name."""
    return clean.clean_test_rows(raw_test(spark, data_dir), LAYOUT)


def valid_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``clean_train``, cleaned by the first job that needs them and then read by all."""
    return _valid_rows(spark, data_dir, "prs_train", clean_train)[0]


def valid_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``clean_test``, cleaned by the first job that needs them and then read by all."""
    return _valid_rows(spark, data_dir, "prs_test", clean_test)[0]


def _valid_rows(spark, data_dir, table, job) -> tuple[DataFrame, str]:
    version = file_version(spark, table_path(data_dir, table))
    return prepared(spark, table, version, lambda: job(spark, data_dir)), version


def training_set(spark: SparkSession, data_dir: str, persist: bool = False) -> TrainingSet:
    """Clean rows, levels learned from them and the encoded training rows."""
    rows, version = _valid_rows(spark, data_dir, "prs_train", clean_train)
    return replace(training_set_from(rows, persist), version=version)


def training_set_from(rows: DataFrame, persist: bool = False) -> TrainingSet:
    """Encoder and encoded rows for given clean training rows, read from a written table."""
    enc = encode.fit_one_hot(rows, LAYOUT.category_col)
    encoded = encode.encode(rows, enc, labelled=True, layout=LAYOUT)
    if persist:
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    return TrainingSet(rows, enc, encode.feature_names(enc, LAYOUT), encoded)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by validation per table and first failing reason."""
    train = clean.quarantine_counts(raw_train(spark, data_dir), "prs_train", True, LAYOUT)
    test = clean.quarantine_counts(raw_test(spark, data_dir), "prs_test", False, LAYOUT)
    return train.unionByName(test)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one raw row of a file, and whether the copies differ."""
    return clean.duplicate_ids(raw_train(spark, data_dir), "prs_train", LAYOUT).unionByName(
        clean.duplicate_ids(raw_test(spark, data_dir), "prs_test", LAYOUT))


def id_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants found in both the training and the scoring file (a leak check)."""
    return clean.id_overlap(raw_train(spark, data_dir), raw_test(spark, data_dir), LAYOUT)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, 1-based positions and types of both files side by side."""
    train = spark.read.parquet(table_path(data_dir, "prs_train"))
    test = spark.read.parquet(table_path(data_dir, "prs_test"))

    def listing(df):
        return {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)}

    a, b = listing(train), listing(test)
    names = list(a) + [n for n in b if n not in a]
    rows = [(n, a.get(n, (None, None))[0], b.get(n, (None, None))[0],
             a.get(n, (None, None))[1], b.get(n, (None, None))[1]) for n in names]
    return spark.createDataFrame(
        rows, "column_name string, train_position int, test_position int, train_type string, test_type string")


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, distinct ids, class counts, missing cells, labels and baseline AUC."""
    wide = spark.read.parquet(table_path(data_dir, "prs_train"))
    return profile.cohort_profile(wide, raw_train(spark, data_dir), LAYOUT.label_col, LAYOUT.category_col)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN cells per score column of both raw files."""
    out = None
    for name in ("prs_train", "prs_test"):
        wide = spark.read.parquet(table_path(data_dir, name))
        part = profile.null_cells(wide, name, LAYOUT.score_cols)
        out = part if out is None else out.unionByName(part)
    return out


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training rows per label, zero-filled, with balanced class weights."""
    return profile.class_counts(valid_train(spark, data_dir), LAYOUT.label_col)


def one_hot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestry levels learned from valid training rows; the first is the baseline."""
    return encode.one_hot_levels(valid_train(spark, data_dir), LAYOUT.category_col)


def encode_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and the 259 features: scores then ancestry indicators."""
    return training_set(spark, data_dir).encoded


def encode_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows encoded with the levels learned from training."""
    ts = training_set(spark, data_dir)
    return encode.encode(valid_test(spark, data_dir), ts.encoder, labelled=False, layout=LAYOUT)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature z-scored with the valid training rows' mean and population deviation."""
    ts = training_set(spark, data_dir)
    moments = encode.fit_moments(ts.encoded)
    return encode.standardize(ts.encoded, moments).select("id", "z")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every feature over the valid training rows."""
    ts = training_set(spark, data_dir)
    return profile.feature_profile(ts.encoded, ts.names)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every feature (rank error at most 0.001 n)."""
    ts = training_set(spark, data_dir)
    return profile.feature_quantiles(ts.encoded, ts.names, [i / 10 for i in range(1, 10)])


def ancestry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training participants per ancestry and label."""
    return profile.category_label_counts(valid_train(spark, data_dir), LAYOUT.category_col, LAYOUT.label_col)
