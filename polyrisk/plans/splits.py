"""Reproducible split jobs over the valid training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import split
from polyrisk.plans.cohort import valid_train

LAYOUT = DEFAULT_LAYOUT


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled, class-balanced folds: id, label, fold."""
    rows = valid_train(spark, data_dir).select(LAYOUT.id_col, LAYOUT.label_col)
    return split.stratified_kfold(rows, k, seed, LAYOUT.id_col, LAYOUT.label_col)


def stratified_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Exact-size holdout keeping class shares: id, label, split."""
    rows = valid_train(spark, data_dir).select(LAYOUT.id_col, LAYOUT.label_col)
    return split.stratified_holdout(rows, fraction, seed, LAYOUT.id_col, LAYOUT.label_col)


def ordered_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Unshuffled stratified folds: contiguous id runs per class."""
    rows = valid_train(spark, data_dir).select(LAYOUT.id_col, LAYOUT.label_col)
    return split.ordered_kfold(rows, k, LAYOUT.id_col, LAYOUT.id_col, LAYOUT.label_col)
