"""One-hot encoding of the category, feature arrays and z-scores.

Levels are learned from training rows and sorted by code point; the first is
the baseline and gets no indicator. Features are the scores in layout order
followed by one indicator per non-baseline level, so every job shares one
feature order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polyrisk.functions.columns import literal_array
from polyrisk.layout import DEFAULT_LAYOUT, CohortLayout


@dataclass(frozen=True)
class OneHot:
    """Learned levels of one categorical column; ``levels[0]`` is the baseline."""

    column: str
    levels: tuple[str, ...]

    @property
    def indicator_names(self) -> list[str]:
        return [f"{self.column}_{level}" for level in self.levels[1:]]

    def indicators(self, col: str | None = None) -> list[F.Column]:
        c = F.col(col or self.column)
        return [F.when(c == level, F.lit(1.0)).otherwise(F.lit(0.0)) for level in self.levels[1:]]

    def check(self, df: DataFrame, col: str | None = None) -> None:
        """Fail, naming the column, when a row holds a null or a level not learned.

        A separate small action (at most one offending row reaches the
        driver) rather than an error raised inside the projection, which the
        optimizer may evaluate on rows a later filter would drop.
        """
        c = F.col(col or self.column)
        bad = df.filter(c.isNull() | ~c.isin(*self.levels)).select(c.alias("v")).limit(1).collect()
        if bad:
            raise ValueError(f"unseen category in column {self.column}: {bad[0]['v']!r}")


def one_hot_levels(clean: DataFrame, column: str) -> DataFrame:
    """Distinct levels sorted by code point, with position, baseline flag and indicator name."""
    levels = clean.select(F.col(column).alias("level")).distinct()
    # String order is binary (UTF-8), which is code point order; the level
    # table is tiny, so one window partition is fine.
    ranked = levels.withColumn("position", F.row_number().over(Window.orderBy("level")))
    return ranked.select(
        "level",
        F.col("position").cast("int").alias("position"),
        (F.col("position") == 1).alias("is_baseline"),
        F.when(F.col("position") > 1, F.concat(F.lit(f"{column}_"), F.col("level"))).alias("column_name"),
    )


def fit_one_hot(clean: DataFrame, column: str) -> OneHot:
    """Learn the levels; only the (few) distinct levels reach the driver.

    With no training rows there is nothing to learn and no indicator.
    """
    rows = one_hot_levels(clean, column).orderBy("position").collect()
    return OneHot(column, tuple(r["level"] for r in rows))


def feature_names(encoder: OneHot, layout: CohortLayout = DEFAULT_LAYOUT) -> list[str]:
    return list(layout.score_cols) + encoder.indicator_names


def encode(clean: DataFrame, encoder: OneHot, labelled: bool,
           layout: CohortLayout = DEFAULT_LAYOUT, check: bool | None = None) -> DataFrame:
    """id, [label,] features: scores then the indicators, as one double array.

    Rows other than the ones the levels were learned from (``check``, on by
    default for unlabelled rows) are first checked for unseen levels.
    """
    features = F.concat(F.col("scores"), F.array(*encoder.indicators()).cast("array<double>"))
    cols = [F.col(layout.id_col)]
    if labelled:
        cols.append(F.col(layout.label_col))
    if not encoder.levels:
        # Nothing was learned because training had no valid rows; no row can be encoded.
        return clean.select(*cols, features.alias("features")).filter(F.lit(False))
    if check if check is not None else not labelled:
        encoder.check(clean)
    return clean.select(*cols, features.alias("features"))


@dataclass(frozen=True)
class Moments:
    """Row count, means, population deviations and range of each array position."""

    n: int
    mean: np.ndarray
    std: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, positions: Sequence[int]) -> Moments:
        return Moments(self.n, *(a[positions] for a in (self.mean, self.std, self.low, self.high)))

    @property
    def divisor(self) -> np.ndarray:
        """The deviation, with 1 where it is 0 so constant columns become 0."""
        return np.where(self.std > 0, self.std, 1.0)


def moments_by_group(df: DataFrame, array_col: str, group_col: str | None = None) -> dict:
    """Count, mean and population deviation per position, per group.

    One distributed pass with MLlib's vector summarizer (a partial aggregate);
    only p numbers per group reach the driver.
    """
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(array_to_vector(array_col))
    # a constant key instead of a global aggregate: empty input gives no row
    # rather than a summary of nothing
    grouped = df.groupBy(group_col) if group_col else df.groupBy(F.lit(0).alias("_all"))
    cols = [group_col] if group_col else []
    rows = grouped.agg(summary.alias("s")).select(
        *cols, F.col("s.count").alias("n"),
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("var"),
        vector_to_array("s.min").alias("low"), vector_to_array("s.max").alias("high")).collect()
    out = {}
    for r in rows:
        n = int(r["n"])
        var = np.asarray(r["var"], dtype=float) * ((n - 1) / n if n > 0 else 0.0)
        low, high = np.asarray(r["low"], dtype=float), np.asarray(r["high"], dtype=float)
        out[r[group_col] if group_col else None] = Moments(
            n, np.asarray(r["mean"], dtype=float), np.where(low == high, 0.0, np.sqrt(np.maximum(var, 0.0))), low, high)
    return out


def combine_moments(parts: Sequence[Moments]) -> Moments:
    """Pooled moments of disjoint groups (parallel variance formula).

    A position with one value throughout has deviation 0 exactly, not the
    rounding error of the formula.
    """
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    m2 = sum(p.n * (p.std ** 2) + p.n * (p.mean - mean) ** 2 for p in parts)
    low, high = np.min([p.low for p in parts], axis=0), np.max([p.high for p in parts], axis=0)
    return Moments(n, mean, np.where(low == high, 0.0, np.sqrt(np.maximum(m2 / n, 0.0))), low, high)


def fit_moments(df: DataFrame, array_col: str = "features") -> Moments:
    """Moments over all rows; with no rows, n = 0 and empty arrays."""
    return moments_by_group(df, array_col).get(None, Moments(0, *[np.zeros(0)] * 4))


def standardize(df: DataFrame, moments: Moments, array_col: str = "features",
                out_col: str = "z") -> DataFrame:
    """Replace an array by its z-scores under given training moments."""
    z = F.zip_with(F.zip_with(F.col(array_col), literal_array(moments.mean), lambda x, m: x - m),
                   literal_array(moments.divisor), lambda d, s: d / s)
    return df.withColumn(out_col, z)
