"""Column expressions: canonical categories, validity tests, split keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_category(col: str | Column) -> Column:
    """Upper-case text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def any_missing(array_col: str | Column) -> Column:
    """True when an array holds a null or NaN element."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.exists(c, lambda v: v.isNull() | F.isnan(v))


def invalid_probability(col: str | Column) -> Column:
    """True for a probability that is null, NaN or outside [0, 1]."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c) | (c < 0) | (c > 1)


def probability_reason(col: str | Column) -> Column:
    """'null', 'nan' or 'out_of_range' for an invalid probability, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("nan"))
            .when((c < 0) | (c > 1), F.lit("out_of_range")))


def seeded_hash(id_col: str | Column, seed: int) -> Column:
    """Lowercase hex MD5 of '<seed>:<id>', the reproducible shuffle key of splits."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def pick(array_col: str | Column, positions: Sequence[int]) -> Column:
    """Array of the elements at the given 0-based positions, in that order."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.array(*[c[int(i)] for i in positions])


def literal_array(values: Sequence[float]) -> Column:
    """A constant array<double> column."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def dot(array_col: str | Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with constant weights, JVM-side."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.aggregate(F.zip_with(c, literal_array(weights), lambda x, w: x * w),
                       F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))
