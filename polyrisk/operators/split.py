"""Reproducible stratified splits with exact sizes.

Rows are ordered by (label, MD5 of '<seed>:<id>', id). The MD5 text is a
uniform shuffle key that Spark and SQL engines compute identically, so the
assignment does not depend on partitioning or file order.

Positions in that order come from bucketed prefix sums: the bucket is the
label plus a leading slice of the hash, which preserves the order and spreads
each class over thousands of window partitions instead of one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.functions.columns import seeded_hash
from polyrisk.operators.ranking import prefix_sums, quantile_buckets

HASH_PREFIX = 3  # hex characters of the hash used as bucket: 4,096 buckets per class


def _class_counts(df: DataFrame, id_col: str, label: str, check_unique: bool) -> dict[int, int]:
    aggs = [F.count(F.lit(1)).alias("n")]
    rows = df.groupBy(label).agg(*aggs).collect()
    counts = {int(r[label]): int(r["n"]) for r in rows}
    if check_unique:
        distinct = df.select(id_col).distinct().count()
        if distinct != sum(counts.values()):
            raise ValueError(f"duplicate ids in column {id_col}: {distinct} distinct of {sum(counts.values())} rows")
    return counts


def _positions(df: DataFrame, id_col: str, label: str, seed: int, per_class: bool) -> DataFrame:
    h = seeded_hash(id_col, seed)
    keyed = df.withColumn("_h", h).withColumn(
        "_bucket", F.struct(F.col(label).alias("l"), F.substring("_h", 1, HASH_PREFIX).alias("h")))
    keyed = keyed.withColumn("_one", F.lit(1).cast("bigint"))
    keys = [label] if per_class else []
    ranked = prefix_sums(keyed, keys, "_bucket", [F.col("_h"), F.col(id_col)], ["_one"])
    return ranked.select(*df.columns, (F.col("before__one") + 1).alias("position"))


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "id",
                     label: str = "breast_cancer") -> DataFrame:
    """Add ``fold`` = (position - 1) mod k over the whole (label, hash, id) order.

    Fold sizes differ by at most one overall and within each class. Raises if
    a class has fewer than k rows.
    """
    counts = _class_counts(df, id_col, label, check_unique=False)
    small = {c: n for c, n in counts.items() if n < k}
    if small:
        raise ValueError(f"class(es) {sorted(small)} of {label} have fewer than {k} rows")
    ranked = _positions(df, id_col, label, seed, per_class=False)
    return ranked.select(*df.columns, ((F.col("position") - 1) % k).cast("int").alias("fold"))


def holdout_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Held-out rows per class: ceil(fraction * n) shared by largest remainder.

    Remainder ties go to the lower label. Exact rational arithmetic.
    """
    n = sum(counts.values())
    total = math.ceil(Fraction(str(fraction)) * n)
    shares = {c: Fraction(total * m, n) for c, m in counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(shares[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_holdout(df: DataFrame, fraction: float = 0.2, seed: int = 42, id_col: str = "id",
                       label: str = "breast_cancer") -> DataFrame:
    """Add ``split``: 'holdout' for the first quota rows of each class, else 'train'."""
    counts = _class_counts(df, id_col, label, check_unique=True)
    quotas = holdout_quotas(counts, fraction)
    ranked = _positions(df, id_col, label, seed, per_class=True)
    quota = F.element_at(F.create_map(*[x for c, q in sorted(quotas.items())
                                        for x in (F.lit(c), F.lit(q))]), F.col(label))
    return ranked.select(
        *df.columns, F.when(F.col("position") <= quota, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def class_fold_sizes(counts: dict[int, int], k: int) -> dict[int, list[int]]:
    """Per class, the fold sizes that ``stratified_kfold`` gives it."""
    sizes: dict[int, list[int]] = {}
    start = 0
    for c in sorted(counts):
        n = counts[c]
        # positions start..start+n-1 (0-based) of the whole order with j mod k == f
        sizes[c] = [len(range(start + (f - start) % k, start + n, k)) for f in range(k)]
        start += n
    return sizes


def ordered_kfold(df: DataFrame, k: int = 5, order_col: str = "id", id_col: str = "id",
                  label: str = "breast_cancer", buckets: int = 64) -> DataFrame:
    """Unshuffled folds: per class, rows sorted by ``order_col`` fill fold 0, 1, ...

    Per-class fold sizes equal those of ``stratified_kfold``.
    """
    counts = _class_counts(df, id_col, label, check_unique=False)
    small = {c: n for c, n in counts.items() if n < k}
    if small:
        raise ValueError(f"class(es) {sorted(small)} of {label} have fewer than {k} rows")
    if not counts:
        return df.select(*df.columns, F.lit(None).cast("int").alias("fold")).filter(F.lit(False))
    sizes = class_fold_sizes(counts, k)
    bounds = {c: [sum(s[:f + 1]) for f in range(k)] for c, s in sizes.items()}
    b = quantile_buckets(df.withColumn("_v", F.col(order_col).cast("double")), [label], "_v", buckets)
    b = b.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = prefix_sums(b, [label], "_bucket", [F.col(order_col), F.col(id_col)], ["_one"])
    cum = F.element_at(F.create_map(*[x for c, bs in sorted(bounds.items())
                                      for x in (F.lit(c), F.array(*[F.lit(v) for v in bs]))]),
                       F.col(label))
    pos = F.col("before__one") + 1
    fold = F.size(F.filter(cum, lambda v: v < pos)).cast("int")
    return ranked.select(*df.columns, fold.alias("fold"))
