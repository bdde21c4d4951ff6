"""Running sums over an ordered key without one huge window partition.

A window ``partitionBy(key).orderBy(value)`` sorts every row of a key in one
task; when a single key holds a large share of the data (one model run, one
class) that task dominates the job. Here the order is split into contiguous,
order-preserving buckets:

1. total each (key, bucket) — a small table;
2. prefix-sum the bucket totals per key — a window over the small table;
3. join the offsets back and finish with a window per (key, bucket).

The result equals the single-window running sum, but the sort work is spread
over ``keys × buckets`` window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def log_bucket(col: str | Column, per_binade: int = 64) -> Column:
    """An order-preserving integer bucket of a double, computed row by row.

    Buckets are log-spaced, ``per_binade`` per power of two, mirrored for
    negative values, with 0 in the middle and NaN last; floor of a monotone
    function, so larger values never get smaller buckets. No pass over the
    data is needed to find bounds, and a dense region of values is still cut
    into many buckets.
    """
    x = F.col(col) if isinstance(col, str) else col
    mag = F.floor(F.lit(float(per_binade)) * F.log2(F.abs(x))) + F.lit(per_binade * 1100)
    edge = per_binade * 2200
    return (F.when(F.isnan(x), F.lit(edge + 2))
            .when(x == F.lit(float("inf")), F.lit(edge + 1))
            .when(x == F.lit(float("-inf")), F.lit(-edge - 1))
            .when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0))).cast("bigint")


def quantile_buckets(df: DataFrame, keys: Sequence[str], value: str, buckets: int,
                     out_col: str = "_bucket", accuracy: int = 10000) -> DataFrame:
    """Add an order-preserving bucket number (0..buckets-1) per key.

    Bounds are approximate quantiles of ``value`` per key (a sketch aggregate,
    partial per task); the bound table holds ``buckets - 1`` numbers per key.
    Equal values always share a bucket. A value's bucket is found by halving, in
    log2(buckets) comparisons.
    """
    if buckets <= 1:
        return df.withColumn(out_col, F.lit(0))
    fracs = [i / buckets for i in range(1, buckets)]
    pct = F.percentile_approx(value, fracs, accuracy).alias("_bounds")
    if keys:
        joined = df.join(df.groupBy(*keys).agg(pct), list(keys))
    else:
        row = df.agg(pct).first()
        joined = df.withColumn("_bounds", F.array(*[F.lit(b) for b in (row["_bounds"] or [])]))
    # The bucket is the number of bounds below the value; each step settles one binary digit of it.
    found = joined.withColumn(out_col, F.lit(0))
    for digit in range((buckets - 1).bit_length() - 1, -1, -1):
        step = 1 << digit
        bound = F.get("_bounds", F.col(out_col) + (step - 1))  # null beyond the last bound
        found = found.withColumn(out_col, F.col(out_col) + F.when(bound < F.col(value), step).otherwise(0))
    return found.drop("_bounds")


def prefix_sums(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column],
                measures: Sequence[str], descending: bool = False,
                prefix: str = "before_") -> DataFrame:
    """Add ``before_<m>``: sum of ``m`` over rows strictly earlier in the key's order.

    The order within a key is (bucket, *order), both ascending or both
    descending. Buckets must be contiguous ranges of that order.
    """
    keys = list(keys)
    bucket_order = F.col(bucket).desc() if descending else F.col(bucket).asc()
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(m).alias(f"_tot_{m}") for m in measures])
    w_off = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket_order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, *[
        F.coalesce(F.sum(f"_tot_{m}").over(w_off), F.lit(0)).alias(f"_off_{m}") for m in measures])
    joined = df.join(offsets, keys + [bucket])
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for m in measures:
        out = out.withColumn(f"{prefix}{m}",
                             F.col(f"_off_{m}") + F.coalesce(F.sum(m).over(w_in), F.lit(0)))
    return out.drop(*[f"_off_{m}" for m in measures])
