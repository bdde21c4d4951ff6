"""Exact, tie-aware ROC AUC and ROC curves, grouped by any keys.

For each distinct score within a group let ``p`` and ``q`` be its positive and
negative counts and ``b`` the negatives strictly below it. Then

    AUC = sum(p * (2 b + q)) / (2 P N)

which counts a tied (positive, negative) pair as one half (Hanley and
McNeil). The numerator is summed as an exact decimal, so partitioning cannot
change the result. A group with an empty class gets a null AUC.

Rows are first reduced to one per (group, score) by a partial aggregate, so
heavy ties (tree models, rounded scores) cost nothing. They are then sorted over
the tasks in ranges that Spark samples from the data, whatever its distribution:
a group that holds most rows, or scores that lie within a hair of each other, are
cut into many ranges. A range of a group yields one row of sums, and the sums of
two neighbouring ranges give those of both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from polyrisk.operators.ranking import log_bucket, prefix_sums


def score_counts(df: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (keys, score): positive count ``p`` and negative count ``q``."""
    lab = F.col(label)
    return (df.filter(lab.isin(0, 1))
            .groupBy(*keys, F.col(score).alias("score"))
            .agg(F.sum(F.when(lab == 1, 1).otherwise(0)).cast("bigint").alias("p"),
                 F.sum(F.when(lab == 0, 1).otherwise(0)).cast("bigint").alias("q")))


def _with_auc(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("pairs").cast("double")
                 / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return sums.select(*keys, "positives", "negatives", auc.alias("auc"))


def _auc_from_terms(df: DataFrame, keys: Sequence[str], before_q: str) -> DataFrame:
    term = F.col("p").cast("decimal(38,0)") * (
        F.lit(2).cast("decimal(38,0)") * F.col(before_q).cast("decimal(38,0)")
        + F.col("q").cast("decimal(38,0)"))
    return _with_auc(df.groupBy(*keys).agg(
        F.sum(term).alias("pairs"), F.sum("p").cast("bigint").alias("positives"),
        F.sum("q").cast("bigint").alias("negatives")), keys)


def _bucketed(counts: DataFrame, per_binade: int) -> DataFrame:
    if per_binade <= 0:
        return counts.withColumn("_bucket", F.lit(0).cast("bigint"))
    return counts.withColumn("_bucket", log_bucket("score", per_binade))


def pair_terms(p: np.ndarray, q: np.ndarray, below: np.ndarray) -> np.ndarray:
    """p * (2 below + q) per score, as Python integers if 64 bits would not hold the sum."""
    if (p.astype(float) @ (2.0 * below + q)) > 2.0 ** 62:
        p, q, below = (x.astype(object) for x in (p, q, below))
    return p * (2 * below + q)


def range_sums(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, least ``score``, ``p``, ``q`` and ``pairs`` of each range of a group.

    ``pairs`` is twice the number of (positive, negative) pairs within the range in
    which the positive has the higher score, with ties counted once.
    """
    n_keys = len(keys)
    fields = [counts.schema[c] for c in keys]
    schema = T.StructType([*fields, counts.schema["score"], T.StructField("p", T.LongType()),
                           T.StructField("q", T.LongType()), T.StructField("pairs", T.DecimalType(38, 0))])
    names = schema.fieldNames()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group so far, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = [batch.column(i) for i in range(n_keys)]
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for group in groups:
                new[1:] |= pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(new)
            p, q = (batch.column(n_keys + i).to_numpy() for i in (1, 2))
            below = np.cumsum(q) - q
            below = below - np.repeat(below[starts], np.diff(starts, append=len(p)))
            sums = [np.add.reduceat(x, starts).tolist() for x in (p, q, pair_terms(p, q, below))]
            rows = [list(row) for row in zip(*(c.take(pa.array(starts)).to_pylist() for c in [*groups, batch.column(n_keys)]),
                                             *sums)]
            if held is not None:
                if held[:n_keys] == rows[0][:n_keys]:
                    rows[0] = join(held, rows[0])
                else:
                    rows.insert(0, held)
            held = rows.pop()
            if rows:
                yield table(rows)
        if held is not None:
            yield table([held])

    def join(a: list, b: list) -> list:
        """Sums of two neighbouring ranges of one group, ``a`` below ``b``."""
        (p1, q1, pairs1), (p2, q2, pairs2) = a[-3:], b[-3:]
        return [*a[:-3], p1 + p2, q1 + q2, pairs1 + pairs2 + 2 * p2 * q1]

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    kinds = to_arrow_schema(schema).types
    return (counts.select(*keys, "score", "p", "q").repartitionByRange(*keys, "score")
            .sortWithinPartitions(*keys, "score").mapInArrow(run, schema))


def grouped_auc(df: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Exact AUC of ``score`` against a 0/1 ``label`` per group.

    Returns keys, positives, negatives, auc. Rows whose label is not 0 or 1
    are ignored. Group keys must be non-null.
    """
    return auc_of_ranges(range_sums(score_counts(df, keys, score, label), keys), keys)


def auc_of_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, positives, negatives, auc from the sums of each group's ranges, as ``range_sums`` returns them."""
    below = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    whole = "decimal(38,0)"
    ranges = ranges.withColumn("below", F.coalesce(F.sum("q").over(below), F.lit(0)).cast(whole))
    sums = ranges.groupBy(*keys).agg(
        F.sum(F.col("pairs") + (F.lit(2).cast(whole) * F.col("p").cast(whole) * F.col("below")).cast(whole)).alias("pairs"),
        F.sum("p").alias("positives"), F.sum("q").alias("negatives"))
    return _with_auc(sums, keys)


def binned_auc(df: DataFrame, keys: Sequence[str], label: str, bin_col: str) -> DataFrame:
    """AUC from pre-binned scores: values in one bin count as ties.

    The window runs over at most one row per bin, so groups of any size cost
    the same. Error against the exact AUC is at most sum_b p_b q_b / (2 P N)
    over bins holding distinct values.
    """
    counts = score_counts(df, keys, bin_col, label)
    w = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before_q", F.coalesce(F.sum("q").over(w), F.lit(0)))
    return _auc_from_terms(ranked, keys, "before_q")


def roc_curve(df: DataFrame, keys: Sequence[str], score: str, label: str,
              buckets: int = 64, drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group, one per distinct score in descending order.

    A point predicts positive for ``score >= threshold``. With
    ``drop_intermediate`` a point whose neighbours change both running counts
    by the same amounts as it does (second differences zero) is dropped; the
    first and last points stay. (threshold +inf, fpr 0, tpr 0) comes first as
    point 0. Returns keys, point, threshold, fpr, tpr.
    """
    keys = list(keys)
    counts = score_counts(df, keys, score, label)
    b = _bucketed(counts, buckets).withColumn("one", F.lit(1).cast("bigint"))
    ranked = prefix_sums(b, keys, "_bucket", [F.col("score").desc()], ["p", "q", "one"], descending=True)
    # Next lower score's counts: inside the bucket by a window, across the
    # bucket edge from the first row of the next lower bucket.
    w_next = Window.partitionBy(*keys, "_bucket").orderBy(F.col("score").desc())
    ranked = ranked.withColumn("_next", F.lead(F.struct("p", "q")).over(w_next))
    firsts = (b.groupBy(*keys, "_bucket")
              .agg(F.max_by(F.struct("p", "q"), "score").alias("_first")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    edge = firsts.select(*keys, "_bucket", F.lag("_first").over(w_b).alias("_edge_next"))
    ranked = ranked.join(edge, keys + ["_bucket"])
    nxt = F.coalesce(F.col("_next"), F.col("_edge_next"))
    keep = (F.col("before_one") == 0) | nxt.isNull() | (nxt.p != F.col("p")) | (nxt.q != F.col("q"))
    if not drop_intermediate:
        keep = F.lit(True)
    kept = ranked.filter(keep).select(
        *keys, "_bucket", "score",
        (F.col("before_p") + F.col("p")).alias("tp"),
        (F.col("before_q") + F.col("q")).alias("fp"),
        F.lit(1).cast("bigint").alias("one"))
    numbered = prefix_sums(kept, keys, "_bucket", [F.col("score").desc()], ["one"],
                           descending=True, prefix="rank_")
    totals = counts.groupBy(*keys).agg(F.sum("p").alias("P"), F.sum("q").alias("N"))
    rate = lambda num, den: F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))
    points = numbered.join(totals, keys).select(
        *keys, (F.col("rank_one") + 1).cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"), rate("fp", "N").alias("fpr"),
        rate("tp", "P").alias("tpr"))
    origin = totals.select(*keys, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)
