"""Single-feature AUC on every fold's complement, from one count table.

Each (feature, value) is counted once per fold. The counts of a complement are
the sums over the other folds, so no row is copied to the complements it
belongs to, and all of them are ranked by the same running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.operators.ranking import log_bucket, prefix_sums


def complement_auc(rows: DataFrame, names: Sequence[str], label: str, k: int, fold: str = "fold",
                   array_col: str = "features", buckets: int = 64) -> DataFrame:
    """fold, feature, position, auc: each feature's AUC over the rows outside each of the k folds.

    A complement that lacks one of the classes has a null AUC.
    """
    folds = range(k)
    cells = rows.select(label, fold, F.posexplode(array_col).alias("place", "score"))
    counts = cells.groupBy("place", "score").agg(
        *[F.count_if((F.col(label) == 1) & (F.col(fold) == f)).alias(f"p{f}") for f in folds],
        *[F.count_if((F.col(label) == 0) & (F.col(fold) == f)).alias(f"q{f}") for f in folds])
    ranked = prefix_sums(counts.withColumn("_bucket", log_bucket("score", buckets)), ["place"], "_bucket",
                         [F.col("score")], [f"q{f}" for f in folds])

    def outside(prefix: str, f: int):
        return sum((F.col(f"{prefix}{g}") for g in folds if g != f), F.lit(0)).cast("decimal(38,0)")

    sums = []
    for f in folds:
        pairs = outside("p", f) * (F.lit(2).cast("decimal(38,0)") * outside("before_q", f) + outside("q", f))
        sums += [F.sum(pairs).cast("double").alias(f"num{f}"), F.sum(outside("p", f)).cast("double").alias(f"pos{f}"),
                 F.sum(outside("q", f)).cast("double").alias(f"neg{f}")]
    per_fold = F.array(*[F.struct(F.lit(f).alias("fold"), F.col(f"num{f}").alias("num"), F.col(f"pos{f}").alias("pos"),
                                  F.col(f"neg{f}").alias("neg")) for f in folds])
    name = F.array(*[F.lit(n) for n in names])
    return ranked.groupBy("place").agg(*sums).select("place", F.explode(per_fold).alias("s")).select(
        "s.fold", name[F.col("place")].alias("feature"), (F.col("place") + 1).cast("int").alias("position"),
        F.when((F.col("s.pos") > 0) & (F.col("s.neg") > 0),
               F.col("s.num") / (2 * F.col("s.pos") * F.col("s.neg"))).alias("auc"))
