"""Feature screening by single-feature ROC AUC.

All features are scored in one job with one shuffle. Each task sorts the columns of
its rows and hands on the distinct values of a column with their counts, as one block
per feature and class. The blocks of a feature are then merged in one task, or in
several that take a range of its values each when there are very many rows. No row is
copied once per feature, and a value that most rows share costs next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from polyrisk.operators.auc import auc_of_ranges, binned_auc, pair_terms
from polyrisk.operators.moments import arrow_matrix
from polyrisk.operators.profile import long_features
from polyrisk.operators.ranking import quantile_buckets

RANGE_ROWS = 1_000_000   # values of a feature that one task merges at a time, about
SAMPLE_ROWS = 4096       # from which the ranges are taken; they decide how even the work is, not the result


class NothingSelected(ValueError):
    """No feature reached the screening threshold."""


def feature_auc(encoded: DataFrame, names: Sequence[str], label: str, array_col: str = "features",
                extra_keys: Sequence[str] = (), range_rows: int = RANGE_ROWS) -> DataFrame:
    """AUC of every feature used alone as a score: [extra keys,] feature, position, positives, negatives, auc.

    The features of a row must not be missing, and neither must the extra keys.
    """
    keys = [*extra_keys, "position"]
    rows = encoded.filter(F.col(label).isin(0, 1)).select(
        *extra_keys, (F.col(label) == 1).alias("positive"), F.col(array_col).alias("x"))
    blocks = sorted_blocks(rows, extra_keys, range_bounds(rows, range_rows))
    aucs = auc_of_ranges(merged_blocks(blocks, keys), keys)
    name = F.array(*[F.lit(n) for n in names])[F.col("position") - 1]
    return aucs.select(*extra_keys, name.alias("feature"), "position", "positives", "negatives", "auc")


def range_bounds(rows: DataFrame, range_rows: int) -> np.ndarray:
    """Per feature the values at which its ranges begin, the first range aside: no column if one range is enough."""
    total = rows.count()
    ranges = ceil(total / range_rows)
    if ranges <= 1:
        return np.zeros((0, 0))
    sample = rows.select("x").sample(min(1.0, SAMPLE_ROWS / total), seed=42).toArrow().combine_chunks().to_batches()
    if not sample:
        return np.zeros((0, 0))
    return np.quantile(arrow_matrix(sample[0], "x"), np.arange(1, ranges) / ranges, axis=0, method="lower").T


def sorted_blocks(rows: DataFrame, extra_keys: Sequence[str], bounds: np.ndarray) -> DataFrame:
    """Extra keys, positive, position, range, and the sorted distinct ``values`` of some rows with their ``counts``."""
    fields = [*(rows.schema[k] for k in extra_keys), rows.schema["positive"]]
    groups = [f.name for f in fields]
    schema = T.StructType([*fields, T.StructField("position", T.IntegerType()), T.StructField("range", T.IntegerType()),
                           T.StructField("values", T.BinaryType()), T.StructField("counts", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = np.ascontiguousarray(arrow_matrix(batch, "x").T)
            numbered = pa.table([*(batch.column(g) for g in groups), pa.array(np.arange(batch.num_rows))], [*groups, "row"])
            members = numbered.group_by(groups, use_threads=False).aggregate([("row", "list")])
            of, found = [], []
            for group, inside in enumerate(members["row_list"]):
                for i, column in enumerate(columns[:, inside.values.to_numpy()]):
                    values, counts = np.unique(column, return_counts=True)
                    cuts = np.searchsorted(values, bounds[i]) if len(bounds) else []
                    for part, (a, b) in enumerate(pairwise([0, *cuts, len(values)])):
                        if a < b:
                            of.append(group)
                            found.append((i + 1, part, values[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes()))
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(members[g].combine_chunks().take(pa.array(of)) for g in groups),
                 *(pa.array(c, kind) for c, kind in zip(zip(*found), kinds))], schema.fieldNames())

    return rows.mapInArrow(run, schema)


def merged_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of each range of a feature, as ``auc.range_sums`` returns them."""
    schema = T.StructType([*(blocks.schema[k] for k in keys), T.StructField("score", T.DoubleType()),
                           T.StructField("p", T.LongType()), T.StructField("q", T.LongType()),
                           T.StructField("pairs", T.DecimalType(38, 0))])

    def merge(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["values"].to_pylist()))
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).astype(np.int64)
        lengths = [len(v) // values.itemsize for v in table["values"].to_pylist()]
        positive = np.repeat(table["positive"].to_numpy(), lengths)
        order = np.argsort(values, kind="stable")
        values, counts, positive = values[order], counts[order], positive[order]
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        p, q = np.add.reduceat(counts * positive, starts), np.add.reduceat(counts * ~positive, starts)
        pairs = pair_terms(p, q, np.cumsum(q) - q).sum()
        return pa.table([*(table[k][:1] for k in keys), pa.array(values[:1]), pa.array([p.sum()]), pa.array([q.sum()]),
                         pa.array([int(pairs)], pa.decimal128(38, 0))], schema.fieldNames())

    return blocks.groupBy(*keys, "range").applyInArrow(merge, schema)


def feature_auc_binned(encoded: DataFrame, names: Sequence[str], label: str, bins: int = 2048,
                       array_col: str = "features") -> DataFrame:
    """Approximate feature AUC from quantile bins: no per-feature sort at all.

    Values are bucketed by approximate quantiles (a sketch pass), counted per
    bin, and ranked over at most ``bins`` rows per feature. With equal-mass
    bins the error is about 1 / (bins * min class share); exact ties stay
    exact, so a constant feature gives 0.5.
    """
    long = long_features(encoded, names, array_col, extra=[label])
    b = quantile_buckets(long, ["position"], "value", bins, accuracy=100000)
    return binned_auc(b, ["feature", "position"], label, "_bucket")


def select_by_auc(aucs: DataFrame, threshold: float) -> DataFrame:
    """Features with auc >= threshold (one-sided; null and NaN dropped), ranked by position."""
    kept = aucs.filter(F.col("auc").isNotNull() & ~F.isnan("auc") & (F.col("auc") >= F.lit(threshold)))
    return kept.select("feature", "position", "auc",
                       F.row_number().over(Window.orderBy("position")).cast("int").alias("rank"))


def selected_positions(aucs: DataFrame, threshold: float) -> list[tuple[int, str, float]]:
    """(position, feature, auc) of the kept features, in feature order.

    Only the short list of kept features reaches the driver. Raises
    ``NothingSelected`` naming the threshold when the list is empty.
    """
    kept = aucs.filter(F.col("auc").isNotNull() & ~F.isnan("auc") & (F.col("auc") >= F.lit(threshold)))
    rows = kept.select("position", "feature", "auc").orderBy("position").collect()
    if not rows:
        raise NothingSelected(f"no feature has AUC >= threshold {threshold}")
    return [(int(r["position"]), r["feature"], float(r["auc"])) for r in rows]


def top_k(aucs: DataFrame, k: int) -> DataFrame:
    """The k highest AUCs, ties to the smaller position: rank, feature, position, auc."""
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("position"))
    ranked = aucs.filter(F.col("auc").isNotNull()).select(
        F.row_number().over(w).cast("int").alias("rank"), "feature", "position", "auc")
    return ranked.filter(F.col("rank") <= k)
