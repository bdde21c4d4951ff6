"""Nearest-neighbour mutual information between a binary label and continuous features.

The estimator of Ross (2014) with k = 3: for each row, r is the distance to
its k-th nearest other row of the same class and m counts rows of any class
strictly within r (itself included). Then

    MI = max(0, psi(n) + mean psi(k) - mean psi(n_class) - mean psi(m))

with k = min(3, n_class - 1) and classes of one row skipped. Equal values
are separated by a tiny seeded perturbation (the estimator needs distinct
values), after scaling each feature to unit deviation.

All values are sorted once, by feature and value, in ranges over the tasks. A row with
k others of its class on either side in its range has r and m settled there. What is
left are at most 2 k rows per class at the ends of a range: their r follows from the rows
at the ends of all ranges, and their m from one more pass that counts values, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.functions.special import digamma_int
from polyrisk.operators.moments import sum_partials
from polyrisk.session import work_dir

NEIGHBOURS = 3
NOISE = 1e-10
BLOCK_ROWS = 500_000   # values per range


def mutual_information(long: DataFrame, label: str, k: int = NEIGHBOURS, seed: int = 42,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """MI per feature from long rows (feature, position, id, value, label); each feature has its own position.

    Returns feature, position, mi.
    """
    spark = long.sparkSession
    scale = long.groupBy("feature", "position").agg(
        F.stddev_pop("value").alias("sd"), F.avg("value").alias("mean"), F.avg(F.abs("value")).alias("size"))
    classes = long.groupBy("position", F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("n_class"))
    neighbours = F.when(F.col("y").isNull(), 0).otherwise(F.least(F.lit(k), F.col("n_class") - 1)).cast("int")
    known = scale.join(classes, "position").withColumn("k", neighbours)
    found = known.collect()  # a row per feature and class
    if not found:
        return known.select("feature", "position", F.lit(0.0).alias("mi"))
    known = spark.createDataFrame([(*row, i) for i, row in enumerate(found)], known.schema.add("class", "integer"))
    ks = np.array([row["k"] for row in found])
    positions = np.array([row["position"] for row in found])

    # centred, unit-deviation scale, then a tiny seeded, id-dependent perturbation
    unit = F.xxhash64(F.lit(seed), "id", long["position"]).cast("double") / F.lit(2.0 ** 63)
    sd = F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    values = long.join(F.broadcast(known), (long["position"] == known["position"]) & long[label].eqNullSafe(known["y"])).select(
        long["position"], "class",
        ((F.col("value") - F.col("mean")) / sd + F.lit(NOISE) * F.greatest(F.lit(1.0), F.col("size") / sd) * unit).alias("x"))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        position, of, x = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(3))
        starts = np.flatnonzero(np.append(True, position[1:] != position[:-1])).tolist()
        for lo, hi in zip(starts, [*starts[1:], len(x)]):
            piece = x[lo:hi]
            # Only the first and the last feature of a range can go on in another one.
            before, after = lo == 0, hi == len(x)
            for c in np.unique(of[lo:hi]).tolist():
                own, near = piece[of[lo:hi] == c], int(ks[c])
                if not near:
                    continue
                place = np.arange(len(own))
                left, right = before & (place < 2 * near), after & (place >= len(own) - 2 * near)
                open_ = (before & (place < near)) | (after & (place >= len(own) - near))
                done = own[~open_]
                r = reach(own, near)[~open_]
                m, n = np.unique(np.searchsorted(piece, done + r) - np.searchsorted(piece, done - r, "right"), return_counts=True)
                yield rows(c, m=m, n=n)
                yield rows(c, x=own[left | right], open=open_[left | right])

    def rows(c: int, **columns: np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array([c] * size, pa.int32()), *(pa.array(columns.get(name, [None] * size), kind) for name, kind in
                                                 (("m", pa.int64()), ("n", pa.int64()), ("x", pa.float64()), ("open", pa.bool_())))],
            ["class", "m", "n", "x", "open"])

    ranges = -(-sum(row["n_class"] for row in found) // block_rows)
    path = work_dir(spark, "mutual_info", unique=True) + "/settled"
    (values.repartitionByRange(ranges, "position", "x").sortWithinPartitions("position", "x")
     .mapInArrow(settle, "class int, m long, n long, x double, open boolean").write.parquet(path))
    settled = spark.read.parquet(path)

    ends = settled.where("x is not null").select("class", "x", "open").toPandas().sort_values(["class", "x"])
    late = [(c, x, r) for c, own in ends.groupby("class") for x, r, open_ in
            zip(own["x"], reach(own["x"].to_numpy(), int(ks[c])), own["open"]) if open_]
    counts = settled.where("m is not null").select("class", "m", "n")
    if late:
        of, x, r = (np.array(column) for column in zip(*late))
        m = count_between(values, positions[of], x - r, x + r)
        counts = counts.unionByName(spark.createDataFrame([(int(c), int(v), 1) for c, v in zip(of, m)], counts.schema))

    within = counts.join(F.broadcast(known), "class").groupBy("position").agg(
        F.sum(F.col("n") * digamma_int(F.greatest("m", F.lit(1)))).alias("within"))
    terms = known.where("k > 0").groupBy("feature", "position").agg(
        F.sum("n_class").alias("n"), F.sum(F.col("n_class") * (digamma_int("k") - digamma_int("n_class"))).alias("terms"))
    mi = digamma_int("n") + (F.col("terms") - F.col("within")) / F.col("n")
    return terms.join(within, "position").select("feature", "position", F.greatest(F.lit(0.0), mi).alias("mi"))


def reach(x: np.ndarray, k: int) -> np.ndarray:
    """Distance of each of the sorted values to its k-th nearest other one, less a margin.

    "Strictly within r" is tested as v < x + r and v > x - r. These sums carry rounding of
    a few ulps of ``|x|``, so r is reduced by a margin well above that error and far below
    the perturbation scale.
    """
    apart = np.full((2 * k, len(x)), np.inf)
    for i in range(1, min(k, len(x) - 1) + 1):
        apart[i - 1, i:] = apart[k + i - 1, :-i] = x[i:] - x[:-i]
    r = np.partition(apart, k - 1, axis=0)[k - 1]
    return np.maximum(r - 1e-13 * (np.abs(x) + r), r / 2, where=np.isfinite(r), out=r)


def count_between(values: DataFrame, position: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Number of values of a feature strictly between each ``low`` and ``high``."""
    def keys(position: np.ndarray, x: np.ndarray) -> np.ndarray:
        both = np.empty(len(x), complex)  # sorted by real part, then by imaginary part
        both.real, both.imag = position, x
        return both

    low, high = keys(position, low), keys(position, high)
    by_low, by_high = np.argsort(low), np.argsort(high)
    lows, highs, size = low[by_low], high[by_high], len(low) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(2 * size)
        for batch in batches:
            own = keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            sums[:size] += np.bincount(np.searchsorted(lows, own), minlength=size)
            sums[size:] += np.bincount(np.searchsorted(highs, own, "right"), minlength=size)
        return sums

    sums = sum_partials(values.select("position", "x"), 2 * size, partial)
    upto_low, below_high = np.zeros(size - 1), np.zeros(size - 1)
    upto_low[by_low], below_high[by_high] = np.cumsum(sums[:size])[:-1], np.cumsum(sums[size:])[:-1]
    return below_high - upto_low
