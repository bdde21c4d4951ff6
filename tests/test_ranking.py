"""Order-preserving buckets from quantiles of the data."""

import bisect

import pytest
from pyspark.sql import functions as F

from polyrisk.operators.ranking import quantile_buckets


@pytest.mark.parametrize("buckets", [2, 5, 64])
def test_bucket_is_the_number_of_bounds_below(spark, buckets):
    rows = spark.range(2000).select((F.col("id") % 2).alias("k"), (F.xxhash64("id") % 300 / 7).alias("v")).persist()
    bounds = {r.k: r.b for r in rows.groupBy("k").agg(F.percentile_approx(
        "v", [i / buckets for i in range(1, buckets)], 10000).alias("b")).collect()}
    found = quantile_buckets(rows, ["k"], "v", buckets)
    assert found.columns == ["k", "v", "_bucket"] and found.count() == 2000
    assert all(r._bucket == bisect.bisect_left(bounds[r.k], r.v) for r in found.collect())
