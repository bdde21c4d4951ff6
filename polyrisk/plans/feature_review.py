"""Reviews of the features: stability of the screening, near-copies and drift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyrisk.layout import DEFAULT_LAYOUT
from polyrisk.operators import encode
from polyrisk.operators.auc import score_counts
from polyrisk.operators.fold_screen import complement_auc
from polyrisk.operators.moments import grouped_gram, pooled_covariance
from polyrisk.operators.profile import long_features
from polyrisk.operators.ranking import log_bucket, prefix_sums
from polyrisk.plans.cohort import training_set, valid_test
from polyrisk.plans.cohort_sql import _CLEAN_TEST_CTE, _CLEAN_TRAIN_CTE
from polyrisk.plans.models import folded_training, screened

LAYOUT = DEFAULT_LAYOUT


def feature_auc_by_fold(spark: SparkSession, data_dir: str, threshold: float = 0.5175, k: int = 5) -> DataFrame:
    """Which features each fold of the cross-validation keeps when it is left out of the screening."""
    fd = folded_training(spark, data_dir, k)
    return complement_auc(fd.rows, fd.ts.names, "y", k).withColumn(
        "kept", F.coalesce(F.col("auc") >= threshold, F.lit(False)))


def prune_correlated_features(spark: SparkSession, data_dir: str, threshold: float = 0.5175,
                              limit: float = 0.5) -> DataFrame:
    """Screened features with near-copies removed: of correlated ones, the most predictive stays.

    Correlations come from one distributed pass; only the features x features
    matrix, whose size the rows do not change, is walked on the driver.
    """
    ts = training_set(spark, data_dir, persist=True)
    kept = screened(ts, threshold)
    shift = encode.fit_moments(ts.encoded).mean
    _, _, cov = pooled_covariance(list(grouped_gram(ts.encoded, "features", None, [], shift).values()))
    spread = np.sqrt(np.diag(cov))
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    corr = cov * np.outer(scale, scale)
    leaders: list[tuple[int, str]] = []
    rows = []
    for position, name, auc in sorted(kept, key=lambda x: (-x[2], x[0])):
        near = next(((p, n) for p, n in leaders if abs(corr[position - 1, p - 1]) >= limit), None)
        if near is None:
            leaders.append((position, name))
            rows.append((name, position, auc, True, name, 1.0))
        else:
            rows.append((name, position, auc, False, near[1], float(corr[position - 1, near[0] - 1])))
    return spark.createDataFrame(
        rows, "feature string, position int, auc double, kept boolean, representative string, correlation double")


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the training and the scoring file's distribution of every feature.

    ``ks`` is the two-sample Kolmogorov-Smirnov statistic; ``outside_range``
    counts scoring rows beyond the training values. Without rows on either
    side there is nothing to compare and no row.
    """
    ts = training_set(spark, data_dir)
    test = encode.encode(valid_test(spark, data_dir), ts.encoder, labelled=False, layout=LAYOUT)
    both = (ts.encoded.select("features", F.lit(1).alias("known"))
            .unionByName(test.select("features", F.lit(0).alias("known"))))
    counts = score_counts(long_features(both, ts.names, extra=["known"]), ["position"], "value", "known")
    ranked = prefix_sums(counts.withColumn("_bucket", log_bucket("score")), ["position"], "_bucket", [F.col("score")],
                         ["p", "q"])
    totals = counts.groupBy("position").agg(F.sum("p").alias("train_rows"), F.sum("q").alias("test_rows"))
    train_share = (F.col("before_p") + F.col("p")) / F.col("train_rows")
    test_share = (F.col("before_q") + F.col("q")) / F.col("test_rows")
    beyond = (F.col("before_p") + F.col("p") == 0) | (F.col("before_p") == F.col("train_rows"))
    name = F.array(*[F.lit(n) for n in ts.names])
    return (ranked.join(totals.where("train_rows > 0 and test_rows > 0"), "position").groupBy("position").agg(
        F.max(F.abs(train_share - test_share)).alias("ks"),
        F.sum(F.when(beyond, F.col("q")).otherwise(0)).cast("bigint").alias("outside_range"))
        .select(name[F.col("position") - 1].alias("feature"), "position", "ks", "outside_range"))


# Scores only: the ancestry indicators follow the same rule.
SCORE_SHIFT_SQL = f"""WITH {_CLEAN_TRAIN_CTE},
{_CLEAN_TEST_CTE},
cells AS (SELECT unnest(scores) + 0.0 AS v, generate_subscripts(scores, 1) AS position, 1 AS known FROM clean_train
          UNION ALL SELECT unnest(scores) + 0.0, generate_subscripts(scores, 1), 0 FROM clean_test),
steps AS (SELECT position, v, known, sum(known) OVER w AS a, sum(1 - known) OVER w AS b,
                 sum(known) OVER (PARTITION BY position) AS n, sum(1 - known) OVER (PARTITION BY position) AS m,
                 min(v) FILTER (known = 1) OVER (PARTITION BY position) AS low,
                 max(v) FILTER (known = 1) OVER (PARTITION BY position) AS high
          FROM cells WINDOW w AS (PARTITION BY position ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT 'prs_' || lpad(CAST(position AS VARCHAR), 4, '0') AS feature, CAST(position AS INTEGER) AS position,
       max(abs(a / n - b / m)) AS ks,
       CAST(count(*) FILTER (known = 0 AND (v < low OR v > high)) AS BIGINT) AS outside_range
FROM steps WHERE n > 0 AND m > 0 GROUP BY position"""
