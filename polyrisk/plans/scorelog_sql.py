"""Reference SQL (DuckDB dialect) for the probability-log jobs."""

from __future__ import annotations

from polyrisk.plans.cohort_sql import _CLEAN_TEST_CTE, _CLEAN_TRAIN_CTE

_CURRENT_CTE = """
cur AS (
  SELECT run_id, id, fold, prob, scored_at, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id
             ORDER BY scored_at DESC, logged_at DESC, prob DESC, fold DESC NULLS LAST) AS rn
    FROM model_scores
    WHERE prob IS NOT NULL AND NOT isnan(prob) AND prob >= 0 AND prob <= 1)
  WHERE rn = 1)"""

_OOF_CTE = f"""WITH {_CLEAN_TRAIN_CTE},{_CURRENT_CTE},
oof AS (SELECT c.run_id, c.id, c.fold, c.prob, t.breast_cancer AS y, t.predicted_ancestry
        FROM cur c JOIN clean_train t USING (id) WHERE c.fold IS NOT NULL)"""


def _auc_sql(keys: str) -> str:
    """AUC per group of ``keys`` over the CTE oof (columns prob, y)."""
    return f"""
cnt AS (SELECT {keys}, prob, sum(y) AS p, sum(1 - y) AS q FROM oof GROUP BY {keys}, prob),
rk AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY {keys} ORDER BY prob
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM cnt),
aucs AS (SELECT {keys}, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(q) AS BIGINT) AS negatives,
           CASE WHEN sum(p) > 0 AND sum(q) > 0
                THEN CAST(sum(CAST(p AS HUGEINT) * (2 * b + q)) AS DOUBLE) / (2.0 * sum(p) * sum(q)) END AS auc
         FROM rk GROUP BY {keys})"""


def _roc_sql(keys: str) -> str:
    """ROC points per group over the CTE oof (columns prob, y), as CTE roc."""
    return f"""
cnt AS (SELECT {keys}, prob, sum(y) AS p, sum(1 - y) AS q FROM oof GROUP BY {keys}, prob),
tot AS (SELECT {keys}, sum(p) AS pp, sum(q) AS nn FROM cnt GROUP BY {keys}),
run AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp,
               row_number() OVER w AS i, lead(p) OVER w AS np, lead(q) OVER w AS nq
        FROM cnt WINDOW w AS (PARTITION BY {keys} ORDER BY prob DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM run WHERE i = 1 OR np IS NULL OR np <> p OR nq <> q),
roc AS (
  SELECT {keys}, 0 AS point, CAST('inf' AS DOUBLE) AS threshold,
         CASE WHEN nn > 0 THEN 0.0 END AS fpr, CASE WHEN pp > 0 THEN 0.0 END AS tpr FROM tot
  UNION ALL
  SELECT k.{keys}, CAST(row_number() OVER (PARTITION BY k.{keys} ORDER BY prob DESC) AS INTEGER),
         prob, CASE WHEN nn > 0 THEN fp / nn END, CASE WHEN pp > 0 THEN tp / pp END
  FROM kept k JOIN tot USING ({keys}))"""


LATEST_SCORES_SQL = f"WITH {_CURRENT_CTE}\nSELECT run_id, id, fold, prob, scored_at FROM cur"

PROBABILITY_CHECK_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prob IS NULL) AS BIGINT) AS null_prob,
       CAST(count(*) FILTER (WHERE isnan(prob)) AS BIGINT) AS nan_prob,
       CAST(count(*) FILTER (WHERE NOT isnan(prob) AND (prob < 0 OR prob > 1)) AS BIGINT) AS out_of_range,
       count(*) FILTER (WHERE prob IS NULL OR isnan(prob) OR prob < 0 OR prob > 1) = 0 AS passed
FROM model_scores GROUP BY run_id
"""

RUN_AUC_SQL = f"""{_OOF_CTE},{_auc_sql('run_id')}
SELECT r.run_id, r.model, CAST(coalesce(a.positives, 0) AS BIGINT) AS positives,
       CAST(coalesce(a.negatives, 0) AS BIGINT) AS negatives, a.auc
FROM model_runs r LEFT JOIN aucs a USING (run_id)"""

RUN_FOLD_AUC_SQL = f"""{_OOF_CTE},{_auc_sql('run_id, fold')},
rows AS (SELECT run_id, fold, CAST(count(*) AS BIGINT) AS rows FROM oof GROUP BY run_id, fold),
per AS (SELECT run_id, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc FROM aucs GROUP BY run_id)
SELECT r.run_id, CAST(r.fold AS INTEGER) AS fold, r.rows, a.auc, per.mean_auc, per.std_auc
FROM rows r LEFT JOIN aucs a USING (run_id, fold) LEFT JOIN per USING (run_id)"""

AUC_BY_ANCESTRY_SQL = f"""{_OOF_CTE},{_auc_sql('run_id, predicted_ancestry')}
SELECT run_id, predicted_ancestry, positives, negatives, auc FROM aucs"""

COMPARE_MODELS_SQL = f"""{_OOF_CTE},{_auc_sql('run_id, fold')},
per AS (SELECT run_id, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc FROM aucs GROUP BY run_id),
b AS (SELECT r.run_id, r.model, CAST(r.n_folds AS INTEGER) AS n_folds, per.mean_auc, per.std_auc
      FROM model_runs r LEFT JOIN per USING (run_id))
SELECT run_id, model, n_folds, mean_auc, std_auc,
       CAST(row_number() OVER (ORDER BY mean_auc DESC NULLS LAST, run_id) AS INTEGER) AS rank,
       (row_number() OVER (PARTITION BY model ORDER BY mean_auc DESC NULLS LAST, run_id) = 1
        AND mean_auc IS NOT NULL) AS best_in_model
FROM b"""

RUN_ROC_CURVE_SQL = f"""{_OOF_CTE},{_roc_sql('run_id')}
SELECT run_id, point, threshold, fpr, tpr FROM roc"""

ROC_CURVE_SQL = f"""WITH {_CLEAN_TRAIN_CTE},
oof AS (SELECT 0 AS g, scores[1] AS prob, breast_cancer AS y FROM clean_train),{_roc_sql('g')}
SELECT point, threshold, fpr, tpr FROM roc"""

RUN_PARAMS_SQL = """
SELECT run_id, model,
  TRY_CAST(json_extract_string(params, '$.C') AS DOUBLE) AS c,
  TRY_CAST(json_extract_string(params, '$.alpha') AS DOUBLE) AS alpha,
  TRY_CAST(json_extract_string(params, '$.n_estimators') AS INTEGER) AS n_estimators,
  TRY_CAST(json_extract_string(params, '$.max_depth') AS INTEGER) AS max_depth,
  TRY_CAST(json_extract_string(params, '$.min_samples_leaf') AS INTEGER) AS min_samples_leaf,
  TRY_CAST(json_extract_string(params, '$.learning_rate') AS DOUBLE) AS learning_rate,
  TRY_CAST(json_extract_string(params, '$.auc_threshold') AS DOUBLE) AS auc_threshold,
  TRY_CAST(json_extract_string(params, '$.pca_components') AS INTEGER) AS pca_components,
  TRY_CAST(json_extract_string(params, '$.folds') AS INTEGER) AS folds,
  json_extract_string(params, '$.class_weight') AS class_weight
FROM model_runs
"""

SCORE_LOG_QUALITY_SQL = """
WITH rows AS (SELECT run_id, id, fold, prob, scored_at, logged_at, count(*) AS c FROM model_scores GROUP BY ALL),
per AS (SELECT run_id, id, sum(c) AS rows, sum(c - 1) AS rep, count(DISTINCT scored_at) AS st,
          sum(CASE WHEN logged_at - scored_at > INTERVAL 1 HOUR THEN c ELSE 0 END) AS late,
          sum(CASE WHEN prob IS NULL OR isnan(prob) OR prob < 0 OR prob > 1 THEN c ELSE 0 END) AS bad
        FROM rows GROUP BY run_id, id)
SELECT run_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rep) AS BIGINT) AS repeat_rows,
       CAST(count(*) AS BIGINT) AS participants, CAST(count(*) FILTER (WHERE st > 1) AS BIGINT) AS rescored,
       CAST(sum(late) AS BIGINT) AS late_rows, CAST(sum(bad) AS BIGINT) AS invalid_prob
FROM per GROUP BY run_id
"""

PRODUCTION_SUBMISSION_CHECK_SQL = f"""WITH {_CLEAN_TEST_CTE},{_CURRENT_CTE},
s AS (SELECT id, prob FROM cur WHERE run_id = 4117 AND fold IS NULL)
SELECT CAST(count(*) FILTER (WHERE t.id IS NOT NULL) AS BIGINT) AS test_participants,
       CAST(count(*) FILTER (WHERE t.id IS NOT NULL AND s.id IS NOT NULL) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE t.id IS NOT NULL AND s.id IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE t.id IS NULL) AS BIGINT) AS extra,
       avg(CASE WHEN t.id IS NOT NULL THEN s.prob END) AS mean_prob
FROM (SELECT id FROM clean_test) t FULL JOIN s USING (id)
"""

STREAM_SCORE_VALIDATION_SQL = """
SELECT run_id, id, scored_at, logged_at, prob,
       CASE WHEN prob IS NULL THEN 'null' WHEN isnan(prob) THEN 'nan' ELSE 'out_of_range' END AS reason
FROM model_scores WHERE prob IS NULL OR isnan(prob) OR prob < 0 OR prob > 1
"""

STREAM_DAILY_COUNTS_SQL = """
SELECT run_id, CAST(scored_at AS DATE) AS day,
       CAST(count(*) FILTER (WHERE logged_at - scored_at <= INTERVAL 24 HOUR) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE logged_at - scored_at > INTERVAL 24 HOUR) AS BIGINT) AS late
FROM model_scores GROUP BY run_id, CAST(scored_at AS DATE)
"""
