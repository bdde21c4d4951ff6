"""Reference SQL (DuckDB dialect) for the cohort, screening and split jobs.

Each constant states in plain SQL what the job of the same name computes, over
views named after the tables. Tests run both and compare the results.
"""

from __future__ import annotations

# The score columns in name order, and the valid ancestry codes.
_SCORES = ", ".join(f"prs_{i:04d}" for i in range(1, 257))
_LEVELS = "'AFR', 'AMR', 'EAS', 'EUR'"
_CANON = r"upper(regexp_replace(predicted_ancestry, '^\s+|\s+$', '', 'g'))"


def _judged(table: str, labelled: bool, sfx: str = "") -> str:
    """CTEs raw, d (distinct rows with copies), v (versions per id), judged (reason per distinct row)."""
    label = "breast_cancer" if labelled else "CAST(NULL AS INTEGER) AS breast_cancer"
    label_rule = "WHEN breast_cancer IS NULL OR breast_cancer NOT IN (0, 1) THEN 'bad_label'" if labelled else ""
    return f"""
raw{sfx} AS (SELECT id, predicted_ancestry, {label}, [{_SCORES}] AS scores FROM {table}),
d{sfx} AS (SELECT id, predicted_ancestry, breast_cancer, scores, count(*) AS copies
      FROM raw{sfx} GROUP BY ALL),
v{sfx} AS (SELECT id, count(*) AS versions FROM d{sfx} GROUP BY id),
judged{sfx} AS (
  SELECT d.*, v.versions,
    CASE WHEN v.versions > 1 THEN 'conflicting_id'
         WHEN {_CANON} IS NULL OR {_CANON} NOT IN ({_LEVELS}) THEN 'bad_ancestry'
         {label_rule}
         WHEN len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_score'
    END AS reason
  FROM d{sfx} AS d JOIN v{sfx} AS v USING (id))"""


_CLEAN_TRAIN_CTE = _judged("prs_train", True) + f""",
clean_train AS (SELECT id, {_CANON} AS predicted_ancestry, breast_cancer, scores
                FROM judged WHERE reason IS NULL)"""

_CLEAN_TEST_CTE = _judged("prs_test", False, "_t") + f""",
clean_test AS (SELECT id, {_CANON} AS predicted_ancestry, scores FROM judged_t WHERE reason IS NULL)"""

_ENCODE_CTE = """,
enc AS (SELECT id, breast_cancer,
          list_concat(scores, [CASE WHEN predicted_ancestry = 'AMR' THEN 1.0 ELSE 0.0 END,
                               CASE WHEN predicted_ancestry = 'EAS' THEN 1.0 ELSE 0.0 END,
                               CASE WHEN predicted_ancestry = 'EUR' THEN 1.0 ELSE 0.0 END]) AS features
        FROM clean_train),
names AS (SELECT generate_series AS position,
            CASE WHEN generate_series <= 256 THEN 'prs_' || lpad(CAST(generate_series AS VARCHAR), 4, '0')
                 WHEN generate_series = 257 THEN 'predicted_ancestry_AMR'
                 WHEN generate_series = 258 THEN 'predicted_ancestry_EAS'
                 ELSE 'predicted_ancestry_EUR' END AS feature
          FROM generate_series(1, 259)),
long AS (SELECT breast_cancer AS y, unnest(features) AS value, generate_subscripts(features, 1) AS position
         FROM enc),
cnt AS (SELECT position, value, sum(y) AS p, sum(1 - y) AS q FROM long GROUP BY position, value),
ranked AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY position ORDER BY value
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM cnt),
aucs AS (SELECT n.feature, r.position,
           CASE WHEN sum(p) > 0 AND sum(q) > 0
                THEN CAST(sum(CAST(p AS HUGEINT) * (2 * b + q)) AS DOUBLE) / (2.0 * sum(p) * sum(q)) END AS auc
         FROM ranked r JOIN names n USING (position) GROUP BY n.feature, r.position)"""

CLEAN_TRAIN_SQL = f"WITH {_CLEAN_TRAIN_CTE}\nSELECT * FROM clean_train"

CLEAN_TEST_SQL = f"WITH {_CLEAN_TEST_CTE}\nSELECT * FROM clean_test"

QUARANTINE_REPORT_SQL = f"""
WITH {_judged('prs_train', True)},
tr AS (
  SELECT 'repeat' AS reason, sum(copies - 1) AS rows FROM judged
  UNION ALL SELECT reason, count(*) FROM judged WHERE reason IS NOT NULL GROUP BY reason),
{_judged('prs_test', False, '_t')},
te AS (
  SELECT 'repeat' AS reason, sum(copies - 1) AS rows FROM judged_t
  UNION ALL SELECT reason, count(*) FROM judged_t WHERE reason IS NOT NULL GROUP BY reason)
SELECT 'prs_train' AS table_name, reason, CAST(sum(rows) AS BIGINT) AS rows FROM tr GROUP BY reason HAVING sum(rows) > 0
UNION ALL
SELECT 'prs_test', reason, CAST(sum(rows) AS BIGINT) FROM te GROUP BY reason HAVING sum(rows) > 0
"""

DUPLICATE_IDS_SQL = f"""
WITH t AS (SELECT 'prs_train' AS table_name, id, predicted_ancestry, breast_cancer, [{_SCORES}] AS s FROM prs_train
           UNION ALL
           SELECT 'prs_test', id, predicted_ancestry, NULL, [{_SCORES}] FROM prs_test),
d AS (SELECT table_name, id, predicted_ancestry, breast_cancer, s, count(*) AS copies FROM t GROUP BY ALL)
SELECT table_name, id, CAST(sum(copies) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       count(*) > 1 AS conflicting
FROM d GROUP BY table_name, id HAVING sum(copies) > 1
"""

ID_OVERLAP_CHECK_SQL = """
SELECT a.id, a.train_rows, b.test_rows
FROM (SELECT id, CAST(count(*) AS BIGINT) AS train_rows FROM prs_train GROUP BY id) a
JOIN (SELECT id, CAST(count(*) AS BIGINT) AS test_rows FROM prs_test GROUP BY id) b USING (id)
"""

CLASS_COUNTS_SQL = f"""
WITH {_CLEAN_TRAIN_CTE},
c AS (SELECT breast_cancer, count(*) AS rows FROM clean_train GROUP BY breast_cancer),
s AS (SELECT max(breast_cancer) AS mx, sum(rows) AS total, count(*) AS present FROM c)
SELECT CAST(g.generate_series AS INTEGER) AS breast_cancer, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       CASE WHEN c.rows > 0 THEN s.total / (s.present * c.rows) END AS balanced_weight
FROM s, generate_series(0, s.mx) g LEFT JOIN c ON c.breast_cancer = g.generate_series
"""

ONE_HOT_FIT_SQL = f"""
WITH {_CLEAN_TRAIN_CTE},
l AS (SELECT DISTINCT predicted_ancestry AS level FROM clean_train),
r AS (SELECT level, CAST(row_number() OVER (ORDER BY level) AS INTEGER) AS position FROM l)
SELECT level, position, position = 1 AS is_baseline,
       CASE WHEN position > 1 THEN 'predicted_ancestry_' || level END AS column_name
FROM r
"""

ANCESTRY_COUNTS_SQL = f"""
WITH {_CLEAN_TRAIN_CTE}
SELECT predicted_ancestry, breast_cancer, CAST(count(*) AS BIGINT) AS rows
FROM clean_train GROUP BY predicted_ancestry, breast_cancer
"""

NULL_CHECK_SQL = f"""
WITH t AS (SELECT 'prs_train' AS table_name, [{_SCORES}] AS s FROM prs_train
           UNION ALL SELECT 'prs_test', [{_SCORES}] FROM prs_test),
u AS (SELECT table_name, unnest(s) AS v, generate_subscripts(s, 1) AS i FROM t)
SELECT table_name, 'prs_' || lpad(CAST(i AS VARCHAR), 4, '0') AS column_name,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS nan_cells
FROM u GROUP BY table_name, i
"""

COHORT_PROFILE_SQL = f"""
WITH t AS (SELECT id, predicted_ancestry, breast_cancer, [{_SCORES}] AS s FROM prs_train)
SELECT CAST(count(*) AS BIGINT) AS row_count, 259 AS column_count,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE breast_cancer = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE breast_cancer = 1) AS BIGINT) AS positives,
       bool_or(len(list_filter(s, lambda x: x IS NULL OR isnan(x))) > 0
               OR predicted_ancestry IS NULL OR breast_cancer IS NULL) AS any_missing,
       list_sort(list_distinct(list(breast_cancer))) AS label_values,
       CASE WHEN count(*) FILTER (WHERE breast_cancer = 0) > 0
             AND count(*) FILTER (WHERE breast_cancer = 1) > 0 THEN 0.5 END AS baseline_auc
FROM t
"""

ENCODE_TRAIN_SQL = f"""WITH {_CLEAN_TRAIN_CTE}
SELECT id, breast_cancer,
       list_concat(scores, [CASE WHEN predicted_ancestry = 'AMR' THEN 1.0 ELSE 0.0 END,
                            CASE WHEN predicted_ancestry = 'EAS' THEN 1.0 ELSE 0.0 END,
                            CASE WHEN predicted_ancestry = 'EUR' THEN 1.0 ELSE 0.0 END]) AS features
FROM clean_train"""

ENCODE_TEST_SQL = f"""WITH {_CLEAN_TEST_CTE}
SELECT id, list_concat(scores, [CASE WHEN predicted_ancestry = 'AMR' THEN 1.0 ELSE 0.0 END,
                                CASE WHEN predicted_ancestry = 'EAS' THEN 1.0 ELSE 0.0 END,
                                CASE WHEN predicted_ancestry = 'EUR' THEN 1.0 ELSE 0.0 END]) AS features
FROM clean_test"""

FEATURE_AUC_SQL = f"WITH {_CLEAN_TRAIN_CTE}{_ENCODE_CTE}\nSELECT feature, position, auc FROM aucs"

SELECT_BY_AUC_SQL = f"""WITH {_CLEAN_TRAIN_CTE}{_ENCODE_CTE}
SELECT feature, position, auc, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS rank
FROM aucs WHERE auc >= 0.5175"""

TOP_K_FEATURES_SQL = f"""WITH {_CLEAN_TRAIN_CTE}{_ENCODE_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY auc DESC, position) AS INTEGER) AS rank, feature, position, auc
  FROM aucs WHERE auc IS NOT NULL) WHERE rank <= 30"""

FEATURE_AUC_BY_ANCESTRY_SQL = f"""WITH {_CLEAN_TRAIN_CTE},
long AS (SELECT predicted_ancestry, breast_cancer AS y, unnest(scores) AS value,
                generate_subscripts(scores, 1) AS position FROM clean_train),
cnt AS (SELECT predicted_ancestry, position, value, sum(y) AS p, sum(1 - y) AS q
        FROM long GROUP BY ALL),
ranked AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY predicted_ancestry, position ORDER BY value
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM cnt)
SELECT predicted_ancestry, 'prs_' || lpad(CAST(position AS VARCHAR), 4, '0') AS feature,
       CAST(sum(p) AS BIGINT) AS positives, CAST(sum(q) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN CAST(sum(CAST(p AS HUGEINT) * (2 * b + q)) AS DOUBLE) / (2.0 * sum(p) * sum(q)) END AS auc
FROM ranked GROUP BY predicted_ancestry, position
"""

STRATIFIED_KFOLD_SQL = f"""WITH {_CLEAN_TRAIN_CTE}
SELECT id, breast_cancer,
       CAST((row_number() OVER (ORDER BY breast_cancer, md5('42:' || CAST(id AS VARCHAR)), id) - 1) % 5 AS INTEGER) AS fold
FROM clean_train"""

STRATIFIED_HOLDOUT_SQL = f"""WITH {_CLEAN_TRAIN_CTE},
c AS (SELECT breast_cancer, count(*) AS nc FROM clean_train GROUP BY breast_cancer),
t AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 2 / 10.0) AS BIGINT) AS h FROM c),
s AS (SELECT c.breast_cancer, c.nc, t.h * c.nc // t.n AS fl, (t.h * c.nc) % t.n AS rem, t.h FROM c, t),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, breast_cancer) AS ro,
             h - sum(fl) OVER () AS extra FROM s),
quota AS (SELECT breast_cancer, fl + CASE WHEN ro <= extra THEN 1 ELSE 0 END AS q FROM o),
r AS (SELECT id, breast_cancer, row_number() OVER (PARTITION BY breast_cancer
        ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS pos FROM clean_train)
SELECT r.id, r.breast_cancer, CASE WHEN r.pos <= quota.q THEN 'holdout' ELSE 'train' END AS split
FROM r JOIN quota USING (breast_cancer)"""

ORDERED_KFOLD_SQL = f"""WITH {_CLEAN_TRAIN_CTE},
g AS (SELECT id, breast_cancer,
             (row_number() OVER (ORDER BY breast_cancer, md5('42:' || CAST(id AS VARCHAR)), id) - 1) % 5 AS f
      FROM clean_train),
sizes AS (SELECT breast_cancer, f, count(*) AS sz FROM g GROUP BY ALL),
cum AS (SELECT breast_cancer, f, sum(sz) OVER (PARTITION BY breast_cancer ORDER BY f) AS upto FROM sizes),
r AS (SELECT id, breast_cancer, row_number() OVER (PARTITION BY breast_cancer ORDER BY id) AS pos FROM clean_train)
SELECT r.id, r.breast_cancer,
       CAST((SELECT min(f) FROM cum WHERE cum.breast_cancer = r.breast_cancer AND cum.upto >= r.pos) AS INTEGER) AS fold
FROM r"""

_LONG_ENC_CTE = """,
enc AS (SELECT id, breast_cancer,
          list_concat(scores, [CASE WHEN predicted_ancestry = 'AMR' THEN 1.0 ELSE 0.0 END,
                               CASE WHEN predicted_ancestry = 'EAS' THEN 1.0 ELSE 0.0 END,
                               CASE WHEN predicted_ancestry = 'EUR' THEN 1.0 ELSE 0.0 END]) AS features
        FROM clean_train),
lf AS (SELECT id, unnest(features) AS v, generate_subscripts(features, 1) AS position FROM enc)"""

STANDARDIZE_SQL = f"""WITH {_CLEAN_TRAIN_CTE}{_LONG_ENC_CTE},
st AS (SELECT position, avg(v) AS mu, stddev_pop(v) AS sd FROM lf GROUP BY position)
SELECT id, list((v - mu) / CASE WHEN sd > 0 THEN sd ELSE 1 END ORDER BY position) AS z
FROM lf JOIN st USING (position) GROUP BY id"""

FEATURE_PROFILE_SQL = f"""WITH {_CLEAN_TRAIN_CTE}{_LONG_ENC_CTE}
SELECT CASE WHEN position <= 256 THEN 'prs_' || lpad(CAST(position AS VARCHAR), 4, '0')
            WHEN position = 257 THEN 'predicted_ancestry_AMR'
            WHEN position = 258 THEN 'predicted_ancestry_EAS'
            ELSE 'predicted_ancestry_EUR' END AS feature,
       CAST(position AS INTEGER) AS position, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       stddev_pop(v) AS stddev_pop, min(v) AS min_value, max(v) AS max_value,
       quantile_disc(v, 0.5) AS median, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values
FROM lf GROUP BY position"""
