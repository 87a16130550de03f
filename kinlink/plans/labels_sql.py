"""DuckDB statements that state what the label, queue and report jobs return."""

from __future__ import annotations

_EVENTS = "(SELECT DISTINCT batch, id1, id2, valid, ts FROM pair_labels)"

SAMPLE_COUNTS = """
SELECT blocker, CAST(count(*) AS BIGINT) AS pairs FROM sampled_pairs GROUP BY blocker
UNION ALL SELECT NULL, CAST(count(*) AS BIGINT) FROM sampled_pairs
"""

LABELED_CANDIDATES = f"""
SELECT s.blocker, s.id1, s.id2, e.batch, e.valid, e.ts
FROM sampled_pairs s JOIN {_EVENTS} e ON s.id1 = e.id1 AND s.id2 = e.id2
"""

LABELS_AS_OF = f"""
WITH lc AS ({LABELED_CANDIDATES}),
f AS (SELECT m.model, lc.* FROM model_runs m JOIN lc
      ON list_contains(m.blockers, lc.blocker) AND list_contains(m.batches, lc.batch) AND lc.ts < m.ts)
SELECT model, blocker, id1, id2, batch, valid, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY model, id1, id2 ORDER BY ts DESC, batch DESC, valid ASC, blocker ASC) AS rn
  FROM f) WHERE rn = 1
"""

UNLABELED_CANDIDATES = """
SELECT s.blocker, s.id1, s.id2, s.ts FROM sampled_pairs s
WHERE NOT EXISTS (SELECT 1 FROM pair_labels l WHERE l.id1 = s.id1 AND l.id2 = s.id2)
"""

DISPUTED_PREDICTIONS = """
SELECT p.model, p.id1, p.id2, p.label, p.prediction, p.ts FROM pair_predictions p
WHERE p.label <> p.prediction AND NOT EXISTS (
  SELECT 1 FROM pair_labels l WHERE l.batch = p.model || 'Override' AND l.id1 = p.id1 AND l.id2 = p.id2)
"""

_FIELDS = (
    "record_id", "last_name", "first_name", "middle_name", "suffix", "dob", "gender", "ssn", "address1", "address2",
    "zip", "mothers_maiden_name", "mrn", "city", "state", "phone", "phone2", "email", "alias_name",
)

REVIEW_SHEET = (
    f"WITH d AS ({DISPUTED_PREDICTIONS}), r AS (SELECT DISTINCT * FROM patients) "
    "SELECT d.model, d.id1, d.id2, f.field, f.value1, f.value2 FROM d "
    "JOIN r a ON a.record_id = d.id1 JOIN r b ON b.record_id = d.id2, "
    "LATERAL (SELECT unnest(["
    + ", ".join(f"{{'field': '{c}', 'value1': a.{c}, 'value2': b.{c}}}" for c in _FIELDS)
    + "], recursive := true)) AS f"
)

BLOCKER_LABEL_COUNTS = f"""
SELECT blocker, CAST(count_if(valid) AS BIGINT) AS valid, CAST(count(*) AS BIGINT) AS total
FROM ({LABELED_CANDIDATES}) GROUP BY blocker
"""

_REGISTERED = (
    "SSN", "SSNClean", "FirstSSN", "LastSSN", "Email", "EmailClean", "EmailCleanSSN", "Phone", "PhoneClean",
    "PhoneCleanSplit", "FirstDOB", "LastDOB", "LastDOBYear", "LastDOBYearGender", "DOBFiltered", "DOBFiltered2",
    "FirstDOBSimilar", "NameDOB", "LastFirst", "LastFirstFiltered", "SoundexLastFirstFilteredBlocker", "LastZip",
    "FirstAddressFiltered", "FirstMRN", "FirstMRNFiltered", "MothersMaidenName", "MothersMaidenNameFiltered",
    "MothersMaidenNameFiltered2",
)

BLOCKER_REPORT = (
    "WITH names AS (SELECT blocker FROM (VALUES "
    + ", ".join(f"('{b}')" for b in _REGISTERED)
    + ") t(blocker) UNION SELECT blocker FROM rule_runs), "
    "s AS (SELECT blocker, count(*) AS n FROM sampled_pairs GROUP BY blocker), "
    f"c AS ({BLOCKER_LABEL_COUNTS}) "
    "SELECT names.blocker, CAST(coalesce(s.n, 0) AS BIGINT) AS sampled, CAST(coalesce(c.valid, 0) AS BIGINT) AS valid, "
    "CAST(coalesce(c.total, 0) AS BIGINT) AS labelled, r.rows AS total_pairs FROM names "
    "LEFT JOIN s USING (blocker) LEFT JOIN c USING (blocker) LEFT JOIN rule_runs r USING (blocker)"
)

BATCH_SUMMARY = f"""
SELECT batch, CAST(count_if(valid) AS BIGINT) AS valid, CAST(count(*) AS BIGINT) AS total, max(ts) AS latest
FROM {_EVENTS} GROUP BY batch
UNION ALL
SELECT NULL, CAST(count_if(valid) AS BIGINT), CAST(count(*) AS BIGINT), max(ts) FROM {_EVENTS}
"""

_SCORES = """
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
"""

_F1 = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1"

MATCH_METRICS = f"""
WITH c AS (SELECT model, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(prediction = 1 AND label = 1) AS BIGINT) AS tp,
  CAST(count_if(prediction = 1 AND label = 0) AS BIGINT) AS fp,
  CAST(count_if(prediction = 0 AND label = 1) AS BIGINT) AS fn FROM pair_predictions GROUP BY model),
s AS (SELECT *, {_SCORES} FROM c)
SELECT model, rows, tp, fp, fn, precision, recall, {_F1} FROM s
"""

METRICS_BY_BLOCKER = f"""
WITH j AS (SELECT p.*, s.blocker FROM pair_predictions p JOIN (SELECT DISTINCT blocker, id1, id2 FROM sampled_pairs) s
  ON p.id1 = s.id1 AND p.id2 = s.id2),
c AS (SELECT model, blocker, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label = 1) AS BIGINT) AS positives,
  CAST(count_if(prediction = 1 AND label = 1) AS BIGINT) AS tp,
  CAST(count_if(prediction = 1 AND label = 0) AS BIGINT) AS fp,
  CAST(count_if(prediction = 0 AND label = 1) AS BIGINT) AS fn FROM j GROUP BY model, blocker),
s AS (SELECT *, {_SCORES} FROM c)
SELECT model, blocker, rows, positives, tp, fp, fn, precision, recall, {_F1} FROM s
"""

_LATEST = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id1, id2 ORDER BY ts DESC, batch DESC, valid ASC) AS rn
FROM {_EVENTS}) WHERE rn = 1
"""

EVALUATE_MATCHES = f"""
WITH truth AS (SELECT id1, id2 FROM ({_LATEST}) WHERE valid),
m AS (SELECT DISTINCT model, id1, id2 FROM pair_predictions WHERE prediction = 1),
models AS (SELECT DISTINCT model FROM pair_predictions),
c AS (SELECT models.model,
  CAST(count(t.id1) AS BIGINT) AS tp, CAST(count(m.id1) - count(t.id1) AS BIGINT) AS fp
  FROM models LEFT JOIN m ON m.model = models.model
  LEFT JOIN truth t ON t.id1 = m.id1 AND t.id2 = m.id2 GROUP BY models.model),
c2 AS (SELECT model, tp, fp, CAST((SELECT count(*) FROM truth) - tp AS BIGINT) AS fn FROM c),
s AS (SELECT *, {_SCORES} FROM c2)
SELECT model, tp, fp, fn, precision, recall, {_F1} FROM s
"""

RUN_REPORT = """
SELECT 'model' AS kind, model AS name, model, ts, f1, precision, recall FROM model_runs
UNION ALL
SELECT 'match', run, model, ts, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY ts DESC) AS rn FROM match_runs) WHERE rn = 1
"""

SCORE_MATCH_RUN = f"""
WITH truth AS (SELECT id1, id2, valid FROM ({_LATEST})),
c AS (SELECT l.run, count_if(valid) AS tp, count_if(NOT valid) AS fp
  FROM (SELECT DISTINCT run, id1, id2 FROM match_lists) l JOIN truth USING (id1, id2) GROUP BY l.run),
runs AS (SELECT * FROM match_runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY ts DESC) = 1),
c2 AS (SELECT run, model, blockers, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
  (SELECT count(*) FROM truth WHERE valid) - coalesce(tp, 0) AS fn FROM runs LEFT JOIN c USING (run)),
s AS (SELECT *, {_SCORES} FROM c2)
SELECT run, model, blockers, TIMESTAMP '2026-05-20 12:00:00' AS ts, {_F1}, precision, recall FROM s
"""
