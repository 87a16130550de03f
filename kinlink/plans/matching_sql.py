"""DuckDB statements that state the 19 pair features, as an independent check of the Spark jobs."""

from __future__ import annotations

from kinlink.plans.candidates_sql import UNION_CANDIDATES, _clean_email, _clean_phone, _ham, _lev
from kinlink.plans.labels_sql import LABELS_AS_OF


def _e(f: str, a: str = "a", b: str = "b") -> str:
    x, y = f"{a}.{f}", f"{b}.{f}"
    return f"CAST(CASE WHEN {x} IS NULL OR {y} IS NULL THEN 21 ELSE least(20, {_lev(x, y)}) END AS DOUBLE)"


def _h_expr(x: str, y: str) -> str:
    return f"CAST(CASE WHEN {x} IS NULL OR {y} IS NULL THEN 11 ELSE least(10, {_ham(x, y)}) END AS DOUBLE)"


def _h(f: str) -> str:
    return _h_expr(f"a.{f}", f"b.{f}")


_PHONES = (
    "list_distinct(list_filter(list_transform(coalesce(string_split(phone, '^^'), []), "
    f"lambda p: {_clean_phone('p')}), lambda p: p IS NOT NULL))"
)

_PREPARED = f"""
SELECT *, substr(middle_name, 1, 1) AS mi, substr(gender, 1, 1) AS gi,
  {_clean_email('email')} AS email_c, {_clean_phone('phone')} AS phone_c, {_PHONES} AS phones,
  CASE WHEN regexp_full_match(mrn, '[0-9]{{1,18}}') THEN CAST(mrn AS HUGEINT) END AS mrn_n
FROM (SELECT DISTINCT * FROM patients)
"""

_GA = "CASE WHEN a.gi <> 'U' THEN a.gi END"
_GB = "CASE WHEN b.gi <> 'U' THEN b.gi END"

FEATURE_COLUMNS = f"""
  {_e('last_name')} AS last_lev, {_e('first_name')} AS first_lev, {_h('mi')} AS middle_ham,
  {_e('suffix')} AS suffix_lev, {_e('dob')} AS dob_lev, {_h_expr(_GA, _GB)} AS gender_ham,
  CAST(coalesce(a.gi = 'F', false) OR coalesce(b.gi = 'F', false) AS DOUBLE) AS either_female,
  {_h('ssn')} AS ssn_ham, {_e('address1')} AS address1_lev, {_e('address2')} AS address2_lev,
  {_h('zip')} AS zip_ham, {_e('city')} AS city_lev, {_h('state')} AS state_ham, {_h('zip')} AS zip_ham_2,
  {_e('email_c')} AS email_lev, {_e('phone_c')} AS phone_lev,
  CASE WHEN len(list_distinct(a.phones || b.phones)) = 0 THEN 2.0
    ELSE len(list_intersect(a.phones, b.phones)) / len(list_distinct(a.phones || b.phones)) END AS phone_jaccard,
  CASE WHEN coalesce(a.mrn_n, 1) + coalesce(b.mrn_n, 1) = 0 THEN 0.0
    ELSE CAST(abs(coalesce(a.mrn_n, 0) - coalesce(b.mrn_n, 0)) AS DOUBLE) / CAST(coalesce(a.mrn_n, 1) + coalesce(b.mrn_n, 1) AS DOUBLE)
  END AS mrn_rel_gap,
  CAST(abs(coalesce(a.mrn_n, 0) - coalesce(b.mrn_n, 0)) AS DOUBLE) AS mrn_abs_gap
"""

PAIR_FEATURES = f"""
WITH r AS ({_PREPARED}), p AS (SELECT DISTINCT id1, id2 FROM sampled_pairs)
SELECT p.id1, p.id2, {FEATURE_COLUMNS}
FROM p JOIN r a ON a.record_id = p.id1 JOIN r b ON b.record_id = p.id2
"""

TRAINING_FEATURES = f"""
WITH r AS ({_PREPARED}), p AS ({LABELS_AS_OF})
SELECT p.model, p.id1, p.id2, CASE WHEN p.valid THEN 1.0 ELSE 0.0 END AS label, {FEATURE_COLUMNS}
FROM p JOIN r a ON a.record_id = p.id1 JOIN r b ON b.record_id = p.id2
"""

SCORING_FEATURES = f"""
WITH r AS ({_PREPARED}), p AS ({UNION_CANDIDATES})
SELECT p.id1, p.id2, {FEATURE_COLUMNS}
FROM p JOIN r a ON a.record_id = p.id1 JOIN r b ON b.record_id = p.id2
"""

_FIELDS = (
    "last_name", "first_name", "middle_name", "suffix", "dob", "gender", "ssn", "address1", "address2", "zip",
    "mothers_maiden_name", "mrn", "city", "state", "phone", "phone2", "email", "alias_name",
)

COMPARE_MISSING = (
    "WITH r AS (SELECT DISTINCT * FROM patients), p AS (SELECT DISTINCT id1, id2 FROM sampled_pairs) "
    "SELECT p.id1, p.id2, f.field, f.missing FROM p JOIN r a ON a.record_id = p.id1 "
    "JOIN r b ON b.record_id = p.id2, LATERAL (SELECT unnest(["
    + ", ".join(
        f"{{'field': '{c}', 'missing': CAST(a.{c} IS NULL OR b.{c} IS NULL OR a.{c} = '' OR b.{c} = '' AS INTEGER)}}"
        for c in _FIELDS
    )
    + "], recursive := true)) AS f"
)
