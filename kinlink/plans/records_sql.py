"""DuckDB statements that state what the record-level jobs return, as an independent check."""

from __future__ import annotations

from kinlink.plans.candidates_sql import _clean_email, _clean_phone, _clean_ssn, _phonetic

STANDARDIZE_RECORDS = f"""
SELECT record_id, {_clean_ssn('ssn')} AS ssn_clean, {_clean_phone('phone')} AS phone_clean,
  {_clean_email('email')} AS email_clean,
  CASE WHEN address1 NOT IN ('UNK', 'UNKNOWN', 'UNDOMICILED', 'UNABLE TO OBTAIN', 'HOMELESS') THEN address1 END
    AS address1_clean,
  substr(middle_name, 1, 1) AS middle_initial, substr(gender, 1, 1) AS gender_initial,
  nullif(split_part(dob, '/', 3), '') AS birth_year
FROM patients
"""

RECORD_PHONES = f"""
SELECT DISTINCT record_id, p AS phone FROM (
  SELECT record_id, unnest(coalesce(string_split(phone, '^^'), []) || coalesce(string_split(phone2, '^^'), []))
    AS raw FROM patients)
CROSS JOIN LATERAL (SELECT {_clean_phone('raw')} AS p)
WHERE p IS NOT NULL
"""

RECORD_NAME_TOKENS = """
SELECT DISTINCT record_id, token FROM (
  SELECT record_id, unnest([first_name, last_name] || CASE WHEN alias_name IS NULL
    OR alias_name IN ('JOHN DOE', 'JANE DOE', 'PATIENTNOTFOUND') THEN [] ELSE string_split(alias_name, ' ') END)
    AS token FROM patients)
WHERE token IS NOT NULL AND token <> ''
"""

PHONETIC_CODES = f"""
SELECT record_id, {_phonetic('last_name')} AS last_code, {_phonetic('first_name')} AS first_code FROM patients
"""

MRN_BUCKETS = """
SELECT DISTINCT record_id, CAST(mrn AS BIGINT) // 5000 + d AS bucket
FROM patients CROSS JOIN (VALUES (-1), (0), (1)) AS t(d)
WHERE regexp_full_match(mrn, '[0-9]{1,18}')
"""

_FIELDS = (
    "last_name", "first_name", "middle_name", "suffix", "dob", "gender", "ssn", "address1", "address2", "zip",
    "mothers_maiden_name", "mrn", "city", "state", "phone", "phone2", "email", "alias_name",
)

RECORD_ID_CONFLICTS = (
    "WITH v AS (SELECT DISTINCT * FROM patients), r AS (SELECT record_id, count(*) AS n FROM patients GROUP BY 1), "
    "g AS (SELECT record_id, count(*) AS versions, "
    + ", ".join(f"count(DISTINCT coalesce('v' || {f}, 'n')) > 1 AS d_{f}" for f in _FIELDS)
    + " FROM v GROUP BY record_id HAVING count(*) > 1) "
    "SELECT g.record_id, CAST(versions AS BIGINT) AS versions, CAST(r.n AS BIGINT) AS rows, "
    "list_filter(["
    + ", ".join(f"CASE WHEN d_{f} THEN '{f}' END" for f in _FIELDS)
    + "], lambda x: x IS NOT NULL) AS fields FROM g JOIN r USING (record_id)"
)
