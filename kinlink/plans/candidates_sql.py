"""DuckDB statements that state what each candidate-generation job returns.

They read the stored tables as views under their own names and serve as an independent check of
the Spark jobs in ``kinlink.plans.candidates``. DuckDB's ``levenshtein`` counts bytes, so the
accented capitals and small letters that occur in names are first mapped to single control
characters; the regular expressions avoid back-references, which DuckDB does not support.
"""

from __future__ import annotations

from kinlink.operators.rules import RULES

# Accented letters that occur in the records, each mapped to one control character for DuckDB.
_ACCENTED = "ÁÇÉÍÑÖÜáçéíñöü"
_SINGLE = " || ".join(f"chr({i})" for i in range(1, len(_ACCENTED) + 1))


def _lev(a: str, b: str) -> str:
    return f"levenshtein(translate({a}, '{_ACCENTED}', {_SINGLE}), translate({b}, '{_ACCENTED}', {_SINGLE}))"


def _lev_le(f: str, k: int) -> str:
    return f"coalesce({_lev('a.' + f, 'b.' + f)} <= {k}, false)"


def _lev_or_missing(fields: tuple[str, ...], k: int) -> str:
    return " AND ".join(f"(a.{f} IS NULL OR b.{f} IS NULL OR {_lev('a.' + f, 'b.' + f)} <= {k})" for f in fields)


def _ham(a: str, b: str) -> str:
    return (
        f"len(list_filter(range(1, least(length({a}), length({b})) + 1), "
        f"lambda i: substr({a}, i, 1) <> substr({b}, i, 1)))"
    )


def _ham_or_missing(fields: tuple[str, ...], k: int) -> str:
    return " AND ".join(f"(a.{f} IS NULL OR b.{f} IS NULL OR {_ham('a.' + f, 'b.' + f)} <= {k})" for f in fields)


def _clean_ssn(x: str) -> str:
    y = f"replace({x}, '-', '')"
    return f"CASE WHEN len(list_distinct(string_split({y}, ''))) >= 2 AND {y} <> '123456789' THEN {y} END"


def _clean_phone(x: str) -> str:
    y = f"replace({x}, '-', '')"
    return (
        f"CASE WHEN len(list_distinct(string_split({y}, ''))) >= 2 "
        f"AND {y} NOT IN ('1234567890', '0123456789') THEN {y} END"
    )


def _clean_email(x: str) -> str:
    return f"CASE WHEN length(split_part({x}, '@', 1)) > 1 THEN {x} END"


def _phonetic(x: str) -> str:
    u = f"upper({x})"
    d = f"translate(regexp_replace({u}, '[^A-Z]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01360240043788015936020505')"
    collapsed = (
        f"array_to_string(list_transform(range(1, length({d}) + 1), lambda i: CASE WHEN i = 1 "
        f"OR substr({d}, i, 1) <> substr({d}, i - 1, 1) THEN substr({d}, i, 1) ELSE '' END), '')"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN NOT regexp_matches({u}, '^[A-Z]') THEN '' "
        f"ELSE substr({u}, 1, 1) || {collapsed} END"
    )


# blocker -> the statement giving (blocker, k): one row per eligible row and each of its distinct keys
_KEYED: dict[str, str] = {}


def _single(name: str, key: str, fields: tuple[str, ...] = (), pred: str = "true", where: str = "true") -> str:
    _KEYED[name] = (
        f"SELECT '{name}' AS blocker, k FROM (SELECT {key} AS k FROM patients "
        f"WHERE {where} AND record_id IS NOT NULL) WHERE k IS NOT NULL"
    )
    cols = "".join(f", {f}" for f in fields)
    return f"""
WITH r AS (SELECT record_id AS id, {key} AS k{cols} FROM patients WHERE {where})
SELECT DISTINCT '{name}' AS blocker, a.id AS id1, b.id AS id2
FROM r a JOIN r b ON a.k = b.k AND a.id < b.id
WHERE {pred}
"""


def _multi(name: str, keys: str, fields: tuple[str, ...] = (), pred: str = "true") -> str:
    _KEYED[name] = (
        f"SELECT '{name}' AS blocker, k FROM (SELECT unnest(list_distinct(list_filter({keys}, "
        f"lambda x: x IS NOT NULL))) AS k FROM patients WHERE record_id IS NOT NULL)"
    )
    cols = "".join(f", {f}" for f in fields)
    return f"""
WITH r0 AS (SELECT record_id AS id, {keys} AS ks{cols} FROM patients),
r AS (SELECT id, unnest(ks) AS k{cols} FROM r0)
SELECT DISTINCT '{name}' AS blocker, a.id AS id1, b.id AS id2
FROM r a JOIN r b ON a.k = b.k AND a.id < b.id
WHERE a.k IS NOT NULL AND {pred}
"""


_MRN_KEYS = (
    "CASE WHEN regexp_full_match(mrn, '[0-9]{1,18}') AND first_name IS NOT NULL THEN "
    "list_transform(range(-1, 2), lambda d: CAST(CAST(mrn AS BIGINT) // 5000 + d AS VARCHAR) || '_' || first_name) "
    "ELSE [] END"
)
_PHONE_PIECES = (
    "list_filter(list_transform(coalesce(string_split(phone, '^^'), []) || coalesce(string_split(phone2, '^^'), []), "
    f"lambda p: {_clean_phone('p')}), lambda p: p IS NOT NULL)"
)
_NAME_DOB_KEYS = (
    "CASE WHEN dob IS NULL THEN [] ELSE list_transform(list_filter(list_distinct([first_name, last_name] || "
    "CASE WHEN alias_name IS NULL OR alias_name IN ('JOHN DOE', 'JANE DOE', 'PATIENTNOTFOUND') THEN [] "
    "ELSE string_split(alias_name, ' ') END), lambda t: t IS NOT NULL AND t <> ''), lambda t: t || '_' || dob) END"
)
_HAM_SSN_DOB = _ham_or_missing(("ssn", "dob"), 2)

BLOCK_SSN = _single("SSN", "ssn")
BLOCK_SSN_CLEAN = _single("SSNClean", _clean_ssn("ssn"))
BLOCK_FIRST_SSN = _single("FirstSSN", "ssn || '_' || first_name")
BLOCK_LAST_SSN = _single("LastSSN", "ssn || '_' || last_name")
BLOCK_EMAIL = _single("Email", "email")
BLOCK_EMAIL_CLEAN = _single("EmailClean", _clean_email("email"))
BLOCK_EMAIL_CLEAN_SSN = _single("EmailCleanSSN", _clean_email("email") + " || '_' || ssn")
BLOCK_PHONE = _single("Phone", "phone")
BLOCK_PHONE_CLEAN = _single("PhoneClean", _clean_phone("phone"))
BLOCK_PHONE_CLEAN_SPLIT = _multi("PhoneCleanSplit", _PHONE_PIECES)
BLOCK_FIRST_DOB = _single("FirstDOB", "first_name || '_' || dob")
BLOCK_LAST_DOB = _single("LastDOB", "last_name || '_' || dob")
BLOCK_LAST_DOB_YEAR = _single("LastDOBYear", "last_name || '_' || nullif(split_part(dob, '/', 3), '')")
BLOCK_LAST_DOB_YEAR_GENDER = _single(
    "LastDOBYearGender",
    "last_name || '_' || nullif(split_part(dob, '/', 3), '') || '_' || "
    "CASE WHEN gender = '' THEN 'U' ELSE substr(gender, 1, 1) END",
)
BLOCK_DOB_FILTERED = _single(
    "DOBFiltered", "dob", ("first_name", "last_name", "address1"),
    f"({_lev_le('first_name', 3)} OR {_lev_le('last_name', 3)} OR {_lev_le('address1', 3)})",
)
BLOCK_DOB_FILTERED2 = _single(
    "DOBFiltered2", "dob", ("first_name", "last_name", "ssn"), _lev_or_missing(("first_name", "last_name", "ssn"), 3)
)
BLOCK_FIRST_DOB_SIMILAR = _single(
    "FirstDOBSimilar", "dob", ("first_name", "ssn"),
    f"a.first_name <> b.first_name AND {_lev_le('first_name', 2)} AND {_lev_or_missing(('ssn',), 2)}",
    where="first_name IS NOT NULL",
)
BLOCK_NAME_DOB = _multi(
    "NameDOB", _NAME_DOB_KEYS, ("first_name", "last_name"),
    "coalesce(a.first_name <> b.first_name, true) AND coalesce(a.last_name <> b.last_name, true)",
)
BLOCK_LAST_FIRST = _single("LastFirst", "last_name || '_' || first_name")
BLOCK_LAST_FIRST_FILTERED = _single(
    "LastFirstFiltered", "last_name || '_' || first_name", ("ssn", "dob"), _HAM_SSN_DOB
)
BLOCK_PHONETIC_NAME = _single(
    "SoundexLastFirstFilteredBlocker",
    _phonetic("last_name") + " || '_' || " + _phonetic("first_name"),
    ("first_name", "last_name", "ssn", "dob"),
    f"(a.first_name <> b.first_name OR a.last_name <> b.last_name) AND {_HAM_SSN_DOB}",
    where="last_name IS NOT NULL AND first_name IS NOT NULL",
)
BLOCK_LAST_ZIP = _single("LastZip", "last_name || '_' || zip")
BLOCK_FIRST_ADDRESS = _single(
    "FirstAddressFiltered",
    "first_name || '_' || CASE WHEN address1 NOT IN ('UNK', 'UNKNOWN', 'UNDOMICILED', 'UNABLE TO OBTAIN', "
    "'HOMELESS') THEN address1 END",
)
BLOCK_FIRST_MRN = _multi("FirstMRN", _MRN_KEYS)
BLOCK_FIRST_MRN_FILTERED = _multi("FirstMRNFiltered", _MRN_KEYS, ("ssn", "dob"), _lev_or_missing(("ssn", "dob"), 2))
BLOCK_MAIDEN = _single("MothersMaidenName", "mothers_maiden_name")
BLOCK_MAIDEN_FILTERED = _single(
    "MothersMaidenNameFiltered", "mothers_maiden_name", ("first_name", "last_name", "ssn"),
    _lev_or_missing(("first_name", "last_name", "ssn"), 2),
)
BLOCK_MAIDEN_FILTERED2 = _single(
    "MothersMaidenNameFiltered2", "mothers_maiden_name", ("first_name", "last_name", "ssn", "dob"),
    _lev_or_missing(("first_name", "last_name", "ssn", "dob"), 2),
)

# query name -> statement
RULE_SQL = {
    "block_ssn": BLOCK_SSN,
    "block_ssn_clean": BLOCK_SSN_CLEAN,
    "block_first_ssn": BLOCK_FIRST_SSN,
    "block_last_ssn": BLOCK_LAST_SSN,
    "block_email": BLOCK_EMAIL,
    "block_email_clean": BLOCK_EMAIL_CLEAN,
    "block_email_clean_ssn": BLOCK_EMAIL_CLEAN_SSN,
    "block_phone": BLOCK_PHONE,
    "block_phone_clean": BLOCK_PHONE_CLEAN,
    "block_phone_clean_split": BLOCK_PHONE_CLEAN_SPLIT,
    "block_first_dob": BLOCK_FIRST_DOB,
    "block_last_dob": BLOCK_LAST_DOB,
    "block_last_dob_year": BLOCK_LAST_DOB_YEAR,
    "block_last_dob_year_gender": BLOCK_LAST_DOB_YEAR_GENDER,
    "block_dob_filtered": BLOCK_DOB_FILTERED,
    "block_dob_filtered2": BLOCK_DOB_FILTERED2,
    "block_first_dob_similar": BLOCK_FIRST_DOB_SIMILAR,
    "block_name_dob": BLOCK_NAME_DOB,
    "block_last_first": BLOCK_LAST_FIRST,
    "block_last_first_filtered": BLOCK_LAST_FIRST_FILTERED,
    "block_phonetic_name": BLOCK_PHONETIC_NAME,
    "block_last_zip": BLOCK_LAST_ZIP,
    "block_first_address": BLOCK_FIRST_ADDRESS,
    "block_first_mrn": BLOCK_FIRST_MRN,
    "block_first_mrn_filtered": BLOCK_FIRST_MRN_FILTERED,
    "block_maiden": BLOCK_MAIDEN,
    "block_maiden_filtered": BLOCK_MAIDEN_FILTERED,
    "block_maiden_filtered2": BLOCK_MAIDEN_FILTERED2,
}

UNION_CANDIDATES = (
    "SELECT DISTINCT id1, id2 FROM ("
    + " UNION ALL ".join(f"SELECT id1, id2 FROM ({q})" for q in RULE_SQL.values())
    + ")"
)

BLOCK_SIZE_PROFILE = (
    "WITH assigned AS ("
    + " UNION ALL ".join(_KEYED.values())
    + "), groups AS (SELECT blocker, k, count(*) AS n FROM assigned GROUP BY blocker, k) "
    "SELECT blocker, CAST(count(*) AS BIGINT) AS keys, CAST(sum(n) AS BIGINT) AS keyed_rows, "
    "CAST(max(n) AS BIGINT) AS largest, CAST(sum(n * (n - 1) // 2) AS BIGINT) AS pair_bound "
    "FROM groups GROUP BY blocker"
)

RULE_OVERLAP = (
    "WITH c AS MATERIALIZED ("
    + " UNION ALL ".join(f"SELECT blocker, id1, id2 FROM ({q})" for q in RULE_SQL.values())
    + "), names AS (SELECT unnest(["
    + ", ".join(f"'{r.name}'" for r in RULES.values())
    + "]) AS blocker), own AS (SELECT blocker, count(*) AS pairs, count_if(rules = 1) AS alone "
    "FROM (SELECT blocker, count(*) OVER (PARTITION BY id1, id2) AS rules FROM c) GROUP BY blocker), "
    "own0 AS (SELECT blocker, coalesce(pairs, 0) AS pairs, coalesce(alone, 0) AS alone "
    "FROM names LEFT JOIN own USING (blocker)), "
    "shares AS (SELECT a.blocker AS b1, b.blocker AS b2, count(*) AS shared "
    "FROM c a JOIN c b ON a.id1 = b.id1 AND a.id2 = b.id2 AND a.blocker < b.blocker GROUP BY ALL) "
    "SELECT a.blocker AS blocker1, b.blocker AS blocker2, a.pairs AS pairs1, b.pairs AS pairs2, "
    "coalesce(shared, 0) AS shared, a.alone AS alone1, b.alone AS alone2 "
    "FROM own0 a JOIN own0 b ON a.blocker < b.blocker LEFT JOIN shares ON b1 = a.blocker AND b2 = b.blocker"
)
