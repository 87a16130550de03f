"""DuckDB statements that state what the person jobs return."""

from __future__ import annotations

from kinlink import schemas

_REACHED = """
edges AS (SELECT run, id1 AS a, id2 AS b FROM pairs UNION SELECT run, id2, id1 FROM pairs),
reached AS (SELECT DISTINCT run, a AS record_id, a AS other FROM edges
  UNION SELECT r.run, r.record_id, e.b FROM reached r JOIN edges e ON r.run = e.run AND r.other = e.a),
grouped AS (SELECT run, record_id, min(other) AS person_id, count(*) AS records FROM reached GROUP BY run, record_id)
"""

CLUSTER_MATCHES = f"""
WITH RECURSIVE pairs AS (SELECT * FROM match_lists), {_REACHED}
SELECT run, record_id, person_id, records FROM grouped
"""

_FIELDS = [f for f in schemas.RECORDS.fieldNames() if f != "record_id"]
_CELLS = " UNION ALL ".join(f"SELECT person_id, '{f}' AS field, {f} AS value FROM held" for f in _FIELDS)
_CHOSEN = ", ".join(f"max(value) FILTER (WHERE field = '{f}') AS {f}" for f in _FIELDS)

BUILD_PERSON_INDEX = f"""
WITH RECURSIVE pairs AS (SELECT * FROM match_lists WHERE run = 'match_apr'
  AND id1 IN (SELECT record_id FROM patients) AND id2 IN (SELECT record_id FROM patients)), {_REACHED},
crosswalk AS (SELECT DISTINCT p.record_id, coalesce(g.person_id, p.record_id) AS person_id
  FROM patients p LEFT JOIN grouped g ON g.record_id = p.record_id),
held AS (SELECT c.person_id, p.* FROM (SELECT DISTINCT * FROM patients) p JOIN crosswalk c USING (record_id)),
counts AS (SELECT person_id, field, value, count(*) AS n FROM ({_CELLS}) WHERE value <> '' GROUP BY ALL),
best AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY person_id, field ORDER BY n DESC, value) = 1),
chosen AS (SELECT person_id, {_CHOSEN} FROM best GROUP BY person_id)
SELECT s.person_id, s.records, {", ".join(_FIELDS)}
FROM (SELECT person_id, count(*) AS records FROM crosswalk GROUP BY person_id) s LEFT JOIN chosen USING (person_id)
"""
