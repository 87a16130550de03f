"""A user-defined blocking rule, built from the generic operator.

Any rule is a ``BlockingRule``: a row filter, one key or an array of keys per row, and a pair
predicate over the two sides. This one pairs people who share a ZIP area and birth year, or a
last name and ZIP area, and whose first names are within two edits: it catches moves within an
area and misspelt first names that the registered rules key on exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.functions import standardize as S
from kinlink.operators.blocking import BlockingRule, block, near
from kinlink.sources.tables import records

AREA_YEAR_FIRST = BlockingRule(
    "AreaYearFirstClose",
    keys=lambda: F.array(
        S.join_key(F.substring("zip", 1, 5), S.birth_year("dob")),
        S.join_key(F.col("last_name"), F.substring("zip", 1, 5)),
    ),
    fields=("first_name", "first_name_letters"),
    eligible=lambda s: s("first_name").isNotNull(),
    predicate=lambda a, b: near(a, b, "first_name", 2),
)


def block_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs of a user-defined rule over the person records."""
    return block(records(spark, data_dir), AREA_YEAR_FIRST)


BLOCK_CUSTOM_SQL = """
WITH r0 AS (
  SELECT record_id AS id, first_name,
    list_distinct(list_filter([substr(zip, 1, 5) || '_' || nullif(split_part(dob, '/', 3), ''),
                               last_name || '_' || substr(zip, 1, 5)], lambda x: x IS NOT NULL)) AS ks
  FROM patients WHERE first_name IS NOT NULL AND record_id IS NOT NULL),
r AS (SELECT id, first_name, unnest(ks) AS k FROM r0)
SELECT DISTINCT 'AreaYearFirstClose' AS blocker, a.id AS id1, b.id AS id2
FROM r a JOIN r b ON a.k = b.k AND a.id < b.id
WHERE levenshtein(translate(a.first_name, 'ÁÇÉÍÑÖÜáçéíñöü', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6)
        || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14)),
      translate(b.first_name, 'ÁÇÉÍÑÖÜáçéíñöü', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6)
        || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14))) <= 2
"""
