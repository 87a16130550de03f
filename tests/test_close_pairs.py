"""The search of large blocks by close fields, against comparing all pairs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kinlink.functions.distance import letters, letters_within
from kinlink.operators import blocking
from kinlink.operators.close_pairs import common_parts
from kinlink.operators.rules import RULES
from kinlink.schemas import RECORD_COLUMNS


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 2, 3])
def test_close_values_have_a_part_in_common(spark, edits):
    """Made-up values, short, long and empty, and copies of them with a few letters changed."""
    rng = random.Random(3)
    values = ["", "a", "ab", "𝄞é"]
    for _ in range(25):
        value = "".join(rng.choice("abc") for _ in range(rng.choice([3, 8, 15, 40])))
        values.append(value)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(value) + 1)
            value = value[:at] + rng.choice(["", "a", "b"]) + value[at + rng.randrange(2) :]
        values.append(value)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parts = {r.v: set(map(tuple, r.parts)) for r in df.select("v", common_parts(F.col("v"), edits).alias("parts")).collect()}
    close = [(a, b) for a, b in itertools.combinations_with_replacement(values, 2) if _edits(a, b) <= edits]
    assert len(close) > len(values)
    for a, b in close:
        assert parts[a] & parts[b], (a, b)


def _people(spark):
    """Made-up people: one birth date and mother's name for most, with gaps, slips and a repeated number."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        ssn = rng.choice([None, "", "999-99-9999", f"9{rng.randrange(100):02d}-11-{rng.randrange(40):04d}"])
        row = {
            "record_id": str(i % 390),
            "first_name": rng.choice([None, "", "ANA", "ANNABEL", "BARTHOLOMEW", "BARTOLOME", "CY"]),
            "last_name": rng.choice([None, "SMITHSON", "SMITHSEN", "LEE", "VANDERBILT", "ANDERBILD"]),
            "dob": rng.choice([None, "1/1/1900", "1/1/1900", "1/1/1900", "2/3/1984"]),
            "ssn": ssn,
            "mothers_maiden_name": rng.choice([None, "UNKNOWN", "UNKNOWN", "ROE"]),
        }
        rows.append(tuple(row.get(c) for c in RECORD_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RECORD_COLUMNS))


@pytest.mark.parametrize("query", [q for q, rule in RULES.items() if rule.close])
def test_large_blocks_give_the_pairs_of_a_full_comparison(spark, query):
    people = _people(spark).cache()
    full = {(r.id1, r.id2) for r in blocking.block(people, RULES[query]).collect()}
    found = [(r.id1, r.id2) for r in blocking.block(people, RULES[query], tile_rows=5).collect()]
    assert len(found) == len(set(found)) and set(found) == full and full


def test_letters_only_rule_out_distant_values(spark):
    words = ["", "A", "ANA", "HANNA", "ANNA", "ÁNA", "A-N A", "JOHANNES", "JOHANNA", "PETER", "12 ELM ST", "21 ELM RD"]
    rows = spark.createDataFrame([(w,) for w in words], "name string").select("name", letters(F.col("name")).alias("set"))
    pairs = rows.alias("a").crossJoin(rows.alias("b"))
    for k in (1, 2, 3):
        may_be_close = letters_within(F.col("a.set"), F.col("b.set"), k)
        assert pairs.where((F.levenshtein("a.name", "b.name") <= k) & ~may_be_close).isEmpty()
        assert pairs.where(~may_be_close).count() > len(words) ** 2 / 3
