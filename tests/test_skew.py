"""Blocking under skew, checked against a brute-force pass over all pairs in Python."""

import itertools
import random

import pytest

from kinlink.operators import blocking
from kinlink.operators.rules import RULES
from kinlink.schemas import RECORD_COLUMNS


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _lev_ok(a, b, k):
    return a is None or b is None or _lev(a, b) <= k


def _clean_ssn(s):
    if s is None:
        return None
    x = s.replace("-", "")
    if len(set(x)) < 2 or x == "123456789":
        return None
    return x


def _rows():
    # Made-up person rows for the test: one SSN shared by about a third of them, a group of
    # exact copies of one row, NULLs, empty strings and placeholder values.
    rnd = random.Random(5)
    names = ["ANA", "ANNA", "BO", "BOB", "CY", None, ""]
    dobs = ["1/2/1980", "1/2/1981", "2/2/1980", None, ""]
    rows = []
    for i in range(300):
        ssn = "900-11-2222" if i % 3 == 0 else rnd.choice(["900112222", "999-99-9999", "", None, f"9{i:08d}"])
        rows.append({"record_id": str(i), "first_name": rnd.choice(names), "last_name": rnd.choice(names),
                     "dob": rnd.choice(dobs), "ssn": ssn})
    rows += [dict(rows[0]) for _ in range(40)]
    rows.append({"record_id": "3", "first_name": "ZED", "last_name": "ZED", "dob": "1/2/1980", "ssn": "900-11-2222"})
    return rows


def _brute(rows, key, pred):
    out = set()
    for x, y in itertools.permutations(rows, 2):
        kx, ky = key(x), key(y)
        if kx is None or ky is None or kx != ky or not x["record_id"] < y["record_id"]:
            continue
        if pred(x, y):
            out.add((x["record_id"], y["record_id"]))
    return out


CASES = {
    "block_ssn_clean": (lambda r: _clean_ssn(r.get("ssn")), lambda x, y: True),
    "block_dob_filtered2": (
        lambda r: r.get("dob"),
        lambda x, y: all(_lev_ok(x.get(f), y.get(f), 3) for f in ("first_name", "last_name", "ssn")),
    ),
}


@pytest.mark.parametrize("query", sorted(CASES))
@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_skewed_block_equals_brute_force(spark, query, tile_rows):
    rows = _rows()
    df = spark.createDataFrame(
        [tuple(r.get(c) for c in RECORD_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    )
    got = {(r.id1, r.id2) for r in blocking.block(df, RULES[query], tile_rows=tile_rows).collect()}
    key, pred = CASES[query]
    assert got == _brute(rows, key, pred)
    assert blocking.block(df, RULES[query], tile_rows=tile_rows).count() == len(got)
