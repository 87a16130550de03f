import pytest

from kinlink.operators import records as R
from kinlink.plans import records as P
from kinlink.plans import records_sql as Q
from tests.oracle import assert_same, duck

CASES = {
    "standardize_records": Q.STANDARDIZE_RECORDS,
    "record_phones": Q.RECORD_PHONES,
    "record_name_tokens": Q.RECORD_NAME_TOKENS,
    "phonetic_codes": Q.PHONETIC_CODES,
    "mrn_buckets": Q.MRN_BUCKETS,
    "record_id_conflicts": Q.RECORD_ID_CONFLICTS,
}


@pytest.mark.parametrize("query", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder, query):
    d = request.getfixturevalue(folder)
    assert_same(getattr(P, query)(spark, d), duck(d), CASES[query])


def _one(spark, **fields):
    from kinlink.schemas import RECORD_COLUMNS

    row = tuple(fields.get(c) for c in RECORD_COLUMNS)
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in RECORD_COLUMNS))


def test_edge_values(spark):
    df = _one(spark, record_id="1", ssn="999-99-9999", phone="012-345-6789", email="@", address1="homeless",
              middle_name="", gender=None, dob="1980-01-02")
    r = R.standardize(df).collect()[0]
    assert r.ssn_clean is None and r.phone_clean is None and r.email_clean is None
    assert r.address1_clean == "homeless" and r.middle_initial == "" and r.gender_initial is None
    assert r.birth_year is None


def test_phonetic_examples(spark):
    from pyspark.sql import functions as F

    from kinlink.functions.standardize import phonetic_code

    names = ["SMITH", "SMYTHE", "LLOYD", "smith", " ANA", "ÉMILE", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(phonetic_code(F.col("n")).alias("c")).collect()]
    assert got == ["S38060", "S38060", "L706", "S38060", "", "", None]


def test_phone_pieces_example(spark):
    df = _one(spark, record_id="1", phone="555-010-0001^^000-000-0000", phone2="5550100001")
    assert [r.phone for r in R.record_phones(df).collect()] == ["5550100001"]


def test_tokens_example(spark):
    df = _one(spark, record_id="1", first_name="MARY ANN", last_name="LEE", alias_name="MAY  LEE")
    assert {r.token for r in R.record_name_tokens(df).collect()} == {"MARY ANN", "LEE", "MAY"}


def test_mrn_examples(spark):
    from pyspark.sql import functions as F

    for mrn, expected in [("0", [-1, 0, 1]), ("14999", [1, 2, 3]), ("0012345", [1, 2, 3]), ("M12345", [])]:
        df = _one(spark, record_id="1", mrn=mrn)
        got = sorted(r.bucket for r in R.mrn_buckets(df).collect())
        assert got == expected
    _ = F


def test_long_numbers_and_line_ends(spark):
    """Made-up numbers: the longest usable one, and values that end in a line break."""
    from pyspark.sql import functions as F

    from kinlink.functions.standardize import clean_ssn, mrn_buckets

    df = spark.createDataFrame([("999999999999999999",), ("123\n",), ("000-00-0000\n",)], "x string")
    got = df.select(mrn_buckets(F.col("x")).alias("m"), clean_ssn(F.col("x")).alias("s")).collect()
    assert got[0]["m"] == [199999999999998, 199999999999999, 200000000000000]
    assert got[1]["m"] is None
    assert got[2]["s"] == "000000000\n"
