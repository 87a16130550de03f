import pytest
from pyspark.sql import functions as F

from kinlink.operators import blocking
from kinlink.operators.rules import RULES
from kinlink.plans import candidates
from kinlink.plans.candidates_sql import BLOCK_SIZE_PROFILE, RULE_SQL, UNION_CANDIDATES
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("query", sorted(RULE_SQL))
def test_rule_matches_sql(spark, sf001, query):
    assert_same(getattr(candidates, query)(spark, sf001), duck(sf001), RULE_SQL[query])


def test_union_matches_sql(spark, sf0001):
    assert_same(candidates.union_candidates(spark, sf0001), duck(sf0001), UNION_CANDIDATES)


@pytest.mark.parametrize("query", ["block_maiden", "block_phone_clean_split", "block_dob_filtered", "block_first_mrn"])
def test_tiles_give_the_same_pairs(spark, odd, query):
    recs = spark.read.parquet(f"{odd}/patients.parquet")
    plain = blocking.block(recs, RULES[query])
    tiled = blocking.block(recs, RULES[query], tile_rows=2)
    assert tiled.count() == plain.count()
    assert plain.exceptAll(tiled).count() == 0


def _recs(spark, rows):
    cols = ["record_id", "first_name", "last_name", "dob", "ssn", "mrn", "address1", "alias_name"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))


def test_ids_ordered_as_text(spark):
    recs = _recs(spark, [{"record_id": "9", "ssn": "900-12-3456"}, {"record_id": "10", "ssn": "900-12-3456"}])
    rows = blocking.block(recs, RULES["block_ssn_clean"]).collect()
    assert [(r.id1, r.id2) for r in rows] == [("10", "9")]


def test_mrn_band_reaches_two_buckets(spark):
    recs = _recs(
        spark,
        [
            {"record_id": "1", "first_name": "ANA", "mrn": "0"},
            {"record_id": "2", "first_name": "ANA", "mrn": "14999"},
            {"record_id": "3", "first_name": "BO", "mrn": "4999"},
            {"record_id": "4", "first_name": "BO", "mrn": "15000"},
        ],
    )
    pairs = {(r.id1, r.id2) for r in blocking.block(recs, RULES["block_first_mrn"]).collect()}
    assert pairs == {("1", "2")}


def test_dob_filters_on_missing_fields(spark):
    recs = _recs(spark, [{"record_id": "1", "dob": "1/2/1980"}, {"record_id": "2", "dob": "1/2/1980"}])
    assert blocking.block(recs, RULES["block_dob_filtered"]).count() == 0
    assert blocking.block(recs, RULES["block_dob_filtered2"]).count() == 1


def test_name_dob_needs_different_names(spark):
    recs = _recs(
        spark,
        [
            {"record_id": "1", "first_name": "ANA", "last_name": "LEE", "dob": "1/2/1980"},
            {"record_id": "2", "first_name": "LEE", "last_name": "ANA", "dob": "1/2/1980"},
            {"record_id": "3", "first_name": "BO", "last_name": "LEE", "dob": "1/2/1980"},
        ],
    )
    pairs = {(r.id1, r.id2) for r in blocking.block(recs, RULES["block_name_dob"]).collect()}
    assert pairs == {("1", "2"), ("2", "3")}


def test_identical_names_do_not_pair_phonetically(spark):
    recs = _recs(
        spark,
        [{"record_id": "1", "first_name": "ANA", "last_name": "SMITH"}, {"record_id": "2", "first_name": "ANA", "last_name": "SMITH"}],
    )
    assert blocking.block(recs, RULES["block_phonetic_name"]).count() == 0


def test_pairs_of_a_plain_key_are_distinct_without_comparing_them(spark):
    # Made-up records: 1 and 2 share two keys, 3 has one of them, and one row stands twice.
    rows = [(i, k) for i in ("1", "2") for k in ("A", "B")] + [("3", "A"), ("3", "A"), ("4", "B"), ("5", None)]
    recs = spark.createDataFrame(rows, "record_id string, mothers_maiden_name string")
    found = blocking.block(recs, RULES["block_maiden"])
    pairs = sorted((r.id1, r.id2) for r in found.collect())
    assert pairs == [("1", "2"), ("1", "3"), ("1", "4"), ("2", "3"), ("2", "4")]
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_union_gives_pairs_of_common_keys_without_comparing_them(spark):
    # Made-up records: 1 and 2 share every key, 3 and 4 only one, 5 has two versions, and one row stands twice.
    rows = [("1", "A", "x", "p"), ("2", "A", "x", "p"), ("3", "A", None, "q"), ("3", "A", None, "q"), ("4", None, "x", "q"),
            ("5", "A", "y", None), ("5", "B", "x", "p")]
    recs = spark.createDataFrame(rows, "record_id string, mothers_maiden_name string, ssn string, email string")
    rules = [RULES[q] for q in ("block_maiden", "block_ssn", "block_email")]
    for carried in (3, 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(blocking, "CARRIED_KEYS", carried)
            found = blocking.union_candidates(recs, rules)
        pairs = sorted((r.id1, r.id2) for r in found.collect())
        assert pairs == [("1", "2"), ("1", "3"), ("1", "4"), ("1", "5"), ("2", "3"), ("2", "4"), ("2", "5"), ("3", "4"),
                         ("3", "5"), ("4", "5")]
        assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_no_nested_loop_join(spark, sf0001):
    plan = candidates.block_dob_filtered(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_subset_laws(spark, sf001):
    def pairs(q):
        return getattr(candidates, q)(spark, sf001).select("id1", "id2")

    assert pairs("block_maiden_filtered2").exceptAll(pairs("block_maiden_filtered")).count() == 0
    assert pairs("block_maiden_filtered").exceptAll(pairs("block_maiden")).count() == 0
    assert pairs("block_first_mrn_filtered").exceptAll(pairs("block_first_mrn")).count() == 0
    assert pairs("block_last_first_filtered").exceptAll(pairs("block_last_first")).count() == 0


def test_profile_bounds_output(spark, sf001):
    prof = {r.blocker: r for r in candidates.block_size_profile(spark, sf001).collect()}
    assert len(prof) == 28
    for q, rule in RULES.items():
        n = getattr(candidates, q)(spark, sf001).count()
        assert n <= prof[rule.name].pair_bound or rule.keys is not None
    assert prof["SSN"].largest >= 1
    _ = F


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_profile_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(candidates.block_size_profile(spark, d), duck(d), BLOCK_SIZE_PROFILE)


def test_tagged_pairs_equal_each_rule(spark, odd):
    recs = spark.read.parquet(f"{odd}/patients.parquet")
    rules = list(RULES.values())
    tagged = blocking.tagged_pairs(recs, rules)
    each = blocking.block(recs, rules[0])
    for r in rules[1:]:
        each = each.unionByName(blocking.block(recs, r))
    assert tagged.count() == each.count()
    assert tagged.exceptAll(each).isEmpty() and each.exceptAll(tagged).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_custom_rule_matches_sql(spark, request, folder):
    from kinlink.plans import custom

    d = request.getfixturevalue(folder)
    assert_same(custom.block_custom(spark, d), duck(d), custom.BLOCK_CUSTOM_SQL)


def test_custom_rule_on_any_id_column(spark):
    from kinlink.plans.custom import AREA_YEAR_FIRST

    df = spark.createDataFrame(
        [("a", "ANA", "LEE", "10001", "1/2/1980"), ("b", "ANNA", "LEE", "10001-0001", "3/4/1990"),
         ("c", "BO", "LEE", "10001", "1/2/1980"), ("d", None, "LEE", "10001", "1/2/1980")],
        "person string, first_name string, last_name string, zip string, dob string",
    )
    pairs = {(r.id1, r.id2) for r in blocking.block(df, AREA_YEAR_FIRST, id_col="person").collect()}
    assert pairs == {("a", "b")}


def test_touched_pairs_are_those_of_a_full_run(spark, odd):
    recs = spark.read.parquet(f"{odd}/patients.parquet")
    touched = recs.where("record_id LIKE '%7__'").select("record_id")
    rules = list(RULES.values())
    full = blocking.tagged_pairs(recs, rules).where("id1 LIKE '%7__' OR id2 LIKE '%7__'")
    for tile_rows in (blocking.TILE_ROWS, 3):
        got = blocking.touched_pairs(recs, rules, touched, tile_rows=tile_rows)
        assert got.count() == full.count() > 0
        assert full.exceptAll(got).isEmpty()


def test_tagged_pairs_that_come_up_once_are_not_shuffled(spark, odd):
    recs = spark.read.parquet(f"{odd}/patients.parquet").dropDuplicates(["record_id"])
    tagged = blocking.tagged_pairs(recs, [RULES["block_maiden"], RULES["block_ssn"]])
    written = spark.sparkContext._jvm.PythonSQLUtils.explainString(tagged._jdf.queryExecution(), "simple")
    # Of the two parts, only the pairs that may come up again are grouped by the ids of both sides.
    assert len([line for line in written.splitlines() if "Exchange hashpartitioning(blocker" in line]) == 1


def test_overlap_shuffles_only_pairs_that_share_several_keys(spark):
    # Made-up records: 1 and 2 share everything, 3 only a name with them, and 4 has two versions.
    rows = [("1", "A", "x", "5-6"), ("2", "A", "x", "5-6"), ("3", "A", None, None), ("4", "A", "y", None), ("4", "B", "x", "5-6")]
    recs = spark.createDataFrame(rows, "record_id string, mothers_maiden_name string, ssn string, phone string")
    recs = recs.withColumn("phone2", F.col("phone"))
    rules = [RULES[q] for q in ("block_maiden", "block_ssn", "block_phone_clean_split")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocking, "CARRIED_KEYS", 1)
        found = blocking._rule_sets(recs, rules, "record_id", 2)
    names = ("MothersMaidenName", "PhoneCleanSplit", "SSN")
    assert {tuple(r.met): r.n for r in found.collect()} == {names: 3, names[:1]: 3}
    # Of the three counts of rule sets, one is taken of pairs that were never grouped by their ids.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    counted = plan[plan.index("Union") :].split("Aggregate [met_0")
    assert "Join" in counted[1] and "Aggregate [id1" not in counted[1] and "Aggregate [id1" in counted[2]
