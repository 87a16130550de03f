import pytest
from pyspark.sql import functions as F

from kinlink.operators import labels as L
from kinlink.plans import labels as P
from kinlink.plans import labels_sql as Q
from tests.oracle import assert_same, duck

CASES = {
    "sample_counts": Q.SAMPLE_COUNTS,
    "labeled_candidates": Q.LABELED_CANDIDATES,
    "labels_as_of": Q.LABELS_AS_OF,
    "unlabeled_candidates": Q.UNLABELED_CANDIDATES,
    "disputed_predictions": Q.DISPUTED_PREDICTIONS,
    "review_sheet": Q.REVIEW_SHEET,
    "blocker_label_counts": Q.BLOCKER_LABEL_COUNTS,
    "blocker_report": Q.BLOCKER_REPORT,
    "batch_summary": Q.BATCH_SUMMARY,
    "match_metrics": Q.MATCH_METRICS,
    "metrics_by_blocker": Q.METRICS_BY_BLOCKER,
    "evaluate_matches": Q.EVALUATE_MATCHES,
    "run_report": Q.RUN_REPORT,
}


@pytest.mark.parametrize("query", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, folder, query):
    d = request.getfixturevalue(folder)
    assert_same(getattr(P, query)(spark, d), duck(d), CASES[query])


def test_draw_counts_and_membership(spark, odd):
    drawn = P.draw_for_review(spark, odd, k=20, seed=7)
    again = P.draw_for_review(spark, odd, k=20, seed=7)
    assert sorted(drawn.collect()) == sorted(again.collect())
    sampled = spark.read.parquet(f"{odd}/sampled_pairs.parquet")
    labels = spark.read.parquet(f"{odd}/pair_labels.parquet")
    preds = spark.read.parquet(f"{odd}/pair_predictions.parquet")
    q1 = L.unlabeled_candidates(sampled, labels).groupBy("blocker").count()
    q2 = L.disputed_predictions(preds, labels).groupBy("model").count()
    want = {("blocker", r.blocker): min(20, r["count"]) for r in q1.collect()}
    want.update({("model", r.model): min(20, r["count"]) for r in q2.collect()})
    got = {(r.queue, r.name): r["count"] for r in drawn.groupBy("queue", "name").count().collect()}
    assert got == want
    assert drawn.dropDuplicates(["queue", "name", "id1", "id2"]).count() == drawn.count()
    moved = P.draw_for_review(spark, odd, k=20, seed=7)
    assert sorted(moved.collect()) == sorted(drawn.collect())


def test_draw_ignores_partitioning(spark):
    rows = [("q", "n", str(i), str(i + 1)) for i in range(200)]
    df = spark.createDataFrame(rows, "queue string, name string, id1 string, id2 string")
    a = L.draw(df, ["queue", "name"], 5, 3).collect()
    b = L.draw(df.repartition(7), ["queue", "name"], 5, 3).collect()
    assert sorted(a) == sorted(b) and len(a) == 5


def test_latest_label_cutoff_is_strict(spark):
    import datetime as dt

    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    labels = spark.createDataFrame(
        [("b", "1", "2", True, t[0]), ("b", "1", "2", False, t[1]), ("b", "1", "2", True, t[2])],
        "batch string, id1 string, id2 string, valid boolean, ts timestamp_ntz",
    )
    sampled = spark.createDataFrame([("R", "1", "2", t[0])], "blocker string, id1 string, id2 string, ts timestamp_ntz")
    models = spark.createDataFrame(
        [("m", t[2], ["R"], ["b"])], "model string, ts timestamp_ntz, blockers array<string>, batches array<string>"
    )
    got = L.labels_as_of(L.labeled_candidates(sampled, labels), models).collect()
    assert [r.valid for r in got] == [False]
    _ = F
