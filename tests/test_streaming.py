"""Streams resumed from their checkpoint end where one pass over all files ends."""

import os

from pyspark.sql import functions as F

from kinlink.operators import blocking, labels as L
from kinlink.operators.rules import RULES
from kinlink.streaming import jobs as S


def _same(a, b):
    a = a.select(*b.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _two_deliveries(df, src):
    first = df.where(F.xxhash64(*df.columns) % 2 == 0)
    second = df.where(F.xxhash64(*df.columns) % 2 != 0)
    first.repartition(3).write.mode("append").parquet(src)
    return second


def test_new_pairs_resume_after_restart(spark, odd, scratch):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    recs = spark.read.parquet(os.path.join(odd, "patients.parquet"))
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    rest = _two_deliveries(recs, src)
    S.stream_block_new_records(spark, src, state)
    rest.repartition(2).write.mode("append").parquet(src)
    got = S.stream_block_new_records(spark, src, state)
    assert _same(got, blocking.block(recs, RULES["block_ssn_clean"]))


def test_label_log_resumes_after_restart(spark, odd, scratch):
    events = spark.read.parquet(os.path.join(odd, "pair_labels.parquet"))
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    rest = _two_deliveries(events, src)
    S.stream_label_events(spark, src, state)
    rest.repartition(2).write.mode("append").parquet(src)
    log, current = S.stream_label_events(spark, src, state)
    assert _same(current, L.latest_labels(events))
    assert log.count() == events.dropDuplicates(["batch", "id1", "id2", "ts"]).count()


def test_ingest_resumes_and_quarantines_late_conflicts(spark, odd, scratch):
    from kinlink.operators.records import accepted_and_quarantined

    recs = spark.read.parquet(os.path.join(odd, "patients.parquet"))
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    rest = _two_deliveries(recs, src)
    S.stream_ingest_records(spark, src, state)
    rest.repartition(2).write.mode("append").parquet(src)
    got, quarantined = S.stream_ingest_records(spark, src, state)
    want, ids = accepted_and_quarantined(recs)
    assert _same(got, want)
    assert not ids.isEmpty() and _same(quarantined, recs.distinct().join(ids, "record_id"))


def test_dispute_queue_resumes_with_overrides_in_any_order(spark, odd, scratch):
    preds = spark.read.parquet(os.path.join(odd, "pair_predictions.parquet"))
    events = spark.read.parquet(os.path.join(odd, "pair_labels.parquet"))
    p_src, l_src = os.path.join(scratch, "preds"), os.path.join(scratch, "labels")
    state = os.path.join(scratch, "state")
    rest_p = _two_deliveries(preds, p_src)
    rest_l = _two_deliveries(events, l_src)
    S.stream_dispute_queue(spark, p_src, l_src, state)
    rest_p.repartition(2).write.mode("append").parquet(p_src)
    rest_l.repartition(2).write.mode("append").parquet(l_src)
    got = S.stream_dispute_queue(spark, p_src, l_src, state)
    assert _same(got, L.disputed_predictions(preds, events))
