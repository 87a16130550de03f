"""Streaming jobs: records, label events, new candidate pairs, batch statistics, dispute queues.

Each job reads a folder of Parquet files as a stream, keeps its state in Spark's state store
under a checkpoint folder, and writes exactly once: a restart resumes from the last committed
micro-batch. Jobs run with an available-now trigger, processing all files present in bounded
micro-batches, and can equally run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink import schemas
from kinlink.operators import blocking
from kinlink.operators.labels import OVERRIDE_SUFFIX
from kinlink.operators.records import conflicting_ids
from kinlink.operators.rules import RULES
from kinlink.streaming.upsert import ROWS, batch_writer, before, current, merge_parts, run_to_end, unseen


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "update"):
    q = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_ingest_records(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Upsert records by id as files arrive; an id seen with two different rows is quarantined for good.

    Three tables are kept, with a folder for each micro-batch that is overwritten when it is repeated:
    ``versions`` holds every distinct row once, and ``quarantine`` all rows of conflicting ids with the
    reason. The records table is what ``versions`` holds of other ids. The result does not depend on
    file order or batching. Returns (records, quarantine) as they stand after the stream.
    """
    versions, quarantine = f"{state}/versions", f"{state}/quarantine"
    reasoned = f"{ROWS}, reason string"

    def take_in(df: DataFrame, batch_id: int) -> None:
        merge_parts(spark, versions, ROWS, batch_id)
        merge_parts(spark, quarantine, reasoned, batch_id)
        seen = before(spark, versions, ROWS, batch_id).drop("micro_batch")
        batch_writer(versions)(unseen(df.distinct(), seen, "record_id"), batch_id)
        fresh = spark.read.schema(df.schema).parquet(f"{versions}/micro_batch={batch_id}")
        rows = seen.join(fresh.select("record_id").distinct(), "record_id", "left_semi").select(fresh.columns).union(fresh)
        rows = rows.join(conflicting_ids(rows), "record_id", "left_semi")
        held = before(spark, quarantine, reasoned, batch_id).select(rows.columns)
        rows = unseen(rows.select(fresh.columns), held.select(fresh.columns), "record_id")
        batch_writer(quarantine)(rows.withColumn("reason", F.lit("conflicting_versions")), batch_id)

    raw = _stream(spark, source, schemas.RECORDS, files_per_batch)
    raw = raw.writeStream.option("checkpointLocation", f"{state}/_checkpoint_rows")
    run_to_end(raw.foreachBatch(take_in).trigger(availableNow=True).start())
    held = before(spark, quarantine, reasoned).drop("micro_batch")
    records = before(spark, versions, ROWS).join(held.select("record_id").distinct(), "record_id", "left_anti")
    return records.select(*schemas.RECORD_COLUMNS), held


def stream_label_events(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Keep a de-duplicated event log and the current label of every pair as events stream in.

    The log drops exact repeats across micro-batches (one row per (batch, id1, id2, ts)); the
    current label is the greatest (ts, batch, valid false first) event, so a late event older
    than the stored one never replaces it. Returns (log, current labels).
    """
    events = _stream(spark, source, schemas.LABELS, files_per_batch)
    log = events.dropDuplicates(["batch", "id1", "id2", "ts"])
    q = (
        log.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state}/log")
        .option("checkpointLocation", f"{state}/_checkpoint_log")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    latest = events.groupBy("id1", "id2").agg(
        F.max(F.struct("ts", "batch", (~F.col("valid")).alias("invalid"))).alias("top")
    ).select("id1", "id2", F.col("top.batch").alias("batch"), (~F.col("top.invalid")).alias("valid"),
             F.col("top.ts").alias("ts"))
    _start(latest, f"{state}/current", f"{state}/_checkpoint_current")
    log_rows = spark.read.schema(schemas.LABELS).parquet(f"{state}/log")
    return log_rows, current(spark, f"{state}/current", ["id1", "id2"])


def stream_batch_summary(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Per-batch valid and total distinct events and latest time, kept up to date as events stream in."""
    events = _stream(spark, source, schemas.LABELS, files_per_batch).dropDuplicates(
        ["batch", "id1", "id2", "valid", "ts"])
    summary = events.groupBy("batch").agg(
        F.sum(F.col("valid").cast("long")).alias("valid"),
        F.count(F.lit(1)).alias("total"),
        F.max("ts").alias("latest"),
    )
    _start(summary, f"{state}/summary", f"{state}/_checkpoint_summary")
    return current(spark, f"{state}/summary", ["batch"]).select(
        "batch", F.col("valid").cast("bigint").alias("valid"), F.col("total").cast("bigint").alias("total"), "latest")


def stream_block_new_records(
    spark: SparkSession, source: str, state: str, files_per_batch: int = 1,
    rule: blocking.BlockingRule = RULES["block_ssn_clean"],
) -> DataFrame:
    """Pair each arriving record with all earlier ones under one rule, appending each pair once.

    The rows seen so far are kept as a table, not in a state store, and arriving rows are joined to
    them like any other candidates: a key that very many records share is spread over many tasks.
    Returns all pairs (blocker, id1, id2) found so far.
    """
    seen, found = f"{state}/versions", f"{state}/candidates"
    pairs = "blocker string, id1 string, id2 string"

    def take_in(df: DataFrame, batch_id: int) -> None:
        merge_parts(spark, seen, ROWS, batch_id)
        merge_parts(spark, found, pairs, batch_id)
        earlier = before(spark, seen, ROWS, batch_id).drop("micro_batch")
        batch_writer(seen)(unseen(df.distinct(), earlier, "record_id"), batch_id)
        fresh = spark.read.schema(df.schema).parquet(f"{seen}/micro_batch={batch_id}")
        new = blocking.touched_pairs(earlier.union(fresh), [rule], fresh)
        known = before(spark, found, pairs, batch_id)
        batch_writer(found)(new.join(known, ["blocker", "id1", "id2"], "left_anti"), batch_id)

    raw = _stream(spark, source, schemas.RECORDS, files_per_batch)
    raw = raw.writeStream.option("checkpointLocation", f"{state}/_checkpoint_candidates")
    run_to_end(raw.foreachBatch(take_in).trigger(availableNow=True).start())
    return before(spark, found, pairs).drop("micro_batch")


def stream_dispute_queue(
    spark: SparkSession, predictions_source: str, labels_source: str, state: str, files_per_batch: int = 1
) -> DataFrame:
    """Each model's disputed predictions, kept as predictions and override labels stream in.

    Both streams are merged into one stream of (model, id1, id2) events; the state per key holds
    the disputed prediction (if any) and whether an override label has been seen. A key leaves
    the queue once an override arrives, whichever came first.
    """
    preds = _stream(spark, predictions_source, schemas.PREDICTIONS, files_per_batch).where(
        F.col("label") != F.col("prediction")
    ).select("model", "id1", "id2", F.struct("label", "prediction", "ts").alias("disputed"),
             F.lit(False).alias("override"))
    n = len(OVERRIDE_SUFFIX)
    overrides = _stream(spark, labels_source, schemas.LABELS, files_per_batch).where(
        F.col("batch").endswith(OVERRIDE_SUFFIX)
    ).select(F.expr(f"substring(batch, 1, length(batch) - {n})").alias("model"), "id1", "id2",
             F.lit(None).cast("struct<label:double,prediction:double,ts:timestamp_ntz>").alias("disputed"),
             F.lit(True).alias("override"))
    per_key = preds.unionByName(overrides).groupBy("model", "id1", "id2").agg(
        F.max("disputed").alias("disputed"), F.max("override").alias("overridden"))
    _start(per_key, f"{state}/queue", f"{state}/_checkpoint_queue")
    now = current(spark, f"{state}/queue", ["model", "id1", "id2"])
    return now.where(F.col("disputed").isNotNull() & ~F.col("overridden")).select(
        "model", "id1", "id2", "disputed.label", "disputed.prediction", "disputed.ts")
