"""The label history: joining labels to sampled pairs, picking current labels, review queues.

Label events are append-only; the current label of a pair is its latest event. Events are
compared by time, then batch name, then ``valid`` false before true, so the choice never
depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.schemas import RECORD_COLUMNS

OVERRIDE_SUFFIX = "Override"


def label_order() -> list[Column]:
    """Latest event first: greatest ts, then greatest batch, then valid false before true."""
    return [F.col("ts").desc(), F.col("batch").desc(), F.col("valid").asc()]


def distinct_events(labels: DataFrame) -> DataFrame:
    """The label log with exact repeated events counted once."""
    return labels.select("batch", "id1", "id2", "valid", "ts").distinct()


def labeled_candidates(sampled: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per sampled row and distinct label event of the same (id1, id2)."""
    events = distinct_events(labels)
    return sampled.select("blocker", "id1", "id2").join(events, ["id1", "id2"], "inner").select(
        "blocker", "id1", "id2", "batch", "valid", "ts"
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """The current label of every pair over the whole log: (id1, id2, batch, valid, ts)."""
    w = Window.partitionBy("id1", "id2").orderBy(*label_order())
    return (
        distinct_events(labels)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .select("id1", "id2", "batch", "valid", "ts")
    )


def labels_as_of(labeled: DataFrame, models: DataFrame) -> DataFrame:
    """Per model settings row: the latest label per pair among its rules and batches before its cutoff.

    ``models`` holds (model, ts, blockers, batches); one row per trained model, joined by its
    exploded rule and batch lists. Filtering comes first, then the latest
    event per (model, id1, id2), ties broken by the smallest blocker.
    """
    settings = models.select(
        "model",
        F.col("ts").alias("cutoff"),
        F.explode("blockers").alias("blocker"),
        "batches",
    ).select("model", "cutoff", "blocker", F.explode("batches").alias("batch"))
    rows = labeled.join(settings, ["blocker", "batch"], "inner").where(
        F.col("ts") < F.col("cutoff")
    )
    w = Window.partitionBy("model", "id1", "id2").orderBy(*label_order(), F.col("blocker").asc())
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("model", "blocker", "id1", "id2", "batch", "valid", "ts")
    )


def unlabeled_candidates(sampled: DataFrame, labels: DataFrame) -> DataFrame:
    """Sampled rows whose pair has no label event in any batch: the labelling queue."""
    labelled = labels.select("id1", "id2")
    return sampled.select("blocker", "id1", "id2", "ts").join(labelled, ["id1", "id2"], "left_anti").select(
        "blocker", "id1", "id2", "ts"
    )


def override_keys(labels: DataFrame) -> DataFrame:
    """(model, id1, id2) of every event in a model's override batch ('<model>Override')."""
    n = len(OVERRIDE_SUFFIX)
    return labels.where(F.col("batch").endswith(OVERRIDE_SUFFIX)).select(
        F.expr(f"substring(batch, 1, length(batch) - {n})").alias("model"), "id1", "id2"
    )


def disputed_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions that disagree with their label and have had no second look in the override batch."""
    disputed = predictions.where(F.col("label") != F.col("prediction"))
    return disputed.join(override_keys(labels), ["model", "id1", "id2"], "left_anti").select(
        "model", "id1", "id2", "label", "prediction", "ts"
    )


def pair_hash(purpose: str, seed: int, *cols: str) -> Column:
    """A number in [0, 1) from the pair's ids: a seeded draw that does not depend on partitioning."""
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[F.col(c) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)


def draw(queue: DataFrame, group_cols: list[str], k: int, seed: int, purpose: str = "review") -> DataFrame:
    """Up to ``k`` uniformly drawn rows per group: the k smallest seeded hashes.

    A rank filter over a window lets Spark keep at most ``k`` rows per group in each task
    before the shuffle, so even a very large queue sends only ``k`` rows per task.
    """
    h = pair_hash(purpose, seed, *group_cols, "id1", "id2")
    w = Window.partitionBy(*group_cols).orderBy(F.col("_h"), F.col("id1"), F.col("id2"))
    return (
        queue.withColumn("_h", h)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_h", "_rank")
    )


def draw_for_review(sampled: DataFrame, labels: DataFrame, predictions: DataFrame, k: int = 20, seed: int = 1234) -> DataFrame:
    """Up to k random pairs from each rule's labelling queue and each model's dispute queue."""
    rules = unlabeled_candidates(sampled, labels).select(
        F.lit("blocker").alias("queue"), F.col("blocker").alias("name"), "id1", "id2"
    )
    models = disputed_predictions(predictions, labels).select(
        F.lit("model").alias("queue"), F.col("model").alias("name"), "id1", "id2"
    )
    return draw(rules.unionByName(models), ["queue", "name"], k, seed)


def attach_records(pairs: DataFrame, records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds both records to each pair as structs ``a`` and ``b``; pairs with an unknown id drop out.

    ``records`` should hold distinct rows; an id with several versions gives one row per
    combination of versions. ``keep`` limits the record columns carried (default: all).
    """
    cols = [c for c in RECORD_COLUMNS if c != "record_id" and (keep is None or c in keep)]
    side = records.select("record_id", F.struct(*cols).alias("rec"))
    a = side.select(F.col("record_id").alias("id1"), F.col("rec").alias("a"))
    b = side.select(F.col("record_id").alias("id2"), F.col("rec").alias("b"))
    return pairs.join(a, "id1", "inner").join(b, "id2", "inner")


def review_sheet(disputed: DataFrame, records: DataFrame) -> DataFrame:
    """Both records of each disputed pair side by side: one row per pair and field."""
    pairs = disputed.select("model", "id1", "id2")
    # Only the records of disputed pairs are needed; one DataFrame under two aliases lets both
    # joins reuse one shuffle of them.
    ids = pairs.select(F.col("id1").alias("record_id")).unionByName(pairs.select(F.col("id2").alias("record_id")))
    wanted = records.join(ids.distinct(), "record_id", "left_semi")
    both = pairs.join(wanted.alias("a"), F.col("id1") == F.col("a.record_id")).join(
        wanted.alias("b"), F.col("id2") == F.col("b.record_id")
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(f"a.{c}").alias("value1"), F.col(f"b.{c}").alias("value2"))
            for c in RECORD_COLUMNS
        ]
    )
    return both.select("model", "id1", "id2", F.inline(cells))


def new_label_events(log: DataFrame, decisions: DataFrame, batch: str) -> DataFrame:
    """Decisions (id1, id2, valid, ts) as new events of ``batch`` not yet in the log.

    The pair's ids are put in text order; an event whose (batch, id1, id2, ts) is already in the
    log is skipped, and repeated decisions count once.
    """
    events = decisions.select(
        F.lit(batch).alias("batch"),
        F.least("id1", "id2").alias("id1"),
        F.greatest("id1", "id2").alias("id2"),
        F.col("valid").cast("boolean").alias("valid"),
        F.col("ts"),
    ).dropDuplicates(["batch", "id1", "id2", "ts"])
    return events.join(log.select("batch", "id1", "id2", "ts"), ["batch", "id1", "id2", "ts"], "left_anti").select(
        "batch", "id1", "id2", "valid", "ts"
    )
