"""Find training documents that contain benchmark passages, even with some words replaced.

Seeds: every four neighbouring words are hashed, on both sides, and the hashes joined. Each hit fixes
how document and passage lie on each other; there all words of the passage are compared one by one,
and the stretches in which most agree are reported.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# This share of an overlap's words must agree, and at least this many words (or this share of a
# shorter passage).
AGREEING = 0.8
LEAST_WORDS = 16
# Passages of fewer words are too common to tell anything.
SHORTEST = 11
# Places of a frame whose words count. One of five words may be replaced, so 13 agreeing words or more
# always hold four in a row. Fewer, as in short passages, may also fall into runs of three with one
# word between them. So no overlap is missed.
MASKS = ("1111", "1110111")
# Passages whose hashes are sent to all machines at once; more passages take more rounds.
HASHES_PER_ROUND = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _frames(texts: DataFrame) -> DataFrame:
    """A row per mask and place of a text: place, mask, seed (hash of the words that count)."""
    last = F.size("words") - len(MASKS[0])
    texts = texts.where(last >= 0).withColumn("place", F.explode(F.sequence(F.lit(0), last)))
    seeds = []
    for k, mask in enumerate(MASKS):
        counted = [F.get("words", F.col("place") + i) for i, c in enumerate(mask) if c == "1"]
        seeds += [F.lit(k), F.when(F.col("place") + len(mask) <= F.size("words"), F.xxhash64(*counted))]
    return texts.select("*", F.stack(F.lit(len(MASKS)), *seeds).alias("mask", "seed"))


def _stretches(at: Column, least: Column) -> Column:
    """Stretches of an alignment in which enough words agree, from the left, each as long as possible.

    ``at`` has the places of the agreeing words, ``least`` of them or more. A stretch is given by the
    indexes of its first and last agreeing word.
    """

    def longest(first: Column) -> Column:
        def agrees(last: Column) -> Column:
            return last - first + 1 >= (F.get(at, last) - F.get(at, first) + 1) * AGREEING

        return F.array_max(F.filter(F.sequence(first + least - 1, F.size(at) - 1), agrees))

    def extend(done: Column, first: Column) -> Column:
        found = F.array(F.struct(first.alias("first"), longest(first).alias("last")))
        found = F.filter(found, lambda stretch: stretch["last"].isNotNull())
        reached = F.get(done, F.size(done) - 1)["last"]
        return F.when(first <= reached, done).otherwise(F.concat(done, found))

    none = F.array().cast("array<struct<first: int, last: int>>")
    return F.aggregate(F.sequence(F.lit(0), F.size(at) - least), none, extend)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark passage, as a whole or in large part.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Words are runs of letters and digits in lower case. Returns doc_id, item_id,
    first_word (the place of the overlap in the document), n_words (its length) and n_equal.
    Null or empty texts, and passages of fewer than SHORTEST words, overlap with nothing. Rows that
    repeat give the same overlap once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", _words(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= SHORTEST).distinct()
    seeds = _frames(items).where("seed IS NOT NULL").select(
        "item_id",
        F.col("place").alias("item_place"),
        "mask",
        "seed",
        F.size("words").alias("item_words"),
        F.get("words", F.col("place") - 1).alias("item_before"),
    )
    rounds = max(1, -(-seeds.count() // HASHES_PER_ROUND))
    windows = _frames(docs)
    share = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    start = F.col("place") - F.col("item_place")
    # The document's words that lie on the passage, from the first that exists.
    beside = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_words") + F.least(start, F.lit(0)))
    # Of the hits in a run of agreeing words the first is enough.
    inside = F.coalesce(F.get("words", F.col("place") - 1) == F.col("item_before"), F.lit(False))
    found = None
    for k in range(rounds):
        # Each round's share of the passages is bounded, so it can go to every machine.
        hits = windows.join(F.broadcast(seeds.where(share == k)), ["mask", "seed"]).where(~inside)
        hits = hits.select("doc_id", "item_id", start.alias("start"), beside.alias("beside"))
        hits = hits.join(F.broadcast(items.where(share == k)), "item_id")
        found = hits if found is None else found.union(hits)
    theirs = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("beside"))
    same = F.zip_with("beside", theirs, lambda a, b: a == b)
    laid = found.select(
        "doc_id",
        "item_id",
        F.greatest("start", F.lit(0)).alias("from"),
        F.array_compact(F.transform(same, lambda agrees, k: F.when(agrees, k))).alias("at"),
        F.least(F.lit(LEAST_WORDS), F.ceil(F.size("words") * AGREEING)).cast("int").alias("least"),
    )
    laid = laid.where(F.size("at") >= F.col("least"))
    laid = laid.withColumn("stretch", F.explode(_stretches(F.col("at"), F.col("least"))))
    first, last = F.get("at", F.col("stretch.first")), F.get("at", F.col("stretch.last"))
    return laid.select(
        "doc_id",
        "item_id",
        (F.col("from") + first).alias("first_word"),
        (last - first + 1).alias("n_words"),
        (F.col("stretch.last") - F.col("stretch.first") + 1).alias("n_equal"),
    ).distinct()


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for the passages of the benchmark."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return benchmark_overlaps(docs, benchmark)
