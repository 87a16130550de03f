"""Find documents whose texts are the same but for white space, with an index that stays current.

Every document is reduced to a digest. Digests are dealt out to shards by their leading digits,
and each shard keeps a cuckoo index of its live digests: most documents are new, and the index
tells so from a fingerprint alone. The index can be stored, and later batches of documents
added to it or withdrawn from it.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm.cuckoo import CuckooIndex
from kinlink.sources.staging import stage

DIGESTS_PER_SHARD = 200_000
# Copies of one text are summed up in this many parts before its shard sees them.
SPLITS = 32
INDEX = "shard long, digest string, copies long"


def digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", ""), 256)


def _shard(shards: int) -> Column:
    return F.pmod(F.conv(F.substring("digest", 1, 12), 16, 10).cast("long"), F.lit(shards))


def same_texts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256 (see ``digest``).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Of equal texts the longest
    (with its white space) stays, then the one with the smallest doc_id; keep_id names it.
    Null and empty texts are equal. If a row comes twice, both are marked alike.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).alias("length")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), length, digest(F.col("text")).alias("digest"))
    texts = stage(texts, "digests")
    shards = max(1, -(-texts.count() // DIGESTS_PER_SHARD))

    split = F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS))
    best = F.max(F.struct("length", -F.col("doc_id"))).alias("best")
    parts = texts.groupBy("digest", split.alias("split")).agg(F.count("*").alias("copies"), best)
    parts = parts.select(
        _shard(shards).alias("shard"), "digest", "copies", "best.length", (-F.col("best.col2")).alias("doc_id")
    )

    def index(table: pa.Table) -> pa.Table:
        """Groups of at least two: a digest that the index has already met is a copy."""
        live, groups = CuckooIndex(table.num_rows // 3), {}
        rows = [table[c].to_pylist() for c in ("digest", "copies", "length", "doc_id")]
        for found, copies, size, doc_id in zip(*rows, strict=True):
            if live.add(found) and copies == 1:
                continue
            groups.setdefault(found, [])
        for found, copies, size, doc_id in zip(*rows, strict=True):
            if found in groups:
                groups[found].append((size, -doc_id, copies))
        columns = {
            "digest": pa.array(groups, pa.string()),
            "keep_id": pa.array([-max(g)[1] for g in groups.values()], pa.int64()),
            "group_size": pa.array([sum(p[2] for p in g) for g in groups.values()], pa.int64()),
        }
        return pa.table(columns)

    copies = parts.groupBy("shard").applyInArrow(index, "digest string, keep_id long, group_size long")
    marked = texts.join(copies, "digest", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return marked.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def update_index(index: DataFrame, added: DataFrame, withdrawn: DataFrame, shards: int) -> DataFrame:
    """The live digests after documents came and went: shard, digest and number of copies.

    ``index`` is an earlier result with the same ``shards``, or an empty table with the schema
    INDEX; the others have ``text``. A digest leaves when its last copy is withdrawn; withdrawing
    a text that is not live changes nothing.
    """
    changes = [
        docs.select(digest(F.col("text")).alias("digest"), F.lit(step).cast("long").alias("step"))
        for docs, step in ((added, 1), (withdrawn, -1))
    ]
    changes = changes[0].union(changes[1]).groupBy("digest").agg(F.sum("step").alias("step"))
    changes = changes.select(_shard(shards).alias("shard"), "digest", "step")

    def apply(key: tuple[pa.Scalar], old: pa.Table, new: pa.Table) -> pa.Table:
        live = CuckooIndex(old.num_rows // 3)
        copies = dict(zip(old["digest"].to_pylist(), old["copies"].to_pylist(), strict=True))
        for found in copies:
            live.add(found)
        for found, step in zip(new["digest"].to_pylist(), new["step"].to_pylist(), strict=True):
            left = step + (copies[found] if found in live else 0)
            if left > 0:
                live.add(found)
                copies[found] = left
            else:
                live.remove(found)
        kept = live.live()
        columns = [pa.array([key[0].as_py()] * len(kept), pa.int64()), pa.array(kept, pa.string())]
        columns += [pa.array([copies[d] for d in kept], pa.int64())]
        return pa.table(columns, names=["shard", "digest", "copies"])

    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(apply, INDEX)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose texts are equal but for white space, and say which one stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return same_texts(docs)
