"""Turn logged conversations into chat transcripts, once each.

Chat logs often store a conversation again after every turn, so most entries are the beginning of a
longer one. A rolling hash over the turns identifies every beginning; conversations whose whole
content begins another one are dropped before anything is rendered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Turns numbered together and rendered into one row; longer conversations take several rows.
BLOCK_TURNS = 256


def _numbered(turns: DataFrame) -> DataFrame:
    """Give each turn its place in its conversation, and the hash of all turns up to it.

    Both are sums over blocks of turn numbers first, and then within a block, so that a very long
    conversation is spread over many tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("block")
    turns = turns.select("*", block)
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    turns = turns.join(sizes, ["conv_id", "block"])

    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.col("base") + F.row_number().over(inside))
    # The place is hashed too, so the turns' hashes can be combined in any order.
    content = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    turns = turns.withColumn("h1", F.xxhash64(*content)).withColumn("h2", F.xxhash64(F.lit(1), *content))
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    earlier = [F.coalesce(F.bit_xor(b).over(before), F.lit(0)).alias(b) for b in ("b1", "b2")]
    blocks = blocks.select("conv_id", "block", *earlier)
    turns = turns.join(blocks, ["conv_id", "block"])
    sofar = inside.rowsBetween(Window.unboundedPreceding, 0)
    so_far = [F.bit_xor(h).over(sofar).bitwiseXOR(F.col(b)).alias(f"so_far_{h}") for h, b in (("h1", "b1"), ("h2", "b2"))]
    return turns.select("conv_id", "block", "place", "role", "text", *so_far)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation that is not the beginning of another one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken in the order of ``turn`` (null first), then role and text; a row that comes twice counts
    once, and one without conv_id belongs to no conversation. Of conversations with the same turns the smallest conv_id stays. Returns conv_id, part,
    n_turns and transcript: parts of up to BLOCK_TURNS turn numbers, which make up the whole when
    joined in order. A null role is rendered as ``unknown``, a null text as nothing.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    turns = _numbered(turns.distinct())
    hashes = ["so_far_h1", "so_far_h2"]
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("place", *hashes)).alias("end"))
    ends = ends.select("conv_id", "end.*")
    first = ends.groupBy("place", *hashes).agg(F.min("conv_id").alias("conv_id"))
    # A turn that another follows closes a beginning, and a conversation that ends there is one.
    last = turns.join(ends.select("conv_id", F.col("place").alias("last")), "conv_id")
    beginnings = last.where("place < last").select("place", *hashes).distinct()
    kept = first.join(beginnings, ["place", *hashes], "left_anti").select("conv_id")

    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n")
    )
    said = F.sort_array(F.collect_list(F.struct("place", line.alias("line"))))
    parts = turns.join(kept, "conv_id", "left_semi").groupBy("conv_id", "block").agg(said.alias("said"))
    return parts.select(
        "conv_id",
        F.col("block").alias("part"),
        F.size("said").cast("long").alias("n_turns"),
        F.array_join("said.line", "").alias("transcript"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts of all logged conversations, without those that are part of a longer one."""
    turns = spark.read.parquet(os.path.join(data_dir, "conversations.parquet"))
    return format_conversations(turns)
