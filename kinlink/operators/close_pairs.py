"""Pair the records of large blocks whose fields are close, without comparing all their pairs.

Some rules want every one of several fields to be within a few edits, or missing on one side. In a
large block (a placeholder birth date), few pairs are like that. They are looked up by the first
field that both records have: its different values are compared once, however many records share
them, and records then meet those with a close value. Values of the most telling field are only
compared if they keep a common part after a few deletions. What is missing where is part of the lookup, so that a record without the first field
only meets others by the next one, and records with no field in common all meet.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of the common part that are looked up; more would only make the index larger.
PART_CHARS = 10


def common_parts(value: Column, edits: int) -> Column:
    """Array of (longest, part): two values within ``edits`` edits have an entry in common.

    If the longer value has n characters, at least n - edits of them also stand in the other, in the
    same order. Each value therefore lists, for every n that its partner may bring about, what
    deletions can leave of it at that length, down to the first PART_CHARS characters.
    """
    left = F.array(F.substring(value, 1, PART_CHARS + 2 * edits + 1))
    found = []
    for deleted in range(edits + 1):
        found.append(F.transform(left, _entry(F.length(value) + (edits - deleted))))
        left = F.array_distinct(F.flatten(F.transform(left, _shorter)))
    return F.array_distinct(F.concat(*found))


def _entry(longest: Column) -> Callable[[Column], Column]:
    return lambda s: F.struct(longest.alias("longest"), F.substring(s, 1, PART_CHARS).alias("part"))


def _shorter(s: Column) -> Column:
    """What is left of ``s`` without one of its characters; '' stays."""
    places = F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1)))
    return F.transform(places, lambda p: F.concat(F.substring(s, F.lit(1), p - 1), F.substring(s, p + 1, F.length(s))))


def _entries(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per record and field that it has: field (its number), value, and which earlier ones it has.

    A last entry without a value stands for all records, to pair those with no field in common.
    """
    entries, has = [], F.lit(0)
    for n, name in enumerate(fields):
        entries.append(F.struct(F.lit(n).alias("field"), F.col(name).alias("value"), has.alias("has")))
        has = has + F.when(F.col(name).isNotNull(), 1 << n).otherwise(0)
    entries.append(F.struct(F.lit(len(fields)).alias("field"), F.lit("").alias("value"), has.alias("has")))
    return rows.select("*", F.explode(F.array(*entries)).alias("e")).where("e.value IS NOT NULL").select("*", "e.*").drop("e")


def _close_values(sizes: DataFrame, edits: Sequence[int], tile_rows: int) -> DataFrame:
    """(k, field, value, other): the values of a block that are within the edits allowed, both ways round.

    Values of the first field are looked up by their common parts. Further fields only count for
    records that lack an earlier one: their values are compared with all others of the field.
    """
    values = sizes.groupBy("k", "field", "value").agg(F.expr("min(has + 1 - shiftleft(1, field)) AS gap"))
    parts = values.where("field = 0").select("k", "field", "value", F.explode(common_parts(F.col("value"), edits[0])).alias("p"))
    parts = parts.select("k", "field", "value", "p.*")
    pairs = parts.join(parts.withColumnRenamed("value", "other"), ["k", "field", "longest", "part"])
    pairs = pairs.where(F.levenshtein("value", "other", edits[0]) >= 0).select("k", "field", "value", "other")

    later = values.where(F.col("field").between(1, len(edits) - 1))
    chunks = later.groupBy("k", "field").agg(F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("chunks"))
    later = later.join(chunks, ["k", "field"]).withColumn("own", F.pmod(F.xxhash64("value"), "chunks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    lacking = later.where("gap < 0").select("k", "field", "value", F.col("own").alias("a"), every.alias("b"))
    others = later.select("k", "field", F.col("value").alias("other"), every.alias("a"), F.col("own").alias("b"))
    close = F.lit(False)
    for n, most in enumerate(edits[1:], 1):
        close = F.when(F.col("field") == n, F.levenshtein("value", "other", most) >= 0).otherwise(close)
    found = lacking.join(others, ["k", "field", "a", "b"]).where(close).select("k", "field", "value", "other")
    found = found.union(found.select("k", "field", "other", "value"))
    rest = values.where(F.col("field") == len(edits)).select("k", "field", "value", F.col("value").alias("other"))
    return pairs.union(found).distinct().union(rest)


def close_join(rows: DataFrame, close: Sequence[tuple[str, int]], meets: Column, tile_rows: int) -> DataFrame:
    """Join the rows (k, id, fields...) of each block with themselves, as ``l`` and ``r``, where ``meets``.

    Equals the join on ``k``, ``l.id < r.id`` and ``meets``, which must imply that every field of
    ``close`` is missing on one side or within its number of edits. Records with the same value are
    split into chunks of about ``tile_rows``, and chunks meet one by one.
    """
    entries = _entries(rows, [name for name, _ in close])
    own = ["k", "field", "value", "has"]
    sizes = entries.groupBy(*own).agg(F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("chunks"))
    entries = entries.join(sizes.where("chunks > 1"), own, "left")
    entries = entries.withColumn("chunk", F.pmod(F.xxhash64("id"), F.coalesce("chunks", F.lit(1))).cast("int")).drop("chunks")

    chunks = sizes.select(*own, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    others = chunks.select("k", "field", *[F.col(c).alias(f"other_{c}") for c in ("value", "has", "chunk")])
    close_values = _close_values(sizes, [e for _, e in close], tile_rows)
    meetings = chunks.join(close_values.withColumnRenamed("other", "other_value"), ["k", "field", "value"])
    # Records that share an earlier field have been looked up by that one.
    meetings = meetings.join(others, ["k", "field", "other_value"]).where("has & other_has = 0")

    left = entries.select(F.struct(*rows.columns).alias("l"), *own, "chunk").join(meetings, [*own, "chunk"])
    right = entries.select(
        F.struct(*rows.columns).alias("r"), "k", "field", *[F.col(c).alias(f"other_{c}") for c in ("value", "has", "chunk")]
    )
    keys = ["k", "field", "other_value", "other_has", "other_chunk"]
    left, right = left.select("l", *keys).alias("a"), right.alias("b")
    same = functools.reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys])
    return left.join(right, same & (F.col("l.id") < F.col("r.id")) & meets).select("l", "r")
