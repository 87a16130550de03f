"""Find personal data: well-formed identifiers by their form, others by where they stand.

Emails, IP addresses, card numbers and phone numbers are found by patterns and checks. They then
serve as seeds: the words in front of them form contexts, and contexts are scored by how many of
the identifiers that follow them are known; identifiers in turn are scored by their contexts. After
some rounds, other identifiers in contexts that nearly always hold personal data are reported too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlink.sources.staging import stage

KINDS = ("email", "ip", "card", "phone", "other")
# Possessive forms of the patterns: the same matches, in time that grows with the text only. A
# match starts where a run of its characters starts, or right behind the match before (\G).
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
    # Any other identifier: words with digits, in groups set apart by single spaces.
    r"(?<!\S)(?=\S*?[0-9])\S++(?: (?=\S*?[0-9])\S++)*+",
    # The same words one by one, for groups that also hold a well-formed identifier.
    r"(?<!\S)(?=\S*?[0-9])\S++",
)
# What a text must hold for a pattern to match at all; cheap to test.
HINTS = (r"@", r"[0-9]\.[0-9]", r"[0-9][ -]?[0-9]", r"\+[0-9]", r"[0-9]", r"[0-9]")
ROUNDS = 3
# A context counts once it stands before this many different identifiers, and reports what else
# follows it when this share of them is known.
LEAST_SEEN = 5
CONFIDENT = 0.8
CONTEXT_CHARS = 40


def _passes(kind: Column, value: Column) -> Column:
    """The checks beyond the pattern."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Luhn: from the right, every second digit is doubled, and the digits of all are summed.
    backward = F.split(F.reverse(digits), "(?!^)(?!$)")
    doubled = F.transform(
        backward,
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
            F.pmod(2 * d.cast("int"), F.lit(10)) + F.floor(2 * d.cast("int") / 10).cast("int")
        ),
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0
    n = F.length(digits)
    return (
        F.when(kind == 1, value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == 2, F.when(n.between(13, 19), luhn).otherwise(False))
        .when(kind == 3, n.between(9, 15))
        .otherwise(True)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """All pattern matches: doc_id, kind (its number), start, end, value, and the text before."""
    text = F.coalesce("text", F.lit(""))
    found = []
    for k, (pattern, hint) in enumerate(zip(PATTERNS, HINTS, strict=True)):
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        both = F.struct(F.lit(k).alias("kind"), values.alias("value"), F.split(text, pattern, -1).alias("before"))
        found.append(F.when(text.rlike(hint), both))
    rows = docs.select("doc_id", F.explode(F.array(*found)).alias("f")).where("size(f.value) > 0")
    # Matches and the text between them alternate, so their lengths add up to the positions.
    rows = rows.select("doc_id", "f.kind", F.posexplode(F.arrays_zip("f.value", "f.before")).alias("k", "m"))
    rows = rows.where("m.value IS NOT NULL").select(
        "doc_id",
        "kind",
        "k",
        F.col("m.value").alias("value"),
        (F.length("m.value") + F.length("m.before")).alias("step"),
        F.expr(f"right(m.before, {CONTEXT_CHARS})").alias("before"),
    )
    along = Window.partitionBy("doc_id", "kind").orderBy("k")
    rows = rows.withColumn("end", F.sum("step").over(along))
    rows = rows.withColumn("start", F.col("end") - F.length("value"))
    return rows.where(_passes(F.col("kind"), F.col("value"))).drop("k", "step")


def _context(before: Column) -> Column:
    """The last two words before an identifier, in lower case; null if there are fewer."""
    words = F.regexp_extract(F.lower(before), r"(?:^|\s)(\S+\s+\S+)\s+$", 1)
    return F.when(words != "", F.regexp_replace(words, r"\s+", " "))


def _trusted(mentions: DataFrame) -> DataFrame:
    """Contexts that nearly always stand before personal data."""
    pairs = mentions.where("context IS NOT NULL").groupBy("context", "value")
    pairs = stage(pairs.agg(F.max((F.col("kind") < 4).cast("double")).alias("seed")), "contexts")
    scores = pairs.select("value", F.col("seed").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for k in range(ROUNDS):
        contexts = pairs.join(scores, "value").groupBy("context")
        contexts = contexts.agg(F.avg("score").alias("trust"), F.count("*").alias("seen"))
        contexts = contexts.where(F.col("seen") >= LEAST_SEEN)
        if k < ROUNDS - 1:
            # An identifier is as sure as its best context; seeds are certain.
            best = F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")
            scores = stage(pairs.join(contexts, "context", "left").groupBy("value").agg(best), "scores")
    return contexts.where(F.col("trust") >= CONFIDENT).select("context")


def personal_data(docs: DataFrame) -> DataFrame:
    """Every identifier found: doc_id, kind, start, end (code points, end exclusive) and value.

    ``docs`` has ``doc_id`` (no value twice) and ``text``; other columns are ignored. Null and
    empty texts hold
    nothing. Kinds are those of KINDS; ``other`` are identifiers found by their context alone,
    and never overlap the rest.
    """
    found = _matches(docs.select("doc_id", "text"))
    found = found.withColumn("context", _context(F.col("before"))).drop("before")
    # A candidate that touches a well-formed identifier is part of it, not a find of its own.
    known = F.col("kind") < 4
    order = Window.partitionBy("doc_id").orderBy("start", "kind")
    reached = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    backward = Window.partitionBy("doc_id").orderBy(F.desc("start"), F.desc("kind"))
    ahead = F.min(F.when(known, F.col("start"))).over(backward.rowsBetween(Window.unboundedPreceding, 0))
    found = found.withColumns({"reached": reached, "ahead": ahead})
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("ahead", F.col("end")) >= F.col("end"))
    found = found.where(known | free)
    grouped = F.max(F.when(F.col("kind") == 4, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("grouped", F.coalesce(grouped, F.lit(0)))
    found = found.where((F.col("kind") < 5) | (F.col("grouped") <= F.col("start")))
    found = found.withColumn("kind", F.least("kind", F.lit(4)))
    mentions = stage(found.drop("reached", "ahead", "grouped"), "mentions")
    others = mentions.where("kind = 4").join(_trusted(mentions), "context", "left_semi")
    names = F.array(*[F.lit(k) for k in KINDS])
    columns = ["doc_id", F.get(names, F.col("kind")).alias("kind"), "start", "end", "value"]
    return mentions.where("kind < 4").select(*columns).union(others.select(*columns))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many identifiers of each kind it holds, and where.

    ``spans`` lists all of them as kind:start:end; counts and ``base_sha256`` cover the well-formed.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    found = personal_data(docs)
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    name = F.concat_ws(":", "kind", "start", "end")
    spans = F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", name.alias("name"))))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS]
    found = found.groupBy("doc_id").agg(*counts, spans.alias("spans"))
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    joined = [F.array_join(F.transform(a, lambda s: s["name"]), ",") for a in (base, F.col("spans"))]
    found = found.select("doc_id", *[f"n_{k}" for k in KINDS], joined[0].alias("base"), joined[1].alias("spans"))
    none = F.lit("")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(F.coalesce("base", none), 256).alias("base_sha256"),
        F.coalesce("spans", none).alias("spans"),
        F.coalesce("n_other", F.lit(0)).cast("long").alias("n_other"),
    )
