import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from kinlink.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, fingerprint int"


def brute(text):
    """The lanes of a text, one hash at a time."""
    lanes = [0] * fp.LANES
    for paragraph in (text or "").split("\n"):
        words = re.findall(fp.PIECE, paragraph)
        left = [paragraph, *words]
        for k, word in enumerate(left):
            h = xxhash.xxh64_intdigest(word.encode(), 42)
            if k < len(words):
                h = xxhash.xxh64_intdigest(words[k].encode(), h)
            for lane in range(fp.LANES):
                lanes[lane] += 1 if h >> lane & 1 else -1
    # Low halves of the hashes come first, as lanes are numbered by the bit that decides them.
    return [x % fp.MODULUS for x in lanes]


def made_up(rng, words):
    return "\n".join(
        " ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(words // 4)) for _ in range(4)
    )


def test_equals_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "\n", "one", "a b\nc", "x" * 5000, "é ñ中" * 50, "a " * 40_000, *[made_up(rng, 80) for _ in range(20)]]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: list(r.fingerprint) for r in fp.fingerprints(docs).collect()}
    assert found == {k: brute(t) for k, t in enumerate(texts)}
    assert struct.calcsize("q") * 8 == fp.LANES


def test_paragraphs_add_up_in_any_order(spark):
    rows = [(1, "a b\nc d e\nc d e", 0), (2, "c d e\na b\nc d e", 0), (3, "a b", 0), (4, "c d e\nc d e", 0), (5, "a b", 0), (5, "c d e", 0), (5, "c d e", 0)]
    found = {r.doc_id: r.fingerprint for r in fp.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == found[2] == found[5] != found[4]
    pair = spark.createDataFrame([(found[1], found[3], found[4])], "whole array<int>, a array<int>, b array<int>")
    row = pair.select(
        (fp.added(F.col("a"), F.col("b")) == F.col("whole")).alias("added"),
        (fp.removed(F.col("whole"), F.col("a")) == F.col("b")).alias("removed"),
    ).first()
    assert row.added and row.removed


def test_likeness_estimates_shared_pairs(spark):
    rng = random.Random(3)
    rows, shares = [], {}
    for k in range(0, 200, 2):
        words = [f"w{rng.randrange(10**9)}" for _ in range(600)]
        same = rng.randrange(300)
        rows += [(k, " ".join(words[:300]), 0), (k + 1, " ".join(words[:same] + words[300 : 600 - same]), 0)]
        shares[k] = same / 300
    found = fp.fingerprints(spark.createDataFrame(rows, SCHEMA))
    a, b = found.alias("a"), found.alias("b")
    near = a.join(b, F.col("b.doc_id") == F.col("a.doc_id") + 1).where("a.doc_id % 2 = 0")
    near = near.select("a.doc_id", fp.likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near")).collect()
    errors = [r.near - shares[r.doc_id] for r in near]
    assert len(errors) == 100 and all(0 <= r.near <= 1 for r in near)
    assert sum(e * e for e in errors) / 100 < 0.1**2


def test_empty_texts_and_tables(spark):
    empty = fp.fingerprints(spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "x", 0)], SCHEMA))
    rows = {r.doc_id: r.fingerprint for r in empty.collect()}
    assert rows[1] == rows[2] and len(rows) == 3
    assert fp.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
