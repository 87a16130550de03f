"""Fingerprints of documents that can be added up, subtracted and compared.

Every paragraph is hashed into a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, lane by lane, modulo a power of two. So the order of paragraphs does not matter,
and a paragraph can be put in or taken out without reading the rest of the document.

A paragraph's vector is itself a sum over the paragraph and its pairs of adjacent words: each adds
one or takes one off in every lane, as its hash decides. Lanes of texts that share most pairs
therefore lie close together, and how close tells how alike the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One for each bit of a hash.
LANES = 64
MODULUS = 1 << 24
# Runs without white space are read in pieces of this many characters, so scripts that do not
# part their words have pairs too.
PIECE = r"\S{1,16}"


def _paragraph_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, h) for every paragraph and every pair of adjacent words in it."""
    paragraphs = docs.select("doc_id", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
    words = F.regexp_extract_all("paragraph", F.lit(PIECE), F.lit(0))
    # The whole paragraph stands before its first word, so it is hashed with that.
    left = F.concat(F.array("paragraph"), words)
    pairs = F.arrays_zip(left.alias("left"), words.alias("right"))
    return paragraphs.select("doc_id", F.inline(pairs)).select("doc_id", F.xxhash64("left", "right").alias("h"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every doc_id: LANES numbers from 0 to MODULUS - 1.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text is empty, and an empty
    text is one empty paragraph. Rows that share a doc_id are read as parts of one document: their
    paragraphs are added up.
    """
    # Two lanes are counted in one sum, 32 bits apart: one addition for each lane takes far longer.
    both = [F.sum(F.shiftright("h", k).bitwiseAND(F.lit(1 | 1 << 32))).alias(f"ones{k}") for k in range(LANES // 2)]
    counted = _paragraph_hashes(docs).groupBy("doc_id").agg(F.count("*").alias("n"), *both)
    ones = [F.col(f"ones{k}").bitwiseAND(F.lit((1 << 32) - 1)) for k in range(LANES // 2)]
    ones += [F.shiftrightunsigned(f"ones{k}", 32) for k in range(LANES // 2)]
    lanes = [F.pmod(2 * one - F.col("n"), F.lit(MODULUS)).cast("int") for one in ones]
    return counted.select("doc_id", F.array(*lanes).alias("fingerprint"))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def _length(lanes: Column) -> Column:
    """The squared length of a vector whose lanes above half of MODULUS stand for negative numbers."""
    half = MODULUS // 2
    signed = F.transform(lanes, lambda x: (F.pmod(x + half, F.lit(MODULUS)) - half).cast("double"))
    return F.aggregate(signed, F.lit(0.0), lambda total, x: total + x * x)


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, estimated from their fingerprints.

    It is 1 for equal fingerprints. In texts whose word pairs are all different, it estimates twice
    the number of shared pairs over the number of all; the error is about 0.1.
    """
    apart = _length(removed(a, b)) / (_length(a) + _length(b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    width = len(f"{MODULUS - 1:x}")
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), width, "0")), "")
