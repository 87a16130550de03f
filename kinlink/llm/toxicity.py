"""Score documents for toxicity with a factorization machine over hashed terms.

Terms are a document's words and word beginnings (which catch inflected insults). Beside a weight for
each term the model learns a short vector; the product of two terms' vectors is the weight of
finding both, such as an insult together with the name of a group, which single weights miss.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm.hashing import letter_words

# The model is fitted to this many labelled documents at most, chosen by a hash of their ids.
SAMPLE_DOCS = 20_000
# Terms kept: those whose presence tells most about the label in the sample.
TERMS = 1024
LEAST_DOCS = 4
# A chi-square statistic that chance exceeds once in a thousand terms.
LEAST_GAIN = 10.8
BEGINNINGS = (4, 6)
FACTORS = 4
ROUNDS = 150
STEP = 0.05
DECAY = 1e-4


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's terms."""
    kinds = [letter_words(texts), *(letter_words(texts, n) for n in BEGINNINGS)]
    for slices in zip(*kinds, strict=True):
        for k in range(len(slices[0][2]) - 1):
            own = [w[s[k] : s[k + 1]] + np.uint64(n) for n, (_, w, s) in enumerate(slices)]
            yield np.unique(np.concatenate(own))


def _informative(terms: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The terms with the largest chi-square statistic against the label, sorted."""
    names, inverse, n = np.unique(terms, return_inverse=True, return_counts=True)
    hits = np.bincount(inverse, weights=toxic[owner], minlength=len(names))
    share, docs = toxic.mean(), len(toxic)
    spread = n * share * (1 - share) * (1 - n / (docs + 1))
    gain = np.where(n >= LEAST_DOCS, (hits - n * share) ** 2 / np.maximum(spread, 1e-9), -1)
    best = np.argsort(-gain, kind="stable")[:TERMS]
    return np.sort(names[best[gain[best] >= LEAST_GAIN]])


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, weights=v, minlength=n) for v in values.T], axis=1)


def _logits(weights: np.ndarray, term: np.ndarray, owner: np.ndarray, n: int):
    """Each document's logit, and the sum of its terms' vectors. The last weight row is the bias."""
    own = weights[term]
    sums = _sums(np.column_stack([own, (own[:, 1:] ** 2).sum(axis=1)]), owner, n)
    pairs = ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1]) / 2
    return weights[-1, 0] + sums[:, 0] + pairs, sums[:, 1:-1]


def fit(docs: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen terms, and a weight and a vector for each; fitted by gradient steps (Adam)."""
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    terms = np.concatenate([np.zeros(0, dtype=np.uint64), *docs])
    names = _informative(terms, owner, toxic) if len(docs) else terms
    at = np.minimum(np.searchsorted(names, terms), max(0, len(names) - 1))
    known = names[at] == terms if len(names) else np.zeros(0, dtype=bool)
    at, owner = at[known], owner[known]
    weights = np.random.default_rng(0).normal(0, 0.01, (len(names) + 1, 1 + FACTORS))
    weights[:, 0] = 0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, (ROUNDS if len(docs) else 0) + 1):
        logits, sums = _logits(weights, at, owner, len(docs))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) / len(docs)
        own = np.column_stack([np.ones(len(at)), sums[owner] - weights[at, 1:]]) * error[owner, None]
        slope = _sums(own, at, len(weights)) + DECAY * weights / len(names)
        slope[-1] = 0
        slope[-1, 0] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= STEP * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return names, weights


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model to documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Rows without a label or text teach nothing; with no rows every score is one half.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLE_DOCS / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # The sample is bounded, so its labels can go to every machine.
    sample = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = sample.join(F.broadcast(labels.where(chosen).dropDuplicates(["doc_id"])), "doc_id")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([t.tobytes() for t in _terms(batch.column(0))], pa.binary())
            yield pa.record_batch([batch.column(1), batch.column(2), terms], ["doc_id", "toxic", "terms"])

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        docs = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in table["terms"]]
        names, weights = fit(docs, table["toxic"].to_numpy().astype(np.float64))
        return pa.table({"names": [names.tobytes()], "weights": [weights.tobytes()]})

    terms = sample.select("text", "doc_id", "toxic").mapInArrow(reduce, "doc_id long, toxic int, terms binary")
    found = terms.groupBy().applyInArrow(train, "names binary, weights binary").first()
    if found is None:
        return np.zeros(0, dtype=np.uint64), np.zeros((1, 1 + FACTORS))
    return np.frombuffer(found[0], np.uint64), np.frombuffer(found[1]).reshape(-1, 1 + FACTORS)


def score(docs: DataFrame, names: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is likelier toxic) and predicted (0 or 1).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    terms and gets the model's base rate.
    """
    model = docs.sparkSession.sparkContext.broadcast((names, weights))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        for batch in batches:
            found = []
            for terms in _terms(batch.column(1)):
                at = np.searchsorted(names, terms)
                at = at[np.append(names, np.uint64(0))[at] == terms]
                at = at[at < len(names)]
                found.append(at)
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            at = np.concatenate([np.zeros(0, dtype=np.int64), *found])
            logits, _ = _logits(weights, at, owner, len(found))
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.record_batch(columns, ["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(rate, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Documents kept from learning: a fifth, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where(~held_out())
    found = score(docs, *learn(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
