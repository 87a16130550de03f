"""Name the languages a document is written in, and their shares.

Every language has a model: the frequencies of its three-byte sequences, learned from labelled
documents. A document is taken as a mixture: each word comes from one of the languages, with
unknown shares, which expectation-maximisation estimates from the words' likelihoods. Languages
are then admitted one by one, largest share first, as long as the gain in log-likelihood exceeds
a penalty that grows with the length of the document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm.hashing import LETTERS, text_slices

CELLS = 1 << 16
ROUNDS = 8
# Words are not independent draws: their evidence is tempered, and a further language must
# explain clearly more than chance.
TEMPER = 0.5
PENALTY = 4.0
# Sets of up to this many languages are always tried, larger ones as long as each is better than the last.
TRIED = 3
UNKNOWN = "und"


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the three bytes that end at each byte, and where words start."""
    letters = np.take(LETTERS, data)
    padded = np.concatenate([np.full(2, 0x20, dtype=np.uint8), letters]).astype(np.uint32)
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    code *= np.uint32(0x9E3779B1)
    starts = np.flatnonzero((letters != 0x20) & (padded[1:-1] == 0x20))
    return (code >> np.uint32(16)).astype(np.int32), starts


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names, in order, and the log-probability of each cell in each language.

    ``docs`` has ``text`` and ``lang``; rows without either teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, data, starts in text_slices(batch.column(0)):
                cells, _ = _grams(data)
                for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                    own = totals.setdefault(langs[first + k], np.zeros(CELLS, dtype=np.int64))
                    np.add.at(own, cells[a:b], 1)
        for lang, own in totals.items():
            cells = np.flatnonzero(own)
            columns = [pa.array([lang] * len(cells)), pa.array(cells, pa.int64()), pa.array(own[cells])]
            yield pa.record_batch(columns, ["lang", "cell", "n"])

    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = docs.mapInArrow(count, "lang string, cell long, n long")
    counts = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), CELLS), 0.5)
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[k, own["cell"].to_numpy()] += own["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(
    words: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and its log-likelihood, by EM.

    ``words`` has each word's likelihood in each language, ``doc`` each word's document and
    ``starts`` each document's first word; every document has words.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    lengths = np.diff(starts, append=len(words))[:, None]
    for _ in range(ROUNDS):
        parts = words * shares[doc]
        total = parts.sum(axis=1, keepdims=True)
        parts /= total
        shares = np.add.reduceat(parts, starts) / lengths
    return shares, np.add.reduceat(np.log(total[:, 0]), starts)


def _mixtures(cells: np.ndarray, at: np.ndarray, text_starts: np.ndarray, model: np.ndarray):
    """For each text: shares of the chosen languages (zeros where it has no words)."""
    found = np.zeros((len(text_starts) - 1, len(model)), dtype=np.float32)
    first = np.searchsorted(at, text_starts)
    some = np.flatnonzero(np.diff(first))
    if not len(some) or not len(model):
        return found
    scores = np.stack([np.add.reduceat(np.take(m, cells), at) for m in model], axis=1) * TEMPER
    words = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)
    starts, n = first[some], np.diff(first)[some]
    doc = np.repeat(np.arange(len(some)), n)
    shares, _ = _shares(words, doc, starts, np.ones((len(some), len(model)), dtype=np.float32))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(some), -np.inf), shares
    live, lengths = np.arange(len(some)), n
    for k in range(1, len(model) + 1):
        own, fit = _shares(words, doc, starts, (rank[live] < k).astype(np.float32))
        fit = fit - PENALTY * (k - 1) * np.log(lengths + 1)
        better = fit > best[live]
        chosen[live[better]], best[live[better]] = own[better], fit[better]
        if k >= TRIED:
            if not better.any():
                break
            words, live, lengths = words[np.repeat(better, lengths)], live[better], lengths[better]
            doc, starts = np.repeat(np.arange(len(live)), lengths), np.cumsum(lengths) - lengths
    found[some] = chosen
    return found


def identify(docs: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Per document: doc_id, lang_pred, score (its share) and languages (name to share).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text, one without
    a letter, and any text when no language was learned, get ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [np.zeros((0, len(names)), dtype=np.float32)]
            for _, data, starts in text_slices(batch.column(1)):
                shares.append(_mixtures(*_grams(data), starts, shared.value))
            shares = np.concatenate(shares) * np.asarray(batch.column(2))[:, None]
            top = shares.argmax(axis=1) if len(names) else np.zeros(len(shares), dtype=int)
            score = shares.max(axis=1, initial=0).astype(np.float64)
            label = np.array([*names, UNKNOWN], dtype=object)[np.where(score > 0, top, len(names))]
            mixed = [
                {names[k]: float(row[k]) for k in np.flatnonzero(row > 0.005)} for row in shares
            ]
            frame = pd.DataFrame({"lang_pred": label, "score": np.minimum(score, 1.0)})
            columns = [batch.column(0), pa.array(frame["lang_pred"], pa.string())]
            kind = pa.map_(pa.string(), pa.float64())
            columns += [pa.array(frame["score"]), pa.array([list(m.items()) for m in mixed], kind)]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "languages"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered.alias("lettered"))
    schema = "doc_id long, lang_pred string, score double, languages map<string, double>"
    return texts.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages, all columns kept.

    When no language was learned, every text with a letter is kept.
    """
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    unknown = identify(docs, names, model).where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return docs.join(unknown.distinct(), "doc_id", "left_anti").select(docs.columns)


def held_out() -> Column:
    """Documents kept from learning: a quarter, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models learned from three quarters of them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = identify(docs, *learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
