"""Remove passages that occur more than once in a corpus, word for word.

Every document is cut into blocks of fixed length that do not overlap; these anchor the search.
Each rolling window of that length, of every document, is looked up among the anchors. A window
that hits an anchor elsewhere is extended to every full-length window around it, and those whose
whole word sequence occurs again are removed, so what goes is the maximal repeated passage.

With anchors of at most half a window (rounded up), every repeated window holds a whole anchor of
its other occurrence, so none is missed.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm.hashing import text_words, windows
from kinlink.llm.shared_keys import by_batch, is_shared, range_bits, shared_keys
from kinlink.sources.staging import stage

PASSAGE_WORDS = 35
# For sizing key ranges only: more or fewer words make ranges larger or smaller, nothing else.
WORDS_PER_DOC = 500
FOUND = "doc_id long, n_words long, n_removed long, kept_text string, text string, hits binary"


def _document_words(table: pa.Table) -> list[np.ndarray]:
    out = []
    for chunk in table["text"].chunks:
        for _, words, starts in text_words(chunk):
            out += np.split(words, starts[1:-1])
    return out


def _joined(words: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *words])


def _anchor_keys(docs: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    keys = [windows(w, width) for w in docs]
    anchors = [np.arange(len(k)) % width == 0 for k in keys]
    return _joined(keys), np.concatenate([np.zeros(0, dtype=bool), *anchors])


def _around(hits: np.ndarray, n_words: int, passage: int, width: int) -> np.ndarray:
    """Starts of the full-length windows that hold at least one hit."""
    sums = np.concatenate([[0], np.cumsum(hits)])
    starts = np.arange(max(0, n_words - passage + 1))
    return starts[sums[starts + passage - width + 1] > sums[starts]]


def _kept(text: str | None, removed: np.ndarray | None) -> str:
    words = (text or "").encode().split()
    if removed is not None:
        words = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone]
    return b" ".join(words).decode()


def remove_repeated(
    docs: DataFrame, passage: int = PASSAGE_WORDS, digest: bool = False
) -> DataFrame:
    """Every document without the words of passages that occur again anywhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A word goes when it lies in
    a run of ``passage`` words that also starts at another place, in the same or another document.
    Returns doc_id, n_words, n_removed and kept_text, the kept words joined by single spaces (or
    their SHA-256 if ``digest``). A null or empty text has no words. Rows that repeat are
    documents of their own, so they remove each other's passages.
    """
    width = (passage + 1) // 2

    def finish(text: str | None, removed: np.ndarray | None = None) -> str:
        kept = _kept(text, removed)
        return hashlib.sha256(kept.encode()).hexdigest() if digest else kept

    def probe(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = _document_words(docs)
        keys, anchors = _anchor_keys(words, width)
        hits = is_shared(keys, anchors, answers, bits)
        rows, at = [], 0
        texts = docs["text"].to_pylist()
        for doc_id, text, own in zip(docs["doc_id"].to_pylist(), texts, words, strict=True):
            n = max(0, len(own) - width + 1)
            near = _around(hits[at : at + n], len(own), passage, width)
            at += n
            if len(near):
                rows.append((doc_id, len(own), None, None, text, near.astype("<i4").tobytes()))
            else:
                rows.append((doc_id, len(own), 0, finish(text), None, None))
        return _table(rows)

    def window_keys(docs: pa.Table) -> tuple[np.ndarray, None]:
        return _joined([windows(w, passage)[s] for w, s in _near(docs)]), None

    def extend(docs: pa.Table, answers: pa.Table) -> pa.Table:
        near = _near(docs)
        again = is_shared(window_keys(docs)[0], None, answers, wide_bits)
        rows, at = [], 0
        texts = docs["text"].to_pylist()
        for doc_id, text, (own, s) in zip(docs["doc_id"].to_pylist(), texts, near, strict=True):
            starts = s[again[at : at + len(s)]]
            at += len(s)
            steps = np.zeros(len(own) + 1, dtype=np.int64)
            steps[starts] += 1
            np.subtract.at(steps, starts + passage, 1)
            gone = np.cumsum(steps[:-1]) > 0
            rows.append((doc_id, len(own), int(gone.sum()), finish(text, gone), None, None))
        return _table(rows)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    n_docs = docs.count()
    bits = range_bits(n_docs * WORDS_PER_DOC)
    dealt = by_batch(docs, n_docs, "doc_id")
    answers = shared_keys(dealt, lambda t: _anchor_keys(_document_words(t), width), bits, False)
    probed = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(probe, FOUND)
    found = stage(probed, "passages")

    open_docs = found.where("hits IS NOT NULL").select("doc_id", "text", "hits")
    size = open_docs.agg(F.count("*"), F.sum(F.length("hits") / 4)).first()
    wide_bits = range_bits(int(size[1] or 0))
    dealt = by_batch(open_docs, size[0], "doc_id")
    answers = shared_keys(dealt, window_keys, wide_bits, True)
    ended = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(extend, FOUND)
    columns = ["doc_id", "n_words", "n_removed", "kept_text"]
    return found.where("hits IS NULL").select(*columns).union(ended.select(*columns))


def _near(docs: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of each document, and the starts of the windows around its hits."""
    starts = [np.frombuffer(h.as_buffer(), dtype="<i4") for h in docs["hits"]]
    return list(zip(_document_words(docs), starts, strict=True))


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
    kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.binary()]
    names = ["doc_id", "n_words", "n_removed", "kept_text", "text", "hits"]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_repeated(docs, digest=True).withColumnRenamed("kept_text", "kept_sha256")
