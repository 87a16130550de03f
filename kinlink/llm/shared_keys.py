"""Find which 64-bit keys (hashes of word windows) occur in more than one place of a corpus.

A corpus has about one key per word, so a row per key would make the shuffle many times larger
than the text. Here each group of documents sends its distinct keys as packed, sorted arrays, one
for each range of keys; the task that owns a range answers with one bit per key. A very common key
travels once per group of documents, however often it occurs there, so no task is flooded.

Keys may be marked as anchors: then a key counts as shared when another group of documents has
it as an anchor. Without marks every key is an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 1_000_000
DOCS_PER_GROUP = 2_000
MESSAGES = "batch long, key_range int, keys binary, anchors binary"
ANSWERS = "batch long, key_range int, shared binary"

KeysOf = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]


def by_batch(docs: DataFrame, n_docs: int, id_col: str) -> DataFrame:
    """Deal documents out to groups of about DOCS_PER_GROUP, named in the column ``batch``."""
    batches = max(1, -(-n_docs // DOCS_PER_GROUP))
    parts = max(batches, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    batch = F.pmod(F.xxhash64(id_col), F.lit(batches))
    return docs.withColumn("batch", batch).repartition(min(parts, 4 * batches), "batch")


def range_bits(n_keys: int) -> int:
    """How many leading bits of a key name its range, so that ranges hold KEYS_PER_RANGE."""
    return max(3, int(-(-n_keys // KEYS_PER_RANGE) - 1).bit_length())


def _distinct(keys: np.ndarray, anchors: np.ndarray | None):
    """Sorted distinct keys, whether each is an anchor, and whether each occurs repeatedly."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)
    repeated = np.diff(first, append=len(keys)) > 1
    if anchors is None:
        return ordered[first], np.ones(len(first), dtype=bool), repeated
    marks = np.logical_or.reduceat(anchors[order], first) if len(first) else anchors[:0]
    return ordered[first], marks, repeated


def _edges(distinct: np.ndarray, bits: int) -> np.ndarray:
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(distinct, starts), len(distinct))


def shared_keys(batches: DataFrame, keys_of: KeysOf, bits: int, exact: bool) -> DataFrame:
    """Answers for every group of ``batches`` (see ``by_batch``), to be read by ``is_shared``.

    ``keys_of`` gives the keys, and optionally the anchor marks, of a group's rows. Unless
    ``exact``, 32 bits of each key are compared beside its range: a few keys are then called
    shared wrongly, but never the reverse.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, marks, _ = _distinct(*keys_of(table))
        edges = _edges(keys, bits)
        if not exact:
            keys = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        some = np.flatnonzero(np.diff(edges)).tolist()
        cuts = [slice(edges[k], edges[k + 1]) for k in some]
        return pa.table(
            {
                "batch": pa.array([table["batch"][0].as_py()] * len(some), pa.int64()),
                "key_range": pa.array(some, pa.int32()),
                "keys": pa.array([keys[c].tobytes() for c in cuts], pa.binary()),
                "anchors": pa.array([np.packbits(marks[c]).tobytes() for c in cuts], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        kind = np.uint64 if exact else np.uint32
        keys = [np.frombuffer(k.as_buffer(), dtype=kind) for k in table["keys"]]
        marks = [
            np.unpackbits(np.frombuffer(m.as_buffer(), dtype=np.uint8), count=len(k)).astype(bool)
            for m, k in zip(table["anchors"], keys, strict=True)
        ]
        anchors = np.sort(np.concatenate([k[m] for k, m in zip(keys, marks, strict=True)]))
        again = anchors[1:][anchors[1:] == anchors[:-1]]
        out = []
        for k, m in zip(keys, marks, strict=True):
            out.append(np.packbits(np.where(m, _within(k, again), _within(k, anchors))).tobytes())
        columns = {n: table[n] for n in ("batch", "key_range")}
        return pa.table(columns | {"shared": pa.array(out, pa.binary())})

    sent = batches.groupBy("batch").applyInArrow(send, MESSAGES)
    return sent.groupBy("key_range").applyInArrow(answer, ANSWERS)


def _within(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(ordered, keys)
    return ordered[np.minimum(at, len(ordered) - 1)] == keys


def is_shared(
    keys: np.ndarray, anchors: np.ndarray | None, answers: pa.Table, bits: int
) -> np.ndarray:
    """For each key of a group, whether it also occurs elsewhere, by the answers to the group."""
    distinct, _, repeated = _distinct(keys, anchors)
    edges = _edges(distinct, bits)
    shared = repeated.copy()
    for k, found in zip(answers["key_range"].to_pylist(), answers["shared"], strict=True):
        a, b = edges[k], edges[k + 1]
        found = np.unpackbits(np.frombuffer(found.as_buffer(), dtype=np.uint8), count=b - a)
        shared[a:b] |= found.astype(bool)
    return shared[np.searchsorted(distinct, keys)]
