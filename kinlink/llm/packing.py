"""Cut documents into token sequences of one length, with as little left empty as possible.

Documents become token ids and an end mark. Those longer than a sequence are cut; pieces are then
packed by the sum-of-squares rule: a piece goes where it leaves the counts of open sequences per
remaining gap as even as possible, measured by the sum of their squares. That keeps gaps of every
size at hand for what comes next. Pieces of more than half a sequence go first, longest first,
since no two of them fit together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinlink.llm.hashing import mix
from kinlink.sources.staging import stage

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces packed together in one task; more pieces make more tasks.
PIECES_PER_TASK = 400_000
# Words whose ids a Python worker remembers after its task; about 300 bytes each.
KNOWN_WORDS = 300_000
TEXTS_AT_ONCE = 500


class Encoder:
    """A byte-level tokenizer that remembers the ids of words it has met.

    Its tokens never run from one word into the next, so where single spaces part the words, each
    word can be encoded alone with the space before it. That does not hold beside other white
    space: texts with a word that is empty or has white space at an end are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes | None] = {}
        self.earlier: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The batch call works out no character offsets, which are not needed here.
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4")

    def _learn(self, new: list[str]) -> None:
        words = [w for w in new if w and w == w.strip()]
        self.known.update(dict.fromkeys(new))
        ids = self._ids("".join([" " + w for w in words]))
        starts = np.flatnonzero(self.opens[ids])
        ends = np.append(starts[1:], len(ids)) * 4
        data = ids.tobytes()
        for word, a, b in zip(words, (starts * 4).tolist(), ends.tolist(), strict=True):
            self.known[word] = data[a:b]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; there are no nulls among ``texts``."""
        parted = pc.split_pattern(texts, " ")
        edges = parted.offsets.to_numpy()
        words = parted.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = words.indices.to_numpy().copy()
        if len(self.known) > KNOWN_WORDS // 2:
            # Words that came up since the last time stay; the others are forgotten.
            self.known, self.earlier = {}, self.known
        missing = [w for w in distinct if w not in self.known]
        self.known.update([(w, self.earlier[w]) for w in missing if w in self.earlier])
        new = [w for w in missing if w not in self.earlier]
        if new:
            self._learn(new)
        found = [self.known[w] for w in distinct]

        # The first word has no space before it. Where a text is encoded whole, that stands in
        # the place of its first word and the others add nothing.
        firsts = edges[:-1]
        whole = np.logical_or.reduceat(np.array([f is None for f in found])[codes], firsts)
        heads = [
            self._ids(texts[k].as_py() if odd else distinct[code])
            for k, (odd, code) in enumerate(zip(whole.tolist(), codes[firsts].tolist(), strict=True))
        ]
        codes[firsts] = len(found) + np.arange(len(heads))
        pool = [f or b"" for f in found] + [h.tobytes() for h in heads]
        sizes = np.array([len(p) // 4 for p in pool])
        counts = np.where(np.repeat(whole, np.diff(edges)), 0, sizes[codes])
        counts[firsts] = sizes[codes[firsts]]

        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - counts)
        ids = np.frombuffer(b"".join(pool), "<u4")[np.repeat(shift, counts) + np.arange(ends[-1])]
        return np.split(ids, ends[edges[1:-1] - 1])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, with_ids: bool) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 (and ids)."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                yield pieces(part.column(0).to_pylist(), encoder.encode(part.column(1).fill_null("")))

    def pieces(doc_ids: list, encoded: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for doc_id, ids in zip(doc_ids, encoded, strict=True):
            ids = np.append(ids, np.array([END_ID], dtype="<u4"))
            # The first piece takes what is over, so that the others are full.
            cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                own = ids[a:b]
                rows.append((doc_id, k, a, b - a, zlib.crc32(own.tobytes()), own if with_ids else None))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        return pa.record_batch(columns, names[: len(kinds)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    kinds += [pa.list_(pa.int32())] if with_ids else []
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, schema)


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, taken in the given order."""
    counts = np.zeros(length + 1, dtype=np.int64)
    open_at: list[list[int]] = [[] for _ in range(length + 1)]
    sequence, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    made = 0
    for k, size in enumerate(sizes.tolist()):
        # Moving a sequence from gap g + size to gap g changes the sum of squares by this much.
        left = np.flatnonzero(counts[size:])
        change = 2 * (counts[left] - counts[left + size]) + 2
        if len(left) and left[0] == 0:
            change[0] = 1 - 2 * counts[size]
        fresh = 2 * counts[length - size] + 1 if size < length else 0
        best = int(change.argmin()) if len(left) else -1
        if best >= 0 and change[best] <= fresh:
            gap = int(left[best]) + size
            counts[gap] -= 1
            sequence[k] = open_at[gap].pop()
        else:
            gap = length
            sequence[k] = made
            made += 1
        offset[k] = length - gap
        if gap > size:
            counts[gap - size] += 1
            open_at[gap - size].append(int(sequence[k]))
    return sequence, offset


def pack(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Every piece of every document and its place: sequence_id and offset.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a file of the
    tokenizers library for a byte-level vocabulary. Each document ends with END_ID, so a null or
    empty text is one token. Only documents longer than ``length`` are cut; their first piece may
    be short. Rows that repeat are packed as often as they come. With ``with_ids`` the token ids
    are returned too.
    """
    pieces = stage(token_pieces(docs, tokenizer, length, with_ids), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))

    def fill(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        ids = table["doc_id"].fill_null(-1).to_numpy().astype(np.uint64)
        shuffled = mix(ids * np.uint64(0x9E3779B97F4A7C15) + table["piece"].to_numpy().astype(np.uint64))
        order = np.lexsort([shuffled, np.where(2 * sizes > length, -sizes, 0)])
        sequence, offset = np.empty_like(sizes), np.empty_like(sizes)
        sequence[order], offset[order] = place(sizes[order], length)
        sequence = sequence * tasks + table["task"][0].as_py()
        table = table.drop_columns("task")
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return dealt.groupBy("task").applyInArrow(fill, schema + ", sequence_id long, offset long")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return pack(docs, tokenizer_path())
