import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from kinlink.llm import packing


def corpus():
    """Made-up texts of every spacing, some of them far longer than a sequence."""
    rng = random.Random(2)
    parts = ["word", "Wörter", "don't", "12,5", "…", "語", "a\nb", "\n", "  ", "\t", " ", "x" * 60, "<|endoftext|>", "'s", " y"]
    rows = [(k, "".join(rng.choice(parts) + " " * (rng.random() < 0.8) for _ in range(rng.choice([3, 50, 900])))) for k in range(300)]
    return rows + [(300, None), (301, ""), (302, " "), (303, "a " * 9000), (304, "one two three")]


def test_ids_round_trip_and_places_have_no_gaps(spark):
    path = packing.tokenizer_path()
    rows = corpus()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, task int")
    got = packing.pack(df, path, length=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces = {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append(r)
        assert len(r["ids"]) == r["length"] <= 64
        assert zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) == r["ids_crc32"]
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [k for r in own for k in r["ids"]] == ids
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 64)))
        assert [r["start"] for r in own] == list(np.cumsum([0] + [r["length"] for r in own])[:-1])
        assert all(r["length"] == 64 for r in own[1:])
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_few_sequences_are_left_open():
    """Short documents are common, as in a real corpus; then hardly anything need stay empty."""
    sizes = np.minimum(np.random.default_rng(0).geometric(1 / 400, 20000), 1023)
    order = np.lexsort([np.where(sizes > 512, -sizes, 0)])
    sequence, _ = packing.place(sizes[order], 1024)
    assert sequence.max() + 1 <= 1.01 * sizes.sum() / 1024


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(df, packing.tokenizer_path()).count() == 0


def test_path_names_a_file():
    assert os.path.isfile(packing.tokenizer_path())
