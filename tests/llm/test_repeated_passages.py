import collections
import hashlib
import random

from kinlink.llm import hashing, repeated_passages


def brute(rows, n):
    """Remove every word covered by a window of n words that occurs at least twice."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = collections.Counter(
        tuple(w[k : k + n]) for _, w in words for k in range(len(w) - n + 1)
    )
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - n + 1):
            if seen[tuple(w[k : k + n])] > 1:
                gone.update(range(k, k + n))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        out.append((i, len(w), len(gone), kept))
    return sorted(out)


def corpus(seed, n_docs, vocabulary, words):
    """Made-up texts that share passages of many lengths, with odd rows added."""
    rng = random.Random(seed)
    pool = [rng.choice(vocabulary) for _ in range(2000)]
    rows = []
    for i in range(n_docs):
        text = []
        while len(text) < rng.randrange(words):
            a = rng.randrange(len(pool))
            text += pool[a : a + rng.randrange(60)] + [str(rng.random())]
        rows.append((i, rng.choice([" ", "\n", "\t ", "  "]).join(text)))
    return rows + [(n_docs, None), (n_docs + 1, ""), (n_docs + 2, " \n"), (n_docs + 3, "é ü x")]


def test_equals_brute_force(spark):
    vocabulary = [f"w{k}" for k in range(50)] + ["É", " ", "語", "a b"]
    rows = corpus(1, 300, vocabulary, 400)
    for n in (35, 10, 3):
        got = repeated_passages.remove_repeated(
            spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, batch int"),
            passage=n,
        )
        assert sorted(map(tuple, got.collect())) == brute(rows, n)


def test_one_text_repeats_itself_and_copies_vanish(spark):
    line = " ".join(f"x{k}" for k in range(40))
    rows = [(1, line + " end " + line), (2, "y " * 100), (3, "solo " + line[:-4])]
    rows += [(k, "same text over again " * 12) for k in range(4, 30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.remove_repeated(df, digest=True)
    want = [(i, n, g, hashlib.sha256(k.encode()).hexdigest()) for i, n, g, k in brute(rows, 35)]
    assert sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated(df).count() == 0


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts = pa.array([t for _, t in corpus(2, 40, ["aB", "Ab", "ß"], 200)])
    whole = np.concatenate([w for _, w, _ in hashing.text_words(texts)])
    monkeypatch.setattr(hashing, "SLICE_BYTES", 100)
    monkeypatch.setattr(hashing, "TILE_BYTES", 16)
    parts = np.concatenate([w for _, w, _ in hashing.text_words(texts)])
    assert (whole == parts).all()
    assert len(whole) == sum(len((t or "").encode().split()) for t in texts.to_pylist())
