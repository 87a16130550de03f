import hashlib
import random
import re

from kinlink.llm import exact_duplicates
from kinlink.llm.cuckoo import CuckooIndex


def sha(text):
    return hashlib.sha256(re.sub(r"[ \t-\r]", "", text or "").encode()).hexdigest()


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(sha(t), []).append((-len(t or ""), i))
    out = []
    for i, t in rows:
        group = groups[sha(t)]
        out.append((i, min(group)[1], len(group), i == min(group)[1], sha(t)))
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_SHARD", 50)
    rng = random.Random(3)
    texts = [None, "", " ", "\t\x0b\n", "a b", "ab", "a  b", "ab\u00a0", "é", "É", "x" * 5000, "𝄞 a", "𝄞a"]
    rows = [(k, rng.choice(texts) if k % 3 else f"text {k // 2}") for k in range(600)]
    df = spark.createDataFrame([(i, t, "d", 5) for i, t in rows], "doc_id long, text string, digest string, length int")
    assert sorted(map(tuple, exact_duplicates.same_texts(df).collect())) == brute(rows)


def test_empty_table(spark):
    assert exact_duplicates.same_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_follows_a_set():
    rng = random.Random(1)
    index, live = CuckooIndex(1), set()
    digests = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(3000)]
    for _ in range(20000):
        d = rng.choice(digests)
        if rng.random() < 0.6:
            assert index.add(d) == (d not in live)
            live.add(d)
        else:
            assert index.remove(d) == (d in live)
            live.discard(d)
    assert set(index.live()) == live and index.size == len(live)
    assert all((d in index) == (d in live) for d in digests)


def test_updates_add_and_withdraw(spark):
    def texts(*values):
        return spark.createDataFrame([(v,) for v in values], "text string")

    none = spark.createDataFrame([], "text string")
    empty = spark.createDataFrame([], exact_duplicates.INDEX)
    one = exact_duplicates.update_index(empty, texts("a", "a ", "b", None), none, 4)
    two = exact_duplicates.update_index(one, texts("c"), texts("a", "b", "never there"), 4)
    got = {r["digest"]: r["copies"] for r in two.collect()}
    assert got == {sha("a"): 1, sha("c"): 1, sha(""): 1}
