import itertools
import random

from kinlink.llm import benchmark_overlap
from kinlink.llm.benchmark_overlap import benchmark_overlaps


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(n)]


def overlaps(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in benchmark_overlaps(docs, items).collect()}


def test_finds_whole_changed_and_partial_passages(spark, monkeypatch):
    rng = random.Random(4)
    items = {k: words(rng, n) for k, n in enumerate((60, 16, 30, 11, 200))}
    changed = list(items[2])
    for k in range(4, 30, 9):
        changed[k] = "changed"
    docs = [
        (0, words(rng, 50) + items[0] + words(rng, 5)),
        (1, items[1]),
        (2, words(rng, 9) + changed),
        (3, items[3] + words(rng, 3)),
        (4, words(rng, 30) + items[4][100:130]),
        (5, items[0][-25:] + words(rng, 100)),
        (6, words(rng, 3000)),
        (7, words(rng, 40) + items[0][:9] + words(rng, 40)),
    ]
    docs = [(i, " ".join(w)) for i, w in docs]
    docs += [(8, None), (9, ""), (10, docs[0][1].upper().replace(" ", ", ")), (11, "?!"), (11, "?!")]
    items = [(k, " ".join(w)) for k, w in items.items()] + [(7, None), (8, ""), (9, "short one")]
    want = {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 0), (10, 0)}
    got = overlaps(spark, docs, items)
    assert set(got) == want
    assert tuple(got[0, 0])[2:] == (50, 60, 60)
    assert tuple(got[5, 0])[2:] == (0, 25, 25)
    assert got[2, 2]["n_equal"] >= 22
    monkeypatch.setattr(benchmark_overlap, "HASHES_PER_ROUND", 100)
    assert overlaps(spark, docs, items) == got


def test_finds_every_pattern_of_replaced_words(spark):
    """All ways to replace as many words as may differ, and every fifth word of a long passage."""
    rng = random.Random(5)
    items = {n: words(rng, n) for n in (11, 15, 16, 20, 90)}
    patterns = [(n, gone) for n, k in ((11, 2), (15, 3), (16, 3), (20, 4)) for gone in itertools.combinations(range(n), k)]
    patterns += [(90, range(k, 90, 5)) for k in range(5)]
    docs = []
    for k, (n, gone) in enumerate(patterns):
        docs.append((k, " ".join(["before", *("new" if i in gone else w for i, w in enumerate(items[n])), "after."])))
    got = overlaps(spark, docs, [(n, " ".join(w) + ".") for n, w in items.items()])
    assert set(got) == {(k, n) for k, (n, _) in enumerate(patterns)}


def test_judges_each_stretch_of_an_alignment_on_its_own(spark):
    rng = random.Random(6)
    item = words(rng, 100)
    text = " ".join(item[:30] + words(rng, 40) + item[70:])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(2, " ".join(item))], "item_id long, text string")
    got = sorted(map(tuple, benchmark_overlaps(docs, items).collect()))
    assert got == [(1, 2, 0, 30, 30), (1, 2, 70, 30, 30)]


def test_empty_tables(spark):
    assert overlaps(spark, [], [(1, "a " * 20)]) == {}
    assert overlaps(spark, [(1, "a " * 20)], []) == {}
