import random
import re

import pytest

from kinlink.llm import near_duplicates
from kinlink.operators.components import components


def reach(nodes, links):
    """Smallest node reachable from each node."""
    at = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            at[a] = at[b] = min(at[a], at[b])
    return at


def brute(rows, words, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] | sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        and sets[a] and sets[b]
    ]
    at = reach(sets, links)
    return sorted((i, len(s), at[i]) for i, s in sets.items())


def corpus():
    """Made-up texts: families of copies with a few changed words, exact copies and odd rows."""
    rng = random.Random(5)
    rows = []
    for family in range(12):
        size = rng.choice([2, 8, 30, 120])
        base = [rng.choice("aBcdefghij") + str(rng.randrange(40)) for _ in range(size)]
        for _ in range(rng.choice([2, 5, 40])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = str(rng.randrange(999))
            rows.append(" ".join(copy if rng.random() < 0.9 else [w.upper() for w in copy]))
    rows += [None, "", " \n", "one", "ONE", "two words", "three words here", "É é", "é é", rows[0]]
    rng.shuffle(rows)
    return [(7 * k + 3, t) for k, t in enumerate(rows)]


@pytest.mark.parametrize("words,percent,tile", [(4, 85, None), (5, 80, None), (4, 60, 500)])
def test_equals_brute_force(spark, monkeypatch, words, percent, tile):
    if tile:
        monkeypatch.setattr(near_duplicates, "GRAMS_PER_TILE", tile)
    rows = corpus()
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, batch int, digest int")
    got = near_duplicates.similar_documents(df, words, percent)
    assert sorted(map(tuple, got.collect())) == brute(rows, words, percent)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.similar_documents(df).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(k + 1, k) for k in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(5, 5), (9, 8), (8, 9)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links for n in (a, b)}
    # A node linked only with itself has no links, so it is not listed.
    assert sorted(map(tuple, got)) == sorted((n, c) for n, c in reach(nodes, links).items() if n != 5)
