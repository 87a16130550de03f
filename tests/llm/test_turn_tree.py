import hashlib
import random

import pytest

from kinlink.llm import turn_tree as tt

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute(talks):
    """Every beginning of every conversation, looked at one by one."""
    nodes = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes.setdefault(talk[:depth], []).append(conv)
    below = {path: [other for other in nodes if other[: len(path)] == path] for path in nodes}
    leaves = {path for path in nodes if len(below[path]) == 1}
    found = set()
    for path, convs in nodes.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        found.add((
            min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs),
            sum(len(other) == len(path) + 1 for other in below[path]),
            sum(other in leaves for other in below[path]),
            sum((len(nodes[other]) - 1) * len(other[-1][1].encode()) for other in below[path] if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("range_rows", [20_000, 40, 7])
def test_equals_brute_force(spark, monkeypatch, range_rows):
    monkeypatch.setattr(tt, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(tt, "COLUMNS", 3)
    rng = random.Random(range_rows)
    # Made-up chats: many begin alike, a third are copies of one, and one is long.
    talks = {k: tuple((rng.choice("ua"), rng.choice(["", "é", "hi", "no"])) for _ in range(rng.randrange(7))) for k in range(120)}
    talks |= {k: (("u", "hello"), ("a", "yes")) for k in range(200, 260)}
    talks |= {300: (("u", "hello"),) * 50, 301: (("u", "hello"),) * 49, 302: (("u", "x" * 100_000),), 303: ()}
    rows = [(c, k, r or None, t or None, 5) for c, talk in talks.items() for k, (r, t) in enumerate(talk)]
    rows.append((None, 1, "u", "nobody", 5))
    rng.shuffle(rows)
    silent = spark.createDataFrame([(c,) for c, talk in talks.items() if not talk] + [(200,), (None,)], "conv_id long")
    got = tt.turn_tree(spark.createDataFrame(rows, SCHEMA), silent).collect()
    assert len({(r.conv_id, r.depth) for r in got}) == len(got)
    assert {tuple(r) for r in got} == brute(talks)


def test_repeated_rows_are_turns_and_null_turns_come_first(spark):
    rows = [(1, 4, "u", "b", 0), (1, None, "u", "a", 0), (2, 1, "u", "a", 0), (2, 2, "u", "b", 0), (2, 2, "u", "b", 0)]
    got = {(r.conv_id, r.depth): r.n_convs for r in tt.turn_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_empty_table(spark):
    assert tt.turn_tree(spark.createDataFrame([], SCHEMA)).count() == 0
