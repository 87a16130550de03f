import random

from kinlink.llm import conversations


def brute(rows):
    """Made-up logs: keep what no other conversation starts with, and render it."""
    talks = {}
    for conv, turn, role, text in sorted(set(rows), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        talks.setdefault(conv, []).append((role, text))
    kept = {
        c: t for c, t in talks.items()
        if not any((len(o) > len(t) and o[: len(t)] == t) or (o == t and d < c) for d, o in talks.items())
    }
    return {c: "".join(f"<|{r or 'unknown'}|>\n{x or ''}<|end|>\n" for r, x in t) for c, t in kept.items()}


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            text = "hello" if turn == 0 else rng.choice(["a", "b", None, ""])
            rows.append((conv, turn * 2, "user" if turn % 2 == 0 else "assistant", text))
    rows += rows[:40] + [(900, None, None, None), (901, 1, "user", "x"), (901, 1, "user", "y"), (902, 0, "user", "é" * 999)]
    rows += [(903, k, "user", str(k)) for k in range(700)] + [(904, k, "user", str(k)) for k in range(500)]
    for size in (256, 4):
        monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
        df = spark.createDataFrame([(*r, 3) for r in rows], "conv_id long, turn long, role string, text string, place int")
        parts = {}
        for r in conversations.format_conversations(df).collect():
            parts.setdefault(r["conv_id"], []).append((r["part"], r["transcript"]))
        assert {c: "".join(t for _, t in sorted(p)) for c, p in parts.items()} == brute(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.format_conversations(df).count() == 0
