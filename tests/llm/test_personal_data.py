import random
import re

from kinlink.llm.personal_data import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kind int")
    out = {}
    for r in personal_data(df).collect():
        out.setdefault(r["doc_id"], []).append((r["kind"], r["start"], r["end"]))
    return {k: sorted(v) for k, v in out.items()}


def test_well_formed_identifiers_equal_plain_patterns(spark):
    """All identifiers are made up."""
    rng = random.Random(6)
    parts = ["a.b@x.example.com", "a@b.c_d@e.f", "a@b", "@", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.2.3.0255",
             "4539 1488 0343 6467", "4539148803436467", "1234567890123", "+1 (555) 555-0100", "+1", "+12 34", "+999999999999999999",
             "é", "𝄞", " ", "-", "x", "7", "\n", ".", "+"]
    rows = [(k, "".join(rng.choice(parts) + " " * rng.randrange(2) for _ in range(rng.randrange(1, 12)))) for k in range(800)]
    rows += [(900, None), (901, ""), (905, "x " * 999 + "a@b.cd")]
    long = [(902, "a" * 200_000), (903, "1" * 200_000), (904, "1 " * 100_000)]
    got = found(spark, rows + long)
    assert not [s for i, _ in long for s in got.get(i, []) if s[0] != "other"]
    for i, text in rows:
        assert [s for s in got.get(i, []) if s[0] != "other"] == brute(text), text[:200]


def test_contexts_reveal_other_identifiers(spark):
    """Made-up forms: staff numbers follow the same words as phone numbers do."""
    rows = [(k, f"Please call me at +1 555 555 0{k:03d} soon") for k in range(30)]
    rows += [(50, "Please call me at 5550-1234x soon"), (51, "it was sold for 12345 coins"), (52, "call me at noon")]
    got = found(spark, rows)
    assert got[50] == [("other", 18, 28)]
    assert 51 not in got and 52 not in got


def test_contexts_reveal_identifiers_written_in_groups(spark):
    """All numbers are made up."""
    rows = [(k, f"Please call me at +1 555 555 0{k:03d} soon") for k in range(30)]
    groups = ["555 010 0199", "06 12 34 56 78", "AB-123-456"]
    rows += [(50 + k, f"Please call me at {group} soon") for k, group in enumerate(groups)]
    rows += [(60, "Please call me at 5550-1234x 10.0.0.1 soon"), (61, "it was sold for 12 345 coins")]
    got = found(spark, rows)
    for k, group in enumerate(groups):
        assert got[50 + k] == [("other", 18, 18 + len(group))]
    assert got[60] == [("ip", 29, 37), ("other", 18, 28)]
    assert 61 not in got


def test_empty_table(spark):
    assert found(spark, []) == {}
