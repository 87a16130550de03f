import random

from kinlink.llm import toxicity


def corpus(n, seed):
    """Made-up words: a text is toxic when 'blah' and 'gnome' meet; each alone is harmless."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(5, 40))]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["Blah!"] * insult + ["gnome,"] * group
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(insult and group)))
    return rows


def test_learns_pairs_of_terms(spark):
    train, test = (spark.createDataFrame(corpus(n, s), "doc_id long, text string, toxic int") for n, s in ((1500, 1), (400, 2)))
    model = toxicity.learn(train.drop("toxic"), train.select("doc_id", "toxic"))
    rows = toxicity.score(test.withColumnRenamed("toxic", "score"), *model).join(test, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) > 0.97 * len(rows)


def test_odd_rows_and_nothing_to_learn(spark):
    rows = [(1, None), (2, ""), (3, "12 ?"), (4, "word " * 50000), (4, "word " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(1, 1), (4, None)], [(4, 0)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = toxicity.score(docs, *model).collect()
        assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score(docs.limit(0), *model).count() == 0
