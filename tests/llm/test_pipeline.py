import os

import corpus_pipeline
from tests.conftest import data_root


def test_each_stage_removes_what_it_is_for(spark):
    """Made-up documents: a clean one, and one for every reason to go."""
    folder = os.path.join(data_root(), "sf0.001")
    leak = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first()["text"]
    clean = " ".join(f"clear{k}" for k in range(60))
    other = " ".join(f"other{k}" for k in range(300))
    rows = [(1, clean), (2, "12 34"), (3, None), (4, clean.replace(" ", "  ")), (5, other), (6, other + " end"), (7, "see " + leak)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[1, 4, 5, 6, 7], [4, 5, 6, 7], [4, 5, 7], [4, 5]]


def test_runs_over_given_documents(spark):
    packed = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001"))
    assert packed.count() > 100


def test_empty_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, folder).count() == 0
