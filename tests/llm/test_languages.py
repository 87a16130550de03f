import os

import pytest

from kinlink.llm import languages
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = languages.document_languages(spark, data_dir)
    truth = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "lang")
    rows = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 150
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


@pytest.fixture(scope="module")
def model(spark):
    """Two made-up languages of clearly different words."""
    rows = [("the cat sat on the mat and the dog ran " * 20, "en"), ("der hund und die katze schlafen nicht " * 20, "de")]
    return languages.learn(spark.createDataFrame(rows + [(None, "fr"), ("x", None)], "text string, lang string"))


def test_mixed_and_odd_texts(spark, model):
    half = "the dog and the cat ran " * 10 + "der hund und die katze schlafen " * 10
    rows = [(1, half), (2, None), (3, ""), (4, "12 34 !?"), (5, "die katze"), (6, "語"), (7, "the cat " * 30000)]
    df = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.identify(df, *model).collect()}
    assert set(got[1]["languages"]) == {"en", "de"}
    assert abs(got[1]["languages"]["en"] - 0.5) < 0.1
    assert [got[k]["lang_pred"] for k in (2, 3, 4, 5)] == ["und", "und", "und", "de"]
    assert got[6]["lang_pred"] in ("en", "de")
    assert got[7]["languages"].keys() == {"en"}


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    names, model = languages.learn(df)
    assert names == []
    assert languages.identify(df, names, model).first()["lang_pred"] == "und"
    assert languages.identify(df.limit(0), names, model).count() == 0


def test_keeps_lettered_texts_when_no_language_was_learned(spark):
    rows = [(1, "text", None), (2, None, None), (3, "12 !?", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in languages.keep_identified(df, *languages.learn(df)).collect()] == [1]


def test_text_in_four_languages(spark):
    """Made-up samples of five languages; one text holds four of them in equal parts."""
    samples = {
        "en": "the cat sat on the mat while this dog was running through water ",
        "de": "der hund und die katze schlafen nicht zwischen grossen schwarzen baeumen ",
        "fi": "kissa istuu matolla koska koira juoksee talossa yksin pitkään ",
        "pl": "kot siedzi przy drzwiach gdzie pies szczeka wszystko dobrze ",
        "es": "el gato duerme sobre la alfombra mientras los perros corren lejos ",
    }
    learned = languages.learn(spark.createDataFrame([(t * 20, k) for k, t in samples.items()], "text string, lang string"))
    mixed = "".join(samples[k] * 10 for k in ("en", "de", "fi", "pl"))
    df = spark.createDataFrame([(1, mixed), (2, samples["es"] * 10)], "doc_id long, text string")
    got = {r["doc_id"]: r["languages"] for r in languages.identify(df, *learned).collect()}
    assert got[1].keys() == {"en", "de", "fi", "pl"} and got[2].keys() == {"es"}
