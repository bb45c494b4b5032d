import os

from pyspark.sql import functions as F

from eddy.llm import langid
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    got = langid.document_languages(spark, folder).join(docs, "doc_id")
    n, right, lowest, highest = got.where("held_out").agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")
    ).first()
    assert n > 100 and right > 0.98 and 0 <= lowest and highest <= 1


def test_odd_rows(spark):
    rows = [(i, w * 9, lang, 0) for i, (w, lang) in enumerate([("the house and ", "en"), ("das haus und ", "de"), ("la casa y ", "es"), ("zzz qqq ", "xx")] * 6)]
    rows += [(100, None, "en", 1), (101, "", "en", 1), (102, "12 34 !", "de", 1), (102, "12 34 !", "de", 1), (None, "the house", None, 1)]
    rows += [(103, "und das haus " * 50_000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int")
    got = langid.with_language(docs, langid.fit_languages(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None and r.doc_id < 100:
            assert r.lang_pred == r.lang
        elif r.doc_id in (100, 101, 102):
            assert (r.lang_pred, r.lang_score) == ("und", 0.0)
    kept = {r.doc_id: r.lang for r in langid.identified_only(docs).collect()}
    assert set(kept) == {*range(24), None, 103} and kept[103] == "de" and kept[None] == "en"
    assert langid.identified_only(docs.where("false")).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "--", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in langid.with_language(docs, langid.fit_languages(docs)).collect()] == ["und", "und"]
    assert [r.doc_id for r in langid.identified_only(docs).collect()] == [1]


def test_all_languages_are_learned(spark, monkeypatch):
    """Also rare ones among many, from a sample with a bound for all together."""
    monkeypatch.setattr(langid, "SAMPLE", 1300)
    words = lambda i: f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 2} {chr(97 + i % 13) * 2}{chr(98 + i // 13) * 3} "
    rows = [(words(i) * 9 + "x" * k, f"l{i:03d}") for i in range(130) for k in range(10)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = langid.with_language(docs, langid.fit_languages(docs)).collect()
    assert len({r.lang_pred for r in got}) == 130
    assert sum(r.lang_pred == r.lang for r in got) > 0.95 * len(got)
