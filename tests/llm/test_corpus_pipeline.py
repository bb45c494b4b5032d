import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdeimnorst", k=5)) for _ in range(n))
    leaked = text(40)
    docs = [(i, text(60), "en" if i % 2 else None, "web") for i in range(30)]
    docs += [(100, docs[7][1], "en", "copy"), (101, "12 34 --", None, "junk"), (102, None, "en", None), (103, f"{text(9)} {leaked} {text(9)}", "en", "leak")]
    docs += [(104, f"{text(30)} write to made.up@mail.example.com {text(30)}", "en", "mail"), (105, docs[3][1] + " " + text(1), "en", "near"), (5, *docs[5][1:])]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as bigint) as n_chars")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(30)) <= set(got) and not {100, 101, 102, 103} & set(got)
    assert "made.up" not in got[104].text and "<email>" in got[104].text and got[104].n_chars == len(got[104].text)
    assert all(r.lang == "en" and r.token_ids and r.decoded == r.text for r in got.values())


def test_stages_keep_columns_and_take_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, kind int")
    spark.createDataFrame([(0, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[: len(docs.columns)] == docs.columns and out.count() == 0
