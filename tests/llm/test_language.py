"""Profiles learned from one part of the documents, judged on the rest."""

from pyspark.sql import functions as F

from rigflow.llm.language import identify, keep_identified, learn_profiles, run_language_identification


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = run_language_identification(spark, sf001).join(truth, "doc_id")
    assert found.count() == truth.count()
    share = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    profiles = learn_profiles(labelled)
    assert list(profiles) == ["de", "en"]
    rows = [(1, "THE DOG and the cat", "?"), (1, "THE DOG and the cat", "?"), (None, None, None), (2, "", "a"), (3, "12 34 !?", "a"), (4, "𝒳 𐐷 語", "a"), (5, "die katze " * 50_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = [(r.doc_id, r.lang_pred) for r in identify(docs, profiles).collect()]
    assert found[:5] == [(1, "en"), (1, "en"), (None, "und"), (2, "und"), (3, "und")]
    assert found[5][1] in profiles and found[6] == (5, "de")
    kept = keep_identified(docs, profiles)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 5}
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0), profiles).collect() == []
