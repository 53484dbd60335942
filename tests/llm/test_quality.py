"""The rule ensemble on labelled documents it has not learned from."""

from pyspark.sql import functions as F

from rigflow.llm.quality import MEASURED, STATISTICS, learn_rules, run_text_quality, text_statistics


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    scored = run_text_quality(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    share = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert share > 0.9


def test_statistics_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "Ab ab AB 12!\nAb ab AB 12!\nx#"), (3, "é " * 40_000)]
    measured = text_statistics(spark.createDataFrame(rows, "digits long, text string"), ["digits"])  # a column called like a statistic
    assert [r.digits for r in measured.collect()] == [1, 2, 3, 3]
    found = measured.select(f"{MEASURED}.*").collect()
    assert all(found[0][x] == found[1][x] == 0 for x in STATISTICS)
    r = found[2]
    assert (r.digits, r.symbols, r.exclamations) == (4 / 28, 1 / 28, 2 / 28)
    assert (r.distinct_words, r.top_word, r.distinct_lines) == (3 / 9, 6 / 9, 2 / 3)
    assert found[3].distinct_words == 1 / 40_000


def test_one_class_only(spark):
    rows = text_statistics(spark.createDataFrame([(1, "a"), (1, "b")], "quality int, text string"), ["quality"])
    rules = learn_rules(rows)
    assert rules.weights == [] and rows.select(rules.score()).first()[0] == 0.75
    assert rows.select(learn_rules(rows.limit(0)).score()).first()[0] == 0.5
