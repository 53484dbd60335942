"""The stages over the documents, and over rows with nulls and repeats."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stage(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    drawn = corpus_pipeline.run(spark, tables)
    assert drawn.columns == [*docs.columns, "block", "place"]
    texts = drawn.select("text").distinct()
    assert 0.5 * docs.count() < texts.count() < docs.select("text").distinct().count()
