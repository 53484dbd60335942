"""From raw documents to a training mix.

Each stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps; ``run`` stores every stage's result and hands it to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import learnable, written
from rigflow.llm.contamination import drop_contaminated
from rigflow.llm.language import keep_identified, learn_profiles
from rigflow.llm.mixing import mix_sources
from rigflow.llm.secrets import redact_secrets
from rigflow.llm.similar import keep_one_of_each
from rigflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the documents are labelled with."""
    return keep_identified(docs, learn_profiles(docs.where(learnable(F.col("doc_id")))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a twentieth of their words or more with the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the documents to the sources' mixture weights, with the place of each in the training order."""
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("decontaminate", decontaminate),
    ("remove_secrets", remove_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
