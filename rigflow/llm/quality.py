"""Text quality scores from a sparse ensemble of rules.

Each text is reduced to a few statistics.  Shallow random trees over labelled
texts propose conjunctions of thresholds ("symbols > 0.1 and distinct_words <=
0.4"), a logistic regression with an L1 penalty keeps the few that matter, and
what is left is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rigflow.llm.columns import held_out, learnable, written
from rigflow.llm.textbytes import Chunk, Words, byte_values, chunks, words
from rigflow.sources.tables import read_table

STATISTICS = [
    "log_words", "word_bytes", "upper_case", "digits", "symbols", "exclamations", "blanks",
    "distinct_words", "top_word", "distinct_lines", "line_words",
]
#: The column that holds them.
MEASURED = "text_statistics"
#: Labelled texts that the trees and the regression see at most; which ones is decided by a hash of the id.
TRAINING_ROWS = 20_000

_LINES = byte_values(np.arange(256) != 10, fold_case=False)


def _byte_set(of: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(of.encode())] = True
    return out


_SETS = {
    "upper_case": _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _byte_set("0123456789"),
    "symbols": _byte_set("#$%&*+/<=>@\\^_`{|}~[]"),
    "exclamations": _byte_set("!?"),
    "blanks": _byte_set(" \t\r\n"),
}


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repetition(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct items of each document, and how often its most frequent one occurs."""
    n = len(found.docs) - 1
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(found.docs))
    keys = np.sort((owner << np.uint64(50)) | (found.hashes >> np.uint64(14)))
    distinct, most = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if len(keys):
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        owners = (keys[new] >> np.uint64(50)).astype(np.int64)
        np.add.at(distinct, owners, 1)
        np.maximum.at(most, owners, np.diff(np.append(new, len(keys))))
    return distinct, most


def _statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    size, heads = np.diff(chunk.offsets), chunk.offsets[:-1]
    total = {
        name: np.add.reduceat(np.append(table[chunk.data], False), heads, dtype=np.int64) * (size > 0)
        for name, table in _SETS.items()
    }
    in_words, in_lines = words(chunk), words(chunk, _LINES)
    n_words, n_lines = np.diff(in_words.docs), np.diff(in_lines.docs)
    distinct, most = _repetition(in_words)
    lines, _ = _repetition(in_lines)
    return {name: _share(x, size) for name, x in total.items()} | {
        "log_words": np.log1p(n_words),
        "word_bytes": _share(size - total["blanks"], n_words),
        "distinct_words": _share(distinct, n_words),
        "top_word": _share(most, n_words),
        "distinct_lines": _share(lines, n_lines),
        "line_words": _share(n_words, n_lines),
    }


def _add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_statistics(chunk) for chunk in chunks(batch.column("__text"))]
        kept = [c for c in batch.schema.names if c != "__text"]
        found = [pa.array(np.concatenate([p[x] for p in parts]) if parts else [], pa.float64()) for x in STATISTICS]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.StructArray.from_arrays(found, STATISTICS)], [*kept, "__found"])


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``MEASURED``, a struct of all ``STATISTICS`` of the whole text (NULL: empty).

    Kept columns may be called like a statistic.
    """
    rows = docs.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(keep)), F.col(text).alias("__text"))
    found = StructType([StructField(x, DoubleType()) for x in STATISTICS])
    return rows.mapInArrow(_add_statistics, StructType([*rows.drop("__text").schema.fields, StructField("__found", found)])).toDF(*keep, MEASURED)


class Bound(NamedTuple):
    """One side of a threshold."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(MEASURED)[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Bound, ...]


def rule_column(rule: Rule) -> Column:
    """1 where every bound of the rule holds, else 0."""
    return reduce(and_, (b.column() for b in rule)).cast("double")


def tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree to a node below it."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
        yield from tree_rules(node.leftChild(), (*path, Bound(name, False, threshold)))
        yield from tree_rules(node.rightChild(), (*path, Bound(name, True, threshold)))


class RuleEnsemble(NamedTuple):
    intercept: float
    weights: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Probability of good quality as an expression over the statistics."""
        margin = reduce(lambda total, x: total + rule_column(x[0]) * x[1], self.weights, F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))


def learn_rules(labelled: DataFrame, trees: int = 30, depth: int = 3, penalty: float = 0.001, seed: int = 11) -> RuleEnsemble:
    """Fit rules on rows holding ``MEASURED`` and ``quality`` (1 good, 0 bad).

    With no row, or rows of one class only, the ensemble has no rule and scores
    every text with the smoothed share of good rows.
    """
    good, rows = labelled.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("quality")).first()
    if good in (0, rows):
        share = (good + 1) / (rows + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    label = F.col("quality").cast("double").alias("label")
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed)
    fitted = forest.fit(vectors.transform(labelled.select(f"{MEASURED}.*", label)).select("features", "label"))
    rules = sorted({rule for tree in fitted.trees for rule in tree_rules(tree._java_obj.rootNode())})
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = labelled.select(label, *(rule_column(r).alias(n) for r, n in zip(rules, names, strict=True)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("features", "label"))
    return RuleEnsemble(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w])


def run_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Learns from the labels of two thirds of the documents; ``held_out`` marks the
    rest.  Documents labelled both ways are not learned from.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(learnable(F.col("doc_id")) & F.col("quality").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("__most")).where("quality = __most")
    stats = written(text_statistics(docs, ["doc_id"]), "quality")
    sample = stats.join(labels.drop("__most"), "doc_id").orderBy(F.xxhash64("doc_id"), MEASURED).limit(TRAINING_ROWS)
    rules = learn_rules(written(sample, "quality"))
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
