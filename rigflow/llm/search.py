"""Ranked lexical search: the best documents for each query text.

Queries come in blocks.  A document is reduced to the terms that a block's
queries have, ordered from the most to the least frequent, so that documents
with the same frequent terms share a path of a tree.  For each branch the
largest count of every term and the smallest length factor bound the score that
any document below can have.  A depth-first walk leaves a query's branches as
soon as they can't reach its best documents so far, and scores the documents of
the small branches that remain.  Each task keeps its own best documents of each
query; Spark ranks those together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.llm.columns import written
from rigflow.llm.textbytes import chunks, words
from rigflow.sources.tables import read_table

TOP = 50
#: Queries whose terms a task holds at a time; more queries take more passes.
BLOCK = 1000
#: Branches of up to so many documents are scored document by document.
LEAF = 64


class Queries(NamedTuple):
    """The terms of a block of queries: hashes of all terms, and the terms of each query in order with where each query starts."""

    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray


def _queries(texts: pa.Array) -> tuple[np.ndarray, Queries]:
    """Which texts have terms, and the different terms of those."""
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for chunk in chunks(texts):
        found = words(chunk)
        owners.append(np.repeat(np.arange(chunk.first, chunk.last), np.diff(found.docs)))
        hashes.append(found.hashes)
    vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    size = max(len(vocabulary), 1)
    pairs = np.unique(np.concatenate(owners) * size + terms.reshape(-1))
    own, starts = np.unique(pairs // size, return_index=True)
    return own, Queries(vocabulary, pairs % size, starts)


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and its counts of the terms in ``vocabulary``."""
    size = len(vocabulary)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            at = np.minimum(np.searchsorted(vocabulary, found.hashes), size - 1)
            hit = np.flatnonzero(vocabulary[at] == found.hashes)
            owner = np.searchsorted(found.docs, hit, side="right") - 1
            pairs, times = np.unique(owner * size + at[hit], return_counts=True)
            starts = pa.array(np.searchsorted(pairs // size, np.arange(chunk.last - chunk.first + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(chunk.first, chunk.last - chunk.first),
                    pa.array(np.diff(found.docs)),
                    pa.ListArray.from_arrays(starts, pa.array(pairs % size, pa.int32())),
                    pa.ListArray.from_arrays(starts, pa.array(times, pa.int32())),
                ],
                ["id", "n", "terms", "times"],
            )


class _Best:
    """The best documents of each query so far, ordered by score and then by id."""

    def __init__(self, n_queries: int, top: int):
        self.scores = np.zeros((n_queries, top), np.int64)
        self.ids = np.full((n_queries, top), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score that a document must at least have to enter; never 0."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer the documents ``ids`` to ``queries``; ``scores`` has a row for each query."""
        own = (scores >= self.least()[queries][:, None]).any(axis=1)
        queries, scores = queries[own], scores[own]
        if len(queries) == 0:
            return
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)


def _branches(following: np.ndarray) -> list[np.ndarray]:
    """Places grouped by the value there; neighbouring small groups stay together."""
    order = np.argsort(following, kind="stable")
    bounds = [0, *(np.flatnonzero(np.diff(following[order])) + 1).tolist(), len(order)]
    out, first = [], 0
    for a, b in zip(bounds, bounds[1:]):
        if b - first > LEAF and a > first:
            out.append(order[first:a])
            first = a
    return [*out, order[first:]]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, rank: np.ndarray, n_docs: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    best = _Best(len(queries.starts), top)
    bounds_of = np.append(queries.starts, len(queries.terms))
    for batch in batches:
        ids = batch.column("id").to_numpy()
        lists = batch.column("terms")
        starts = lists.offsets.to_numpy()
        sizes = np.diff(starts)
        terms, times = lists.values.to_numpy()[starts[0] :], batch.column("times").values.to_numpy()[starts[0] :].astype(np.int64)
        terms, times, starts = terms[: sizes.sum()], times[: sizes.sum()], starts - starts[0]
        order = np.lexsort((rank[terms], np.repeat(np.arange(len(ids)), sizes)))
        terms, times = terms[order], times[order]
        factor = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_terms

        stack = [(np.flatnonzero(sizes), 0, np.arange(len(queries.starts)))]
        while stack:
            docs, depth, active = stack.pop()
            if len(docs) == 0:
                continue
            size = sizes[docs]
            entries = np.arange(size.sum()) + np.repeat(starts[docs] - np.cumsum(size) + size, size)
            most = np.zeros(len(weights), np.int64)
            np.maximum.at(most, terms[entries], times[entries])
            limit = weights * (1_000_000_000 * most // (1000 * most + 20 * factor[docs].min()))
            active = active[np.add.reduceat(limit[queries.terms], queries.starts)[active] >= best.least()[active]]
            if len(active) == 0:
                continue
            ended = True
            while len(docs) > LEAF:  # follow the path while all documents share it
                following = np.where(size > depth, terms[np.minimum(starts[docs] + depth, len(terms) - 1)], -1)
                depth += 1
                if following.min() != following.max():
                    parts = _branches(np.where(following < 0, -1, rank[following]))
                    if len(parts) > 1:
                        stack += [(docs[p], depth if following[p].min() == following[p].max() else depth - 1, active) for p in parts]
                        ended = False
                        break
                elif following[0] < 0:
                    break
            if not ended:
                continue
            wanted = np.concatenate([queries.terms[bounds_of[q] : bounds_of[q + 1]] for q in active])
            firsts = np.concatenate([[0], np.cumsum(bounds_of[active + 1] - bounds_of[active])[:-1]])
            for some in np.array_split(docs, -(-len(docs) // LEAF)):
                size = sizes[some]
                entries = np.arange(size.sum()) + np.repeat(starts[some] - np.cumsum(size) + size, size)
                parts = np.zeros((len(weights), len(some)), np.int64)
                owner = np.repeat(np.arange(len(some)), size)
                parts[terms[entries], owner] = weights[terms[entries]] * (1_000_000_000 * times[entries] // (1000 * times[entries] + 20 * factor[some][owner]))
                best.add(active, ids[some], np.add.reduceat(parts[wanted], firsts, axis=0))
    query, place = np.nonzero(best.scores)
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])], ["query", "id", "score"])


def _best_of_block(rows: DataFrame, block: pa.Table, top: int) -> DataFrame | None:
    own, queries = _queries(block.column("text").combine_chunks())
    if len(own) == 0:
        return None
    counted = written(rows.mapInArrow(partial(_term_counts, vocabulary=queries.vocabulary), "id long, n long, terms array<int>, times array<int>"), "term_counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if n_docs == 0:
        return None
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    rank = np.empty(len(holding), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
    search = partial(_search, queries=queries, weights=weights, rank=rank, n_docs=n_docs, n_terms=n_terms, top=top)
    found = counted.mapInArrow(search, "query long, id long, score long")
    names = rows.sparkSession.createDataFrame(pa.table({"query": np.arange(len(own)), "item": block.column("item").take(pa.array(own))}))
    return found.join(F.broadcast(names), "query").select("item", "id", "score")


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item by score: item, rank (from 1), document key (an integer) and score.

    Terms are runs of ASCII letters (either case) and digits and of everything
    beyond ASCII.  An item's rows count as one text.  A score sums, over the
    item's different terms, the term's weight (rarer terms weigh more) times its
    count in the document, damped for frequent terms and long documents.  Equal
    scores are ordered by key; repeated rows are ranked each by itself.  Documents
    with a score of 0 are left out, and so are rows and items without a key and
    items without terms.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    asked = written(asked.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")), "search_items")
    n_blocks = -(-asked.count() // BLOCK)
    part = F.pmod(F.xxhash64("item"), F.lit(max(n_blocks, 1)))
    found = [_best_of_block(rows, asked.where(part == k).toArrow(), top) for k in range(n_blocks)]
    found = [x for x in found if x is not None] or [asked.limit(0).select("item", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item: item_id, rank, doc_id, score."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
