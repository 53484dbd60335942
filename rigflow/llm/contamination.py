"""Benchmark decontamination by winnowing.

Texts are cut into words.  Of every span of ``SPAN`` consecutive words, the run of
words inside it with the smallest hash is the span's fingerprint; neighbouring spans
mostly share theirs, which is kept once.  Equal spans have equal fingerprints at the
same distance, so training and benchmark fingerprints are joined, and each match is
extended word by word to both sides.  It is a hit when it reaches the length of a
span.  No shared span of ``SPAN`` words or more is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rigflow.llm.columns import text_key, written
from rigflow.llm.textbytes import Words, chunks, mix, ngrams, within_docs, words
from rigflow.sources.tables import read_table

SPAN = 13
#: Bits of the filter that holds the benchmark's fingerprints: 1 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 23

_WORDS = ArrayType(LongType())
_MARKS = ArrayType(StructType([StructField(x, LongType()) for x in ("place", "length", "fingerprint")] + [StructField(x, _WORDS) for x in ("before", "after")]))


def _run(length):
    """Words in the fingerprint of a span of ``length`` words."""
    return (length + 1) // 2


class Marks(NamedTuple):
    """Fingerprints of texts: the text and the place in it of each, and its hash."""

    owner: np.ndarray
    place: np.ndarray
    fingerprint: np.ndarray


def _marks(found: Words, length: int, own: np.ndarray | None = None) -> Marks:
    """One fingerprint for each run of spans of ``length`` words that share it, in the texts ``own`` (all if None)."""
    runs = ngrams(found.hashes, _run(length))
    starts = within_docs(found.docs, length)
    if own is not None:
        starts = starts[own[np.searchsorted(found.docs, starts, side="right") - 1]]
    least, place = runs[starts], starts.copy()
    for k in range(1, length - _run(length) + 1):
        other = runs[starts + k]
        less = other < least  # of equal ones the first stays, in every copy of a span
        least, place = np.where(less, other, least), np.where(less, starts + k, place)
    place = np.unique(place)
    return Marks(np.searchsorted(found.docs, place, side="right") - 1, place, mix(runs[place] + np.uint64(length)).view(np.int64))


def _around(found: Words, marks: Marks, length: int) -> list[pa.ListArray]:
    """Hashes of the words before each fingerprint (nearest first) and after it, as far as a span can reach."""
    steps = np.arange(length - _run(length))
    before, after = marks.place[:, None] - 1 - steps, marks.place[:, None] + _run(length) + steps
    inside = before >= found.docs[marks.owner][:, None], after < found.docs[marks.owner + 1][:, None]
    return [
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own.sum(axis=1))), pa.int32()), pa.array(found.hashes[at[own]].view(np.int64)))
        for at, own in zip((before, after), inside, strict=True)
    ]


def _item_marks(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The benchmark's fingerprints; an item with fewer words than ``span`` is one span."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            lengths = np.minimum(np.diff(found.docs), span)
            for length in np.unique(lengths[lengths > 0]).tolist():
                marks = _marks(found, length, lengths == length)
                items = batch.column("item").take(pa.array(marks.owner + chunk.first))
                yield pa.RecordBatch.from_arrays(
                    [items, pa.array(np.full(len(items), length, np.int64)), pa.array(marks.fingerprint), *_around(found, marks, length)],
                    ["item", "length", "fingerprint", "before", "after"],
                )


def _candidates(batches: Iterator[pa.RecordBatch], lengths: list[int], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Word count of each document and its fingerprints that may be among the benchmark's."""
    names = [f.name for f in _MARKS.elementType.fields]
    empty = [pa.array([], pa.int64())] * 3 + [pa.array([], pa.list_(pa.int64()))] * 2
    for batch in batches:
        counts, sizes, columns = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [empty]
        for chunk in chunks(batch.column("__text")):
            found = words(chunk)
            owners, parts = [np.zeros(0, np.int64)], [empty]
            for length in lengths:
                marks = _marks(found, length)
                at = marks.fingerprint.view(np.uint64) & np.uint64(FILTER_BITS - 1)
                own = known[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
                marks = Marks(*(x[own] for x in marks))
                owners.append(marks.owner)
                place = marks.place - found.docs[marks.owner]
                parts.append([pa.array(place), pa.array(np.full(len(place), length)), pa.array(marks.fingerprint), *_around(found, marks, length)])
            owner = np.concatenate(owners)
            order = pa.array(np.argsort(owner, kind="stable"))
            counts.append(np.diff(found.docs))
            sizes.append(np.bincount(owner, minlength=len(found.docs) - 1))
            columns.append([pa.concat_arrays(x).take(order) for x in zip(*parts, strict=True)])
        marked = pa.StructArray.from_arrays([pa.concat_arrays(x) for x in zip(*columns, strict=True)], names)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), marked)
        kept = [c for c in batch.schema.names if c != "__text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate(counts)), lists], [*kept, "n_words", "marks"])


def _fingerprint_filter(marks: DataFrame) -> np.ndarray:
    """Bitmap of the fingerprints in ``marks``: a fixed number of bits, so at most 128 K words reach the driver."""
    bit = F.col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    rows = marks.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in rows.collect():
        table[word] = value
    return table.view(np.uint8)


def _common(a: Column, b: Column) -> Column:
    """How many values two arrays have in common from the beginning."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def _extended(marks: DataFrame, tests: DataFrame) -> DataFrame:
    """Stretches of words that texts share with items, from the fingerprints of both: (__row, start, end, items).

    Items that have a fingerprint with the same words around it are compared once, and
    a text's fingerprint gives one row at most, however many items share it.
    """
    alike = tests.groupBy("length", "fingerprint", "before", "after").agg(F.collect_set("item").alias("items"))
    others = alike.groupBy("length", "fingerprint").agg(F.collect_list(F.struct("before", "after", "items")).alias("others"))
    run = F.floor((F.col("length") + 1) / 2)
    reach = F.transform("others", lambda o: F.struct(
        _common(F.col("before"), o["before"]).alias("left"), _common(F.col("after"), o["after"]).alias("right"), o["items"].alias("items"),
    ))
    hits = marks.join(others, ["length", "fingerprint"]).select(
        "__row", "place", run.alias("run"), F.filter(reach, lambda m: m["left"] + run + m["right"] >= F.col("length")).alias("hits")
    )
    # All stretches around a fingerprint overlap in it, so together they are one.
    return hits.where(F.size("hits") > 0).select(
        "__row", (F.col("place") - F.array_max("hits.left")).alias("start"),
        (F.col("place") + F.col("run") + F.array_max("hits.right")).alias("end"), F.flatten("hits.items").alias("items"),
    )


def contamination(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item: str = "item_id", item_text: str = "text", span: int = SPAN) -> DataFrame:
    """How much of each text occurs in the benchmark.

    Words are runs of ASCII letters (either case) and digits and of everything
    beyond ASCII.  Returns the columns ``keep`` of ``docs`` with

    * ``n_words``, and ``n_hit``: words inside a span shared with an item;
    * ``items``: ids (as text, sorted) of the items that share a span.

    One row comes back for each row of ``docs``, repeated rows included; NULL and
    empty texts have no words.  Items without words, or without an id, match nothing.
    """
    tests = items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    schema = "item string, length long, fingerprint long, before array<long>, after array<long>"
    theirs = written(tests.mapInArrow(partial(_item_marks, span=span), schema), "benchmark_fingerprints")
    lengths = sorted(x[0] for x in theirs.select("length").distinct().collect())
    find = partial(_candidates, lengths=lengths, known=_fingerprint_filter(theirs))
    rows = docs.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(keep)), F.monotonically_increasing_id().alias("__row"), F.col(text).alias("__text"))
    schema = StructType([*rows.drop("__text").schema.fields, StructField("n_words", LongType()), StructField("marks", _MARKS)])
    found = written(rows.mapInArrow(find, schema), "contamination")

    hits = _extended(found.select("__row", F.inline("marks")), theirs)
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["reach"], x["end"]).alias("reach"),
            (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(seen["reach"], x["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    by_row = hits.groupBy("__row").agg(covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.drop("marks").join(by_row, "__row", "left").select(
        *(F.col(f"__{i}").alias(c) for i, c in enumerate(keep)),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


#: A text counts as contaminated when at least one word in ``ONE_IN`` is shared with the benchmark.
ONE_IN = 20


def is_contaminated():
    return (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (with a column ``text``) without the rows whose text is contaminated, columns unchanged."""
    keyed = docs.withColumn("__key", text_key(F.col("text")))
    bad = contamination(keyed, items, ["__key"]).where(is_contaminated()).select("__key").distinct()
    return keyed.join(bad, "__key", "left_anti").select(*docs.columns)


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
