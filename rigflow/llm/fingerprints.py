"""Document fingerprints from words that are neither common nor rare.

The lexicon holds the words whose document frequency lies in a band.  A text is
reduced to its distinct lexicon words in sorted order; the lexicon is dealt at
random into subsets, and the fingerprint is one hash for each subset.  Small edits
outside the lexicon change nothing, and an edit inside it changes one hash.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rigflow.sources.tables import read_table

SUBSETS = 32
_WIDTH = 8
_EMPTY = "0" * _WIDTH


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def learn_lexicon(docs: DataFrame, text: str = "text", rarest: float = 0.01, commonest: float = 0.2) -> Column:
    """Words that occur in a share of the texts from ``rarest`` to ``commonest``, as a lookup table.

    The table is bounded: with d distinct words in the average text, at most
    d / ``rarest`` words can be in so many texts (some thousands as a rule).  It is an
    array of slots; a word's hash is in the slot that its remainder names.
    """
    texts = docs.where(F.col(text).isNotNull())
    n = texts.count()
    counts = texts.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    words = [r.term for r in counts.where(F.col("count").between(rarest * n, commonest * n)).select("term").collect()]
    slots: list[list[int]] = [[] for _ in range(max(16, 2 * len(words)))]
    for word in sorted(words):
        slots[word % len(slots)].append(word)
    return F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Hexadecimal hashes of the text's words in each subset of the lexicon, eight digits each; zeros for none.

    A text without lexicon words is hashed by all its words, and one without any
    words (NULL counts as empty) by its characters.  Equal texts have equal fingerprints.
    """
    text = F.coalesce(text, F.lit(""))
    size = F.size(lexicon)
    mine = F.filter(terms(text), lambda t: F.array_contains(F.element_at(lexicon, (F.pmod(t, size) + 1).cast("int")), t))
    # One-element arrays stand for names, so that each list is worked out once.
    chosen = F.transform(F.array(mine), lambda m: F.when(F.size(m) > 0, m).when(F.size(terms(text)) > 0, terms(text)).otherwise(F.array(F.xxhash64(text))))

    def digest(words: Column) -> Column:
        def part(k: Column) -> Column:
            own = F.filter(words, lambda t: F.shiftrightunsigned(t, 40).bitwiseAND(SUBSETS - 1) == k)
            return F.when(F.size(own) > 0, F.right(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), F.lit(_WIDTH))).otherwise(_EMPTY)

        return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), part), ""))

    return F.element_at(F.transform(F.transform(chosen, lambda m: F.array_sort(m)), digest), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either fingerprint has words of, 0 to 1."""
    part = lambda x, k: F.substr(x, k * _WIDTH + 1, F.lit(_WIDTH))
    places = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    used = F.filter(places, lambda k: (part(a, k) != _EMPTY) | (part(b, k) != _EMPTY))
    same = F.filter(used, lambda k: part(a, k) == part(b, k))
    return F.when(F.size(used) > 0, F.size(same) / F.size(used)).otherwise(1.0)


def _stretch(rows: DataFrame, key: str) -> Column:
    """Number of the stretch that a key lies in, rising with the key; -1 for NULL."""
    n = math.ceil(math.sqrt(rows.count() + 1))
    quantiles = rows.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    cuts = sorted(set(quantiles))
    # Cuts are looked up in two steps, first the group and then the place in it.
    size = math.isqrt(len(cuts)) + 1
    groups = [cuts[i : i + size] for i in range(0, len(cuts), size)]
    up_to = lambda values: F.size(F.filter(values, lambda cut: cut <= F.col(key)))
    group = up_to(F.from_json(F.lit(json.dumps([g[0] for g in groups])), "array<bigint>"))
    inside = up_to(F.get(F.from_json(F.lit(json.dumps(groups)), "array<array<bigint>>"), group - 1))
    return F.when(F.col(key).isNull(), -1).when(group == 0, 0).otherwise((group - 1) * size + inside).cast("long")


def with_next(rows: DataFrame, key: str, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row that follows in descending ``key``; the first follows the last.

    ``derived`` are further columns to add first, which get a ``next_`` of their own.

    ``key`` is a whole number; NULL comes last, and rows with one key are ordered by
    their hash.  The keys are cut at quantiles into about as many stretches as a stretch
    has rows, so neither the stretches nor their list is too much for a task, however
    the keys are spread.  Each stretch also gets the first row of the one below it.
    """
    stretch = _stretch(rows, key)
    derived = derived or {}
    placed = rows.withColumns({"__stretch": stretch, "__borrowed": F.lit(False)} | derived)
    order = Window.orderBy(F.desc("__stretch"))
    heads = rows.groupBy(stretch.alias("__stretch")).agg(F.max(key).alias("__head"))
    above = F.coalesce(F.lag("__stretch").over(order), F.min("__stretch").over(Window.partitionBy()))
    heads = heads.select(F.col("__stretch").alias("__own"), "__head", above.alias("__above"))
    # One row per stretch, so the list grows with the square root of the rows and may be sent to every task.
    first = rows.withColumn("__stretch", stretch).join(F.broadcast(heads), (F.col("__stretch") == F.col("__own")) & F.col(key).eqNullSafe(F.col("__head")))
    first = first.withColumns({"__stretch": F.col("__above"), "__borrowed": F.lit(True)} | derived).select(placed.columns)
    within = Window.partitionBy("__stretch").orderBy("__borrowed", F.desc_nulls_last(key), F.xxhash64(*columns))
    following = placed.unionByName(first).withColumns({f"next_{c}": F.lead(c).over(within) for c in [*columns, *derived]})
    return following.where(~F.col("__borrowed")).drop("__stretch", "__borrowed")


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it withstands an edit.

    The edited text has its second half replaced by the beginning of the next
    document in descending doc_id.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = learn_lexicon(docs)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    rows = with_next(docs, "doc_id", ["text"], {"fingerprint": fingerprint(F.col("text"), lexicon)}).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")
    )
    rows = rows.select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited"), lexicon).alias("edited_fingerprint"))
    near = likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near, "near_next")
