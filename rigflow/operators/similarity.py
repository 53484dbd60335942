"""Near-duplicate texts within a group by exact Jaccard similarity, without all pairs.

Prefix filtering: order every word globally (rarest first).  Two word sets with
Jaccard similarity of at least ``t`` must share a word among the first
``n - ceil(t * n) + 1`` words of each set (``n`` = set size).  Candidate pairs
are those sharing a group and a prefix word, so common words never pair
everything with everything; every candidate is then verified exactly.  No
candidate is dropped, so the result holds every pair above the threshold.

Texts with the same words on the same group are compared as one; its members are
put back into the pairs at the end.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import new_run_folder


def word_sets(text_col: str) -> F.Column:
    """Lower-cased words split on white space, as a set (accents kept)."""
    words = F.split(F.trim(F.lower(F.col(text_col))), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def similar_pairs(
    docs: DataFrame, doc_id: str, group: str, words: str, threshold: float = 0.8
) -> DataFrame:
    """(a, b, group, similarity) for a < b in the same group with Jaccard >= threshold."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(group).alias("grp"), F.sort_array(words).alias("ws")).where(
        F.col("grp").isNotNull() & (F.size("ws") > 0)
    )
    alike = F.min("id").over(Window.partitionBy("grp", "ws"))
    path = new_run_folder(docs.sparkSession, "texts_by_words")
    rows.withColumn("first", alike).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    pairs = _pairs_of_sets(members.where(F.col("id") == F.col("first")).select("id", "grp", "ws").distinct(), threshold)

    a = members.select(F.col("id").alias("x"), F.col("first").alias("id_a"))
    b = members.select(F.col("id").alias("y"), F.col("first").alias("id_b"))
    across = pairs.join(a, "id_a").join(b, "id_b").select("x", "y", "grp", "sim")
    within = a.withColumnRenamed("id_a", "first").join(b.withColumnRenamed("id_b", "first"), "first").where("x < y").join(
        members.where(F.col("id") == F.col("first")).select("first", "grp").distinct(), "first"
    ).select("x", "y", "grp", F.lit(1.0).alias("sim"))
    return across.unionByName(within).select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "grp", "sim")


def _pairs_of_sets(d: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs among different word sets (``id``, ``grp``, ``ws``)."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    tokens = d.select("id", "grp", F.size("ws").alias("n"), F.explode("ws").alias("w"))
    freq = tokens.groupBy("w").agg(F.count(F.lit(1)).alias("f"))
    ranked = tokens.join(freq, "w")
    w = Window.partitionBy("id").orderBy(F.col("f").asc(), F.col("w").asc())
    # prefix length n - ceil(t*n) + 1, in integers
    prefix_len = F.col("n") - F.floor((F.col("n") * num + den - 1) / den) + 1
    prefix = ranked.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= prefix_len).select(
        "id", "grp", "w", "n"
    )
    a = prefix.alias("a")
    b = prefix.alias("b")
    cand = (
        a.join(b, (F.col("a.grp") == F.col("b.grp")) & (F.col("a.w") == F.col("b.w")) & (F.col("a.id") < F.col("b.id")))
        # size filter: t * |A| <= |B| and t * |B| <= |A|
        .where((F.col("a.n") * num <= F.col("b.n") * den) & (F.col("b.n") * num <= F.col("a.n") * den))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.grp").alias("grp"))
        .distinct()
    )
    da = d.select(F.col("id").alias("id_a"), F.col("ws").alias("ws_a"))
    db = d.select(F.col("id").alias("id_b"), F.col("ws").alias("ws_b"))
    scored = cand.join(da, "id_a").join(db, "id_b").select(
        "id_a", "id_b", "grp",
        (F.size(F.array_intersect("ws_a", "ws_b")) / F.size(F.array_union("ws_a", "ws_b"))).alias("sim"),
    )
    return scored.where(F.col("sim") >= threshold)
