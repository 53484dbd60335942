"""Mix sources by temperature.

Each source's share of all tokens is raised to an exponent between 1 (the shares
as they are) and 0 (all sources alike) and normalised.  The exponent is bisected
until the weights are as even as asked for, without repeating any source too
often.  A source is then read in blocks, each a random permutation of all its
documents; the last block is cut where the source's token budget is used up.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rigflow.llm.columns import written
from rigflow.sources.tables import read_table

#: Exponents tried in one pass: five halvings of the interval at once.
_TRIED = 31
_DIGIT, _DIGITS = 12, 4


class Goal(NamedTuple):
    """What the weights should meet.

    evenness: entropy of the weights as a share of the highest possible, 0 to 1.
    repeats: how often a source may be read at most; outranks ``evenness``.
    budget: tokens to draw, as a multiple of all tokens there are; at most ``repeats``.
    """

    evenness: float = 0.95
    repeats: float = 4.0
    budget: float = 1.0


def count_tokens(text: Column) -> Column:
    """Number of runs of non-blank characters; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _measure(sources: DataFrame, exponents: list[float], budget: float) -> list[tuple[float, float, float]]:
    """(exponent, evenness, most repeats) of the weights that each exponent gives."""
    power = F.exp(F.col("exponent") * F.log("share"))
    rows = (
        sources.withColumn("exponent", F.explode(F.lit(exponents)))
        .groupBy("exponent")
        .agg(F.sum(power).alias("z"), F.sum(power * F.col("exponent") * F.log("share")).alias("s"), F.max(power / F.col("share")).alias("most"), F.count("*").alias("n"))
        .collect()
    )
    return sorted((r.exponent, (math.log(r.z) - r.s / r.z) / math.log(r.n) if r.n > 1 else 1.0, budget * r.most / r.z) for r in rows)


def find_exponent(sources: DataFrame, goal: Goal, passes: int = 4) -> float:
    """The largest exponent that is even enough, or a larger one if ``repeats`` asks for it.

    ``sources`` has one row per source with its ``share`` of all tokens, above 0.
    Both measures fall as the exponent grows, so each bound is bisected.
    """
    def bisect(low_side) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(passes):
            step = (high - low) / (_TRIED + 1)
            inner = _measure(sources, [low + step * (i + 1) for i in range(_TRIED)], goal.budget)
            below = [e for e, even, most in inner if low_side(even, most)]
            above = [e for e, even, most in inner if not low_side(even, most)]
            low, high = max(below, default=low), min(above, default=high)
        return low, high

    (_, even, most), (_, _, flat) = _measure(sources, [1.0], goal.budget)[0], _measure(sources, [0.0], goal.budget)[0]
    by_evenness = 1.0 if even >= goal.evenness else bisect(lambda even, _: even >= goal.evenness)[0]
    by_repeats = 0.0 if flat <= goal.repeats else bisect(lambda _, most: most > goal.repeats)[1]
    return max(by_evenness, by_repeats)


def _digit(key: str, level: int) -> Column:
    """Twelve bits of a key, the highest first."""
    return F.shiftrightunsigned(F.col(key), 64 - _DIGIT * (level + 1)).bitwiseAND((1 << _DIGIT) - 1)


def plan_mixture(rows: DataFrame, goal: Goal = Goal()) -> DataFrame:
    """How often to read each source: (source, weight, blocks, cut, length).

    ``rows`` has ``source``, ``tokens`` and ``key``, a random 64-bit value that orders the
    source's documents.  ``blocks`` permutations are read whole and one more up to
    the keys whose first 48 bits are below ``cut``; ``length`` is the budget in blocks.
    The cut is found digit by digit from sums, so no source is ever sorted.
    """
    if goal.budget > goal.repeats:
        raise ValueError("the budget needs more repeats than the goal allows")
    totals = written(rows.where("tokens > 0").groupBy("source").agg(F.sum("tokens").alias("total")), "mixing")
    everything = totals.agg(F.sum("total")).first()[0]
    if not everything:
        return totals.select("source", F.lit(0.0).alias("weight"), F.lit(0).alias("blocks"), F.lit(0).cast("long").alias("cut"), F.lit(1.0).alias("length"))
    shares = totals.withColumn("share", F.col("total") / everything)
    exponent = find_exponent(shares, goal)
    power = F.exp(exponent * F.log("share"))
    z = shares.agg(F.sum(power)).first()[0]
    plan = shares.withColumn("weight", power / z).withColumn("length", F.col("weight") * goal.budget / F.col("share"))
    plan = plan.withColumn("blocks", F.floor("length").cast("int")).withColumn("left", (F.col("length") - F.col("blocks")) * F.col("total"))
    plan = plan.select("source", "weight", "blocks", "length", "left", F.lit(0).cast("long").alias("cut"))
    for level in range(_DIGITS):
        # Of the documents whose keys agree with the cut so far, sum up the next digit's groups.
        near = F.shiftrightunsigned("key", 64 - _DIGIT * level) == F.col("cut") if level else F.lit(True)
        groups = (
            rows.join(plan.select(F.col("source").alias("own"), "cut"), F.col("source").eqNullSafe(F.col("own")))
            .where(near & (F.col("tokens") > 0))
            .groupBy("own", _digit("key", level).alias("digit"))
            .agg(F.sum("tokens").alias("tokens"))
        )
        before = F.sum("tokens").over(Window.partitionBy("own").orderBy("digit"))
        groups = groups.withColumn("until", before).join(plan.select(F.col("source").alias("mine"), "left"), F.col("own").eqNullSafe(F.col("mine")))
        fits = groups.where(F.col("until") <= F.col("left")).groupBy("own").agg(F.max("digit").alias("digit"), F.max("until").alias("used"))
        joined = plan.join(fits, F.col("source").eqNullSafe(F.col("own")), "left")
        cut = F.shiftleft("cut", _DIGIT) + F.coalesce(F.col("digit") + 1, F.lit(0))
        plan = written(joined.select("source", "weight", "blocks", "length", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"), cut.alias("cut")), "mixing")
    return plan.select("source", "weight", "blocks", "cut", "length")


def order_key(docs: DataFrame) -> Column:
    """A random value for each document, from all its columns: repeated rows share one."""
    return F.xxhash64(*(F.col(c) for c in docs.columns))


def mix_sources(docs: DataFrame, goal: Goal = Goal()) -> DataFrame:
    """``docs`` (with ``source`` and ``text``) drawn to the mixture's weights.

    A row comes back once for each block that reads it, with ``block`` and
    ``place``, 0 to 1: reading in the order of ``place`` keeps the mixture's weights
    throughout.  NULL counts as a source.  Texts without tokens are left out, as
    they have no share; repeated rows are drawn together.
    """
    docs = docs.drop("block", "place")
    key = order_key(docs)
    rows = written(docs.select("source", count_tokens(F.col("text")).alias("tokens"), key.alias("key")), "mixing")
    plan = plan_mixture(rows, goal).select(F.col("source").alias("__source"), "blocks", "cut", "length").withColumnsRenamed({"blocks": "__blocks", "cut": "__cut", "length": "__length"})
    joined = docs.withColumn("__key", key).join(plan, F.col("source").eqNullSafe(F.col("__source")))
    partly = F.shiftrightunsigned("__key", 64 - _DIGIT * _DIGITS) < F.col("__cut")
    last = F.col("__blocks") + partly.cast("int") - 1
    drawn = joined.where((last >= 0) & F.col("text").rlike(r"\S")).withColumn("block", F.explode(F.sequence(F.lit(0), last)))
    # Whole blocks are shuffled anew; the cut one keeps the order in which it was cut.
    unit = lambda x: F.shiftrightunsigned(x, 12) / F.lit(float(1 << 52))
    within = F.when(F.col("block") < F.col("__blocks"), unit(F.xxhash64("__key", "block"))).otherwise(unit(F.col("__key")))
    return drawn.select(*docs.columns, "block", F.least((F.col("block") + within) / F.col("__length"), F.lit(1.0)).alias("place"))


def run_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of the documents after mixing their sources: doc_id, source, block, place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "block", "place")
