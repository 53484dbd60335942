"""Exact medians per group without holding a group in one task.

``exact_median`` finds, per group, the values at the two middle ranks by
narrowing a value interval: each pass counts the group's values in ``bins``
equal-width bins of the current interval (a partial aggregate: every map task
sends at most ``bins`` counts per group and target), keeps the bin holding the
wanted rank, and repeats.  Values are integers (for instance microseconds), so
after ``ceil(log_bins(range))`` passes the interval is one value wide and holds
the exact answer.  The small per-group interval table is written to the
checkpoint folder after each pass, so the plan of each pass stays short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import new_run_folder

DEFAULT_BINS = 4096
# Interval tables up to this many groups are broadcast to the value scan.
BROADCAST_GROUPS = 100_000


def exact_median(df: DataFrame, group: str, value: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """(group, n, median) with the exact median of the integer column ``value`` (NULLs ignored)."""
    spark = df.sparkSession
    root = new_run_folder(spark, "median")
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("long").alias("v")).where(F.col("v").isNotNull())
    # Every pass reads the values, so what they are made from is computed once.
    vals.write.parquet(f"{root}/values")
    vals = spark.read.parquet(f"{root}/values")
    stats = vals.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    # target 0 is the lower middle rank, target 1 the upper one (equal for odd counts)
    targets = stats.select(
        "g", "n", F.explode(F.array(
            F.struct(F.lit(0).alias("t"), F.floor((F.col("n") - 1) / 2).cast("long").alias("k")),
            F.struct(F.lit(1).alias("t"), F.floor(F.col("n") / 2).cast("long").alias("k")),
        )).alias("x"), "lo", "hi",
    ).select("g", "n", "x.t", "x.k", "lo", "hi")
    targets.write.parquet(f"{root}/pass=0")
    targets = spark.read.parquet(f"{root}/pass=0")
    summary = targets.agg(F.max(F.col("hi") - F.col("lo") + 1).alias("span"), F.count(F.lit(1)).alias("rows")).first()
    span, groups = summary["span"] or 1, (summary["rows"] or 0) // 2
    passes = 0 if span <= 1 else math.ceil(math.log(span) / math.log(bins)) + 1

    for p in range(1, passes + 1):
        t = targets.withColumn("w", F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(bins))).cast("long"))
        t = t.withColumnRenamed("g", "tg")
        side = F.broadcast(t) if groups <= BROADCAST_GROUPS else t
        # NULL is a group of its own, so the group keys compare null-safely
        inside = (
            vals.join(side, vals["g"].eqNullSafe(side["tg"]))
            .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
            .drop("tg")
        )
        counts = inside.groupBy(
            "g", "n", "t", "k", "lo", "hi", "w", F.floor((F.col("v") - F.col("lo")) / F.col("w")).alias("b")
        ).agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("g", "t").orderBy("b")
        cum = counts.withColumn("before", F.sum("c").over(w) - F.col("c"))
        chosen = cum.where((F.col("before") <= F.col("k")) & (F.col("k") < F.col("before") + F.col("c"))).select(
            "g", "n", "t",
            (F.col("k") - F.col("before")).alias("k"),
            (F.col("lo") + F.col("b") * F.col("w")).alias("lo"),
            F.least(F.col("hi"), F.col("lo") + (F.col("b") + 1) * F.col("w") - 1).alias("hi"),
        )
        chosen.write.parquet(f"{root}/pass={p}")
        targets = spark.read.parquet(f"{root}/pass={p}")

    return targets.groupBy(F.col("g").alias(group), "n").agg(
        (F.sum("lo").cast("double") / F.lit(2.0)).alias("median")
    )
