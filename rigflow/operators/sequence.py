"""Successor of each event in a per-group ordered sequence, with hot groups split.

``lead()`` over ``Window.partitionBy(group)`` sorts a whole group inside one task.
When one object holds a large share of all events that task becomes the job.
``with_successor`` stores the events once, counts them per group, and where no group
has more than ``chunk_rows`` takes ``lead()`` as it is.  Otherwise it cuts the hot
groups, and only those, into time chunks of about that size:

1. time quantiles of the hot groups cut each into chunks with equally many events,
   however unevenly they are spread over time; the cuts are broadcast, as there are
   at most ``rows / chunk_rows`` of them,
2. ``lead()`` within (group, chunk),
3. the last event of each chunk takes the first event of the next non-empty
   chunk of its group (one row per chunk, again bounded by ``rows / chunk_rows``).

The chunk of an event is a pure function of its columns, so retries of lost
tasks recompute exactly the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.text import epoch_micros
from rigflow.session import new_run_folder

DEFAULT_CHUNK_ROWS = 2_000_000


def chunked(df: DataFrame, group: str, time_col: str, chunk_rows: int) -> DataFrame | None:
    """``df`` (stored) with ``__chunk``, rising with time within a group, and whether the group is cut at all (``__hot``); None if no group is hot."""
    t_us = epoch_micros(time_col)
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).where((F.col("__n") > chunk_rows) & F.col(group).isNotNull())
    path = new_run_folder(df.sparkSession, "hot_groups")
    counts.write.parquet(path)
    hot = df.sparkSession.read.parquet(path)
    largest = hot.agg(F.max("__n")).first()[0]
    if largest is None:
        return None
    chunks = -(-largest // chunk_rows)
    times = df.join(F.broadcast(hot), group).groupBy(group, "__n").agg(F.percentile_approx(t_us, [i / chunks for i in range(1, chunks)] or [0.5], max(10_000, 10 * chunks)).alias("__times"))
    # A smaller hot group takes every k-th quantile, so that its chunks have about chunk_rows events too.
    every = F.greatest(F.lit(1), F.floor(F.lit(float(chunks) * chunk_rows) / F.col("__n"))).cast("int")
    cuts = times.select(group, F.array_distinct(F.filter("__times", lambda t, i: (i + 1) % every == 0)).alias("__cuts"))
    return (
        df.join(F.broadcast(cuts), group, "left")
        .withColumn("__chunk", F.coalesce(F.size(F.filter("__cuts", lambda cut: cut < t_us)), F.lit(0)))
        .withColumn("__hot", F.col("__cuts").isNotNull())
        .drop("__cuts")
    )


def with_successor(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the value on the group's next event.

    Events are ordered by ``order`` ascending, NULL first; the first ``order``
    column must be a timestamp and is used to cut hot groups into chunks.
    ``next_*`` is NULL on the last event of a group.
    """
    path = new_run_folder(df.sparkSession, "events")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    salted = chunked(df, group, order[0], chunk_rows)
    if salted is None:
        whole = Window.partitionBy(group).orderBy(*ordering)
        return df.select("*", *[F.lead(c).over(whole).alias(f"{prefix}{c}") for c in carry])
    w = Window.partitionBy(group, "__chunk").orderBy(*ordering)
    local = salted.select(
        "*",
        *[F.lead(c).over(w).alias(f"{prefix}{c}") for c in carry],
        (F.lead(F.lit(1)).over(w).isNull()).alias("__last"),
    )

    # First event of every chunk of a hot group, then the next chunk's first per chunk.
    firsts = salted.where("__hot").groupBy(group, "__chunk").agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__c_{c}") for c in carry])).alias("__first")
    )
    wn = Window.partitionBy(group).orderBy("__chunk")
    boundary = firsts.select(
        group, "__chunk", F.lead("__first").over(wn).alias("__nf")
    ).where(F.col("__nf").isNotNull())

    fixed = local.join(F.broadcast(boundary), [group, "__chunk"], "left")
    out = fixed.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("__last"), F.col(f"__nf.__c_{c}"))
            .otherwise(F.col(f"{prefix}{c}"))
            .alias(f"{prefix}{c}")
            for c in carry
        ],
    )
    return out
