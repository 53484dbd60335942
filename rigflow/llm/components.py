"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rigflow.llm.columns import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each round hangs the larger neighbours of every node, and then its smaller
    ones, on the smallest; chains halve, so long ones take few rounds.  Only
    minima are gathered per node, never its neighbours.  Every round is written, so
    a lost executor repeats one round at most.
    """
    def step(current: DataFrame, down: bool) -> DataFrame:
        """Large star: larger neighbours to the smallest one.  Small star (``down``): the node and its smaller neighbours."""
        both = current if down else current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a")
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", "least")) if down else moved.where(hung["b"] > hung["a"])
        return moved.where("a <> b")

    def store(frame: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation()
        out = written(frame.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")), "components")
        return out, (seen.get["n"], seen.get["x"])

    current, state = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        large = step(current, down=False)
        # Minima don't mind repeated edges, so one removal of repeats a round is enough.
        nxt, now = store(step(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), down=True).distinct())
        if now == state:
            break
        current, state = nxt, now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
