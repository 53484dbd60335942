"""Transitive closure of a parent relation by iterative joins.

Each level joins the current frontier (one row per location still climbing)
with the parent edges, so the work per level is bounded by the number of
locations and the number of levels by the depth of the hierarchy.  The edges
and every level are written as tables in a run folder below the session's
checkpoint root: each level is computed once, its lineage is one join long,
and a lost executor recomputes at most one level.  A chain stops before
revisiting a location, so cycles end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rigflow.session import new_run_folder


def ancestors(edges: DataFrame, child: str = "child", parent: str = "parent", work_dir: str | None = None) -> DataFrame:
    """(local, ancestral, distancia) for every location and each location its parent chain reaches.

    ``edges`` holds one row per location with a parent (parent not NULL).
    """
    spark = edges.sparkSession
    root = work_dir or new_run_folder(spark, "ancestors")
    edges.select(F.col(child).alias("__c"), F.col(parent).alias("__p")).write.parquet(f"{root}/edges")
    e = spark.read.parquet(f"{root}/edges")

    def write_level(df: DataFrame, n: int) -> tuple[DataFrame, int]:
        # The row count is observed while the level is written: no extra job.
        seen = Observation(f"level_{n}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/level={n}")
        return spark.read.parquet(f"{root}/level={n}"), seen.get["rows"]

    level = 1
    frontier, rows = write_level(
        e.where(F.col("__c") != F.col("__p")).select(
            F.col("__c").alias("local"),
            F.col("__p").alias("ancestral"),
            F.lit(1).alias("distancia"),
            F.array(F.col("__c"), F.col("__p")).alias("__path"),
        ),
        level,
    )
    while rows > 0:
        step = frontier.join(e, F.col("ancestral") == F.col("__c")).select(
            "local",
            F.col("__p").alias("ancestral"),
            (F.col("distancia") + 1).alias("distancia"),
            F.array_append(F.col("__path"), F.col("__p")).alias("__path"),
            F.array_contains(F.col("__path"), F.col("__p")).alias("__seen"),
        )
        level += 1
        frontier, rows = write_level(step.where(~F.col("__seen")).drop("__seen"), level)
    levels = spark.read.parquet(*[f"{root}/level={i}" for i in range(1, level + 1)])
    return levels.select("local", "ancestral", F.col("distancia").cast("int").alias("distancia"))
