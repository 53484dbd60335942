"""Functional-location hierarchy: ancestors, depth and root, subtree roll-ups.

Locations are current versions (latest load per exact path).  The parent of a
location is its stated parent when that parent is itself a current location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import platform_code
from rigflow.functions.versions import current_notes, latest_per_key
from rigflow.operators.hierarchy import ancestors
from rigflow.sources.tables import Tables


def current_locations(locations: DataFrame) -> DataFrame:
    return latest_per_key(locations, ["loin_nm_local_instalacao"], "loin_df_atualizacao_ods")


def parent_edges(current: DataFrame) -> DataFrame:
    known = current.select(F.col("loin_nm_local_instalacao").alias("parent"))
    edges = current.where(F.col("loin_cd_local_superior").isNotNull()).select(
        F.col("loin_nm_local_instalacao").alias("child"), F.col("loin_cd_local_superior").alias("parent")
    )
    return edges.join(known, "parent", "left_semi")


def location_ancestors(locations: DataFrame) -> DataFrame:
    """Every ancestor of every current location, with its distance (1 = parent)."""
    return ancestors(parent_edges(current_locations(locations)))


def location_depth_and_root(locations: DataFrame) -> DataFrame:
    """Depth of every current location and the topmost location its chain reaches."""
    current = current_locations(locations)
    anc = ancestors(parent_edges(current))
    deepest = anc.groupBy("local").agg(F.max(F.struct("distancia", "ancestral")).alias("__d"))
    locs = current.select(F.col("loin_nm_local_instalacao").alias("local")).distinct()
    out = locs.join(deepest, "local", "left").select(
        "local",
        F.coalesce(F.col("__d.distancia"), F.lit(0)).cast("int").alias("profundidade"),
        F.coalesce(F.col("__d.ancestral"), F.col("local")).alias("raiz"),
    )
    return out.withColumn("cod_plat_raiz", platform_code("raiz"))


def location_rollup_notifications(locations: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes per current location, over the location itself and over its whole subtree.

    Notes are counted per location first, so the roll-up joins one row per
    location with the ancestor pairs, not one row per note.
    """
    current = current_locations(locations)
    locs = current.select(F.col("loin_nm_local_instalacao").alias("local")).distinct()
    per_loc = (
        current_notes(notes)
        .groupBy(F.col("local_instalacao").alias("local"))
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.count_if(F.col("data_encerramento").isNull() & F.col("data_ultima_modificacao").isNull()).alias("__open"),
        )
        .join(locs, "local", "left_semi")
    )
    anc = ancestors(parent_edges(current))
    from_below = anc.join(per_loc, "local").groupBy(F.col("ancestral").alias("local")).agg(
        F.sum("__n").alias("__sub_n"), F.sum("__open").alias("__sub_open")
    )
    out = locs.join(per_loc, "local", "left").join(from_below, "local", "left")
    direct = F.coalesce(F.col("__n"), F.lit(0))
    return out.select(
        "local",
        direct.cast("long").alias("n_notas_diretas"),
        (direct + F.coalesce(F.col("__sub_n"), F.lit(0))).cast("long").alias("n_notas_subarvore"),
        (F.coalesce(F.col("__open"), F.lit(0)) + F.coalesce(F.col("__sub_open"), F.lit(0))).cast("long").alias("n_abertas_subarvore"),
    )


def run_location_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_ancestors(Tables(spark, tables_dir).func_locations)


def run_location_depth_and_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_depth_and_root(Tables(spark, tables_dir).func_locations)


def run_location_rollup_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return location_rollup_notifications(t.func_locations, t.notifications)
