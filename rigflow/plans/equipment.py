"""Equipment views built from the change feed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import days_between, platform_code
from rigflow.functions.versions import current_notes, latest_per_key
from rigflow.operators.sequence import DEFAULT_CHUNK_ROWS, with_successor
from rigflow.sources.tables import Tables

KEY = "equi_cd_equipamento"
TIME = "equi_df_atualizacao_ods"
LOCATION = "loin_nm_local_instalacao"


def equipment_current_snapshot(feed: DataFrame) -> DataFrame:
    """Latest version of every keyed piece of equipment in the feed."""
    return latest_per_key(feed.where(F.col(KEY).isNotNull()), [KEY], TIME)


def equipment_location_history(feed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Validity intervals of each equipment's location.

    Versions are distinct (key, time) pairs holding the greatest location.
    Consecutive versions on the same location (NULL equal to NULL) merge; each
    interval lasts until the next interval starts.
    """
    versions = (
        feed.where(F.col(KEY).isNotNull())
        .groupBy(KEY, TIME)
        .agg(F.max(LOCATION).alias(LOCATION))
    )
    seq = with_successor(versions, KEY, [TIME], [TIME, LOCATION], chunk_rows)
    continuing = seq.where(
        F.col(f"next_{TIME}").isNotNull() & F.col(LOCATION).eqNullSafe(F.col(f"next_{LOCATION}"))
    ).select(KEY, F.col(f"next_{TIME}").alias(TIME))
    starts = versions.join(continuing, [KEY, TIME], "left_anti")
    spans = with_successor(starts, KEY, [TIME], [TIME], chunk_rows)
    return spans.select(
        KEY,
        LOCATION,
        F.col(TIME).alias("valido_de"),
        F.col(f"next_{TIME}").alias("valido_ate"),
        F.when(F.col(f"next_{TIME}").isNull(), 1).otherwise(0).cast("int").alias("atual"),
    )


def run_equipment_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return equipment_current_snapshot(Tables(spark, tables_dir).equipment)


def run_equipment_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return equipment_location_history(Tables(spark, tables_dir).equipment)


def equipment_platform_moves(feed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Moves of equipment between platforms, from consecutive location intervals.

    One row per (origin platform, destination platform) with the number of moves
    and of distinct pieces of equipment moved; a move between two known
    locations whose first six characters differ.
    """
    intervals = equipment_location_history(feed, chunk_rows).withColumn(
        "cod_plat", F.substring(LOCATION, 1, 6)
    )
    seq = with_successor(intervals, KEY, ["valido_de"], ["cod_plat"], chunk_rows)
    moves = seq.where(
        F.col("cod_plat").isNotNull() & F.col("next_cod_plat").isNotNull() & (F.col("cod_plat") != F.col("next_cod_plat"))
    )
    return moves.groupBy(F.col("cod_plat").alias("de"), F.col("next_cod_plat").alias("para")).agg(
        F.count(F.lit(1)).alias("n_movimentos"), F.countDistinct(KEY).alias("n_equipamentos")
    )


def run_equipment_platform_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return equipment_platform_moves(Tables(spark, tables_dir).equipment)


DAYS_PER_YEAR = 365.25


def equipment_notification_rate(notes: DataFrame, feed: DataFrame) -> DataFrame:
    """Notes per year of service of every current piece of equipment.

    Service runs from the equipment's validity start to the latest note
    creation time in the feed (one scalar subquery reading a single column),
    so the figure does not depend on when the job runs.  Notes are counted per equipment with map-side
    partial counts before the join, so an equipment holding a large share of
    the notes stays one row per map task.  The rate is NULL where there is no
    positive service time.
    """
    cur = current_notes(notes)
    as_of = notes.select(F.max("data_criacao")).scalar()
    counts = cur.where(F.col("equipamento").isNotNull()).groupBy(
        F.col("equipamento").alias(KEY)
    ).agg(F.count(F.lit(1)).alias("n_notas"))
    years = days_between(as_of, "equi_dt_inicio_validade") / F.lit(DAYS_PER_YEAR)
    eq = equipment_current_snapshot(feed).select(
        KEY, platform_code(LOCATION).alias("cod_plat"), years.alias("anos_servico")
    )
    n = F.coalesce(F.col("n_notas"), F.lit(0)).cast("long")
    return eq.join(counts, KEY, "left").select(
        KEY,
        "cod_plat",
        n.alias("n_notas"),
        "anos_servico",
        F.when(F.col("anos_servico") > 0, n / F.col("anos_servico")).alias("notas_por_ano"),
    )


def run_equipment_notification_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return equipment_notification_rate(t.notifications, t.equipment)
