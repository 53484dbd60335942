"""Scheduled operations: how many workers they need at once, and which ones clash.

Operations are swept by their starts and ends.  A day is a chunk of time of its
own: what is still running at midnight is carried into it as one number per
platform, so no task orders more than one platform's events of one day.

Of two operations that clash, the later one starts on a day on which the other is
active.  So operations meet by place and day, each pair once, and never all
operations of a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions.text import hours_between, platform_code
from rigflow.functions.versions import current_orders, latest_per_key
from rigflow.sources.tables import Tables

LOAD_TIME = "data_hora_atualizacao_ods"


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def scheduled_operations(operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Current operations with a start: their order's platform and place, start, end (excluded) and workers.

    Without an end after its start an operation lasts until its start day is over.
    """
    current = latest_per_key(operations, ["ordem", "sequencia_criacao_oper"], LOAD_TIME).where(F.col("data_inicio").isNotNull())
    places = current_orders(orders).select("ordem", "local_instalacao", platform_code("local_instalacao").alias("cod_plat"))
    start, end = F.col("data_inicio"), F.col("data_fim")
    return current.join(places, "ordem", "left").select(
        "cod_plat", start.alias("start"),
        F.when(end > start, end).otherwise(_midnight(F.date_add(F.to_date(start), 1))).alias("end"),
        F.coalesce("executantes", F.lit(0)).alias("workers"),
        "ordem", "sequencia_criacao_oper", "local_instalacao",
    )


def crew_by_day(scheduled: DataFrame) -> DataFrame:
    """Per platform and day with an active operation: how many are active that day, and the most workers needed at one moment."""
    first = F.to_date("start")
    # The first day that an operation no longer touches.
    over = F.when(F.col("end") == _midnight(F.to_date("end")), F.to_date("end")).otherwise(F.date_add(F.to_date("end"), 1))
    change = lambda day, active, carried: F.struct(day.alias("dia"), active.alias("active"), carried.alias("carried"))
    days = scheduled.select(
        "cod_plat",
        F.inline(F.array(
            change(first, F.lit(1), F.lit(0).cast("long")),
            change(F.date_add(first, 1), F.lit(0), F.col("workers")),
            change(over, F.lit(-1), -F.col("workers")),
        )),
    ).groupBy("cod_plat", "dia").agg(F.sum("active").alias("active"), F.sum("carried").alias("carried"))
    ordered = Window.partitionBy("cod_plat").orderBy("dia")
    running = days.select(
        "cod_plat", "dia", F.lead("dia").over(ordered).alias("next"),
        F.sum("active").over(ordered).alias("n_operacoes"), F.sum("carried").over(ordered).alias("carried"),
    ).where(F.col("n_operacoes") > 0)
    # Nothing changes between two days of change, so each state holds for the days up to the next one.
    calendar = running.select("cod_plat", F.explode(F.sequence("dia", F.date_sub("next", 1))).alias("dia"), "n_operacoes", "carried")

    event = lambda at, workers: F.struct(at.alias("at"), workers.alias("workers"))
    moments = scheduled.select("cod_plat", F.inline(F.array(event(F.col("start"), F.col("workers")), event(F.col("end"), -F.col("workers"))))).where(
        # An end at midnight is already missing from what the next day is handed.
        (F.col("workers") >= 0) | (F.col("at") != _midnight(F.to_date("at")))
    ).groupBy("cod_plat", "at").agg(F.sum("workers").alias("workers"))
    within = Window.partitionBy("cod_plat", "dia").orderBy("at")
    peaks = moments.withColumn("dia", F.to_date("at")).select("cod_plat", "dia", F.sum("workers").over(within).alias("above")).groupBy("cod_plat", "dia").agg(
        F.max("above").alias("above")
    )
    c, p = calendar.alias("c"), peaks.alias("p")
    return c.join(p, F.col("c.cod_plat").eqNullSafe(F.col("p.cod_plat")) & (F.col("c.dia") == F.col("p.dia")), "left").select(
        "c.cod_plat", "c.dia", "n_operacoes",
        (F.col("carried") + F.greatest(F.coalesce("above", F.lit(0)), F.lit(0))).alias("pico_executantes"),
    )


def run_platform_crew_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crew_by_day(scheduled_operations(t.order_operations, t.work_orders))


def simultaneous_operations(scheduled: DataFrame) -> DataFrame:
    """Pairs of operations of different orders that are active at the same place at the same time, and for how long.

    Operations without a place are left out.  One that ends when the other starts
    doesn't clash with it.
    """
    placed = scheduled.where(F.col("local_instalacao").isNotNull()).select(
        "local_instalacao", F.struct("start", "ordem", "sequencia_criacao_oper", "end").alias("op")
    )
    # The last instant of an operation lies just before its end.
    last = F.to_date(F.col("op.end") - F.expr("interval 1 microsecond"))
    active = placed.select("local_instalacao", F.col("op").alias("first"), F.explode(F.sequence(F.to_date("op.start"), last)).alias("dia"))
    starting = placed.select("local_instalacao", F.col("op").alias("second"), F.to_date("op.start").alias("dia"))
    pairs = active.join(starting, ["local_instalacao", "dia"]).where(
        (F.col("first.ordem") != F.col("second.ordem"))
        & (F.struct("first.start", "first.ordem") < F.struct("second.start", "second.ordem"))
        & (F.col("first.end") > F.col("second.start"))
    )
    swap = F.col("first.ordem") > F.col("second.ordem")
    a, b = F.when(swap, F.col("second")).otherwise(F.col("first")), F.when(swap, F.col("first")).otherwise(F.col("second"))
    until = F.least("first.end", "second.end")
    return pairs.select(
        "local_instalacao",
        a["ordem"].alias("ordem_a"), a["sequencia_criacao_oper"].alias("sequencia_a"),
        b["ordem"].alias("ordem_b"), b["sequencia_criacao_oper"].alias("sequencia_b"),
        F.col("second.start").alias("inicio"), until.alias("fim"), hours_between(until, "second.start").alias("horas"),
    )


def run_simultaneous_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return simultaneous_operations(scheduled_operations(t.order_operations, t.work_orders))
