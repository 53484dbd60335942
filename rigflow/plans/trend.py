"""How the measure backlog develops: month by month, and by the age of measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions.text import days_between
from rigflow.plans.analytics import DEFAULT_AS_OF, measure_summary
from rigflow.sources.tables import Tables

FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 1), dt.date(2025, 12, 1)


def with_closing_time(summary: DataFrame) -> DataFrame:
    """Measures with the time they ``closed``, NULL for open ones.

    Pending measures are open, whatever their dates.  The others closed at their
    closure date, at the earliest when they were created; without one they are left
    out.
    """
    pending = F.coalesce(F.col("pend") == 1, F.lit(False))
    closed = F.when(~pending, F.greatest("dt_encerramento", "data_criacao"))
    return summary.where(pending | F.col("dt_encerramento").isNotNull()).withColumn("closed", closed)


def measure_backlog_trend(summary: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Per platform and month from ``first`` to ``last``: measures created, closed, and open when the month ends.

    Openings and closings of earlier months make up the opening balance, and
    months without any still have a row.
    """
    known = with_closing_time(summary)
    before = F.add_months(F.lit(first), -1)
    month = lambda at: F.when(at.isNotNull(), F.greatest(F.trunc(at, "month"), before)).alias("mes")
    event = lambda at, opened, shut: F.struct(month(at), F.lit(opened).alias("opened"), F.lit(shut).alias("shut"))
    counts = known.select("cod_plat", F.inline(F.array(event(F.col("data_criacao"), 1, 0), event(F.col("closed"), 0, 1)))).where(
        "mes is not null"
    ).groupBy("cod_plat", "mes").agg(F.sum("opened").alias("opened"), F.sum("shut").alias("shut"))
    months = F.explode(F.sequence(before, F.lit(last), F.expr("interval 1 month"))).alias("mes")
    calendar = known.select("cod_plat").distinct().select("cod_plat", months, F.lit(0).alias("opened"), F.lit(0).alias("shut"))
    filled = calendar.unionByName(counts.where(F.col("mes") <= F.lit(last))).groupBy("cod_plat", "mes").agg(
        F.sum("opened").alias("n_criadas"), F.sum("shut").alias("n_encerradas")
    )
    balance = F.sum(F.col("n_criadas") - F.col("n_encerradas")).over(Window.partitionBy("cod_plat").orderBy("mes"))
    return filled.withColumn("n_abertas", balance).where(F.col("mes") >= F.lit(first)).select("cod_plat", "mes", "n_criadas", "n_encerradas", "n_abertas")


def run_measure_backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_backlog_trend(measure_summary(t.notifications, t.measures, t.status_history, None))


def measure_closure_curve(summary: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of measures still open at each age in days, per criticality, with open ones counted as long as they are known.

    At every age at which measures closed, the share falls by those that closed among
    all that reached that age (the product-limit estimate).
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    known = with_closing_time(summary).where(F.col("data_criacao") <= now)
    shut = F.coalesce(F.col("closed") <= now, F.lit(False))
    age = F.floor(days_between(F.when(shut, F.col("closed")).otherwise(now), "data_criacao")).cast("int")
    code = F.upper("codigo_code_medida")
    group = F.coalesce(*[F.when(code.contains(c), c) for c in "ABCD"])
    ages = known.groupBy(group.alias("criticidade"), age.alias("dias")).agg(F.count(F.lit(1)).alias("n"), F.count_if(shut).alias("n_encerradas"))
    older = Window.partitionBy("criticidade").orderBy(F.desc("dias"))
    reached = ages.select("criticidade", "dias", F.sum("n").over(older).alias("n_em_risco"), "n_encerradas").where(F.col("n_encerradas") > 0)
    younger = Window.partitionBy("criticidade").orderBy("dias")
    return reached.withColumn("aberta", F.product(1 - F.col("n_encerradas") / F.col("n_em_risco")).over(younger))


def run_measure_closure_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_closure_curve(measure_summary(t.notifications, t.measures, t.status_history, None))
