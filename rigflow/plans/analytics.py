"""Backlog, deadline and workload analytics built on the reports.

Queries that speak of "current" rows first keep the latest loaded version of
each note, measure or order; the report rules are then applied to those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions import status as st
from rigflow.functions.text import (
    days_between,
    hours_between,
    is_blank,
    norm_code,
    platform_code,
    strip_spaces,
    system_code,
)
from rigflow.functions.versions import current_measures, current_notes, current_orders
from rigflow.operators.quantiles import exact_median
from rigflow.operators.sequence import DEFAULT_CHUNK_ROWS, with_successor
from rigflow.plans.history import measure_text_assembled
from rigflow.plans.reports import (
    is_zr,
    measure_milestones,
    measure_rule_columns,
    notification_report,
    work_order_report,
)
from rigflow.sources.tables import Tables

# Report time used by the ageing and overdue views.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

# Text type of a measure's long text.
MEASURE_TEXT_TYPE = "LTXT"

# Age buckets of open notes: (label, lowest age in days); the last one is open-ended.
AGE_BUCKETS = [("0-30", 0), ("31-90", 31), ("91-365", 91), (">365", 366)]

TOP_EQUIPMENT = 10
MICROS_PER_DAY = 86_400_000_000.0
REPEAT_WINDOW_HOURS = 30 * 24


# ------------------------------------------------------------ measure summary

def measure_summary(
    notes: DataFrame, measures: DataFrame, history: DataFrame, long_text: DataFrame | None
) -> DataFrame:
    """One row per current measure of a current ZR note: stage, flags, dates and full text."""
    zr = current_notes(notes).where(is_zr()).select(
        F.col("nota"), F.col("local_instalacao").alias("__loc")
    )
    meas = current_measures(measures).join(zr, F.col("numero_nota") == F.col("nota"))
    miles = measure_milestones(history).withColumnRenamed("hiso_cd_objeto", "numero_objeto")
    rows = meas.join(miles, "numero_objeto", "left")
    rules = measure_rule_columns(
        "texto_status_sistema", "texto_status_usuario", "numero_ordem_manuntecao",
        "codigo_code_medida", "ph", "msuc", "canc", "elim",
    )
    out = rows.select(
        "numero_objeto",
        "nota",
        platform_code("__loc").alias("cod_plat"),
        system_code("__loc").alias("cod_sist"),
        rules["sit_medida"].alias("sit_medida"),
        rules["pend"].alias("pend"),
        rules["quit"].alias("quit"),
        rules["canc"].alias("canc"),
        F.col("ph").alias("dt_ph"),
        rules["dt_venc"].alias("dt_venc"),
        rules["dt_encerramento"].alias("dt_encerramento"),
        strip_spaces("numero_objeto").alias("__obj"),
        # carried for the prediction features, the backlog trend and the topics
        "data_criacao", "texto_breve_medida", "codigo_code_medida", "codigo_catalogo_medida", "codigo_parceiro_responsavel",
    )
    if long_text is None:
        return out.withColumn("texto", F.lit(None).cast("string"))
    text = measure_text_assembled(long_text).where(F.col("telo_cd_tipo_texto") == MEASURE_TEXT_TYPE).select(
        F.col("objeto").alias("__obj"), "texto"
    )
    return out.join(text, "__obj", "left")


SUMMARY_COLUMNS = [
    "numero_objeto", "nota", "cod_plat", "cod_sist", "sit_medida", "pend", "quit", "canc",
    "dt_ph", "dt_venc", "dt_encerramento", "texto",
]


def overdue_measures(summary: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending measures whose due date is before the report time, with whole days overdue."""
    t = F.lit(as_of).cast("timestamp_ntz")
    rows = summary.where((F.col("pend") == 1) & (F.col("dt_venc") < t))
    return rows.select(
        "numero_objeto", "nota", "cod_plat", "sit_medida", "dt_venc",
        F.floor(days_between(t, "dt_venc")).cast("int").alias("dias_atraso"),
    )


def sla_compliance_by_platform(summary: DataFrame) -> DataFrame:
    """Share of closed measures with a due date that closed by it, per platform."""
    rows = summary.where(F.col("dt_venc").isNotNull() & F.col("dt_encerramento").isNotNull())
    return rows.groupBy("cod_plat").agg(
        F.count(F.lit(1)).alias("n_avaliadas"),
        F.count_if(F.col("dt_encerramento") <= F.col("dt_venc")).alias("n_no_prazo"),
    ).withColumn("taxa", F.col("n_no_prazo").cast("double") / F.col("n_avaliadas"))


def ph_to_closure_days_by_platform(summary: DataFrame) -> DataFrame:
    """Exact median and mean days from action-plan approval to closure, per platform.

    The median is found by interval narrowing over whole microseconds
    (``exact_median``), so no platform's values are gathered in one task.
    """
    rows = summary.where(
        F.col("dt_ph").isNotNull()
        & F.col("dt_encerramento").isNotNull()
        & (F.col("dt_encerramento") >= F.col("dt_ph"))
    ).select(
        "cod_plat",
        F.timestamp_diff("MICROSECOND", F.col("dt_ph"), F.col("dt_encerramento")).alias("micros"),
    )
    means = rows.groupBy("cod_plat").agg(
        F.avg(F.col("micros") / F.lit(MICROS_PER_DAY)).alias("media_dias")
    )
    medians = exact_median(rows, "cod_plat", "micros")
    return medians.join(means, medians["cod_plat"].eqNullSafe(means["cod_plat"])).select(
        medians["cod_plat"],
        F.col("n").alias("n_medidas"),
        (F.col("median") / F.lit(MICROS_PER_DAY)).alias("mediana_dias"),
        "media_dias",
    )


def measure_backlog_by_platform_stage(notes: DataFrame, measures: DataFrame) -> DataFrame:
    """Distinct measures of ZR notes per platform and stage.

    A measure with rows in several stages counts in each, and for a flag when any
    of its rows in that stage has it.
    """
    zr = notes.where(is_zr()).select("nota", platform_code("local_instalacao").alias("cod_plat")).distinct()
    status = st.status_string("texto_status_sistema", "texto_status_usuario")
    flags = st.measure_flags(status)
    rows = measures.where(F.col("numero_objeto").isNotNull()).select(
        "numero_nota", "numero_objeto", st.measure_stage(status, F.col("numero_ordem_manuntecao")).alias("sit_medida"),
        *[value.alias(name) for name, value in flags.items()],
    ).distinct()
    each = rows.join(zr, F.col("numero_nota") == F.col("nota")).groupBy("cod_plat", "sit_medida", "numero_objeto").agg(
        *[F.max(name).alias(name) for name in flags]
    )
    return each.groupBy("cod_plat", "sit_medida").agg(
        F.count(F.lit(1)).alias("n_medidas"), *[F.sum(name).cast("long").alias(f"n_{name}") for name in flags]
    )


# ------------------------------------------------------------------- notes

def current_note_report(notes: DataFrame) -> DataFrame:
    return notification_report(current_notes(notes))


def notification_backlog_by_platform_stage(notes: DataFrame) -> DataFrame:
    """Current non-ZR notes per platform and stage with pending/settled/cancelled counts."""
    return notification_backlog(current_note_report(notes))


def notification_backlog(report: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Counts per platform and stage (and any ``extra_keys``) over notification report rows."""
    return report.groupBy(*extra_keys, "cod_plat", "sit_notas").agg(
        F.count(F.lit(1)).alias("n_notas"),
        F.count_if(F.col("pend") == 1).alias("n_pend"),
        F.count_if(F.col("quit") == 1).alias("n_quit"),
        F.count_if(F.col("canc") == 1).alias("n_canc"),
    )


def monthly_notification_intake(notes: DataFrame) -> DataFrame:
    """Current notes created per platform, type and month."""
    cur = current_notes(notes)
    return cur.groupBy(
        platform_code("local_instalacao").alias("cod_plat"),
        norm_code("tipo_nota").alias("tipo"),
        F.trunc(F.to_date("data_criacao"), "month").alias("mes"),
    ).agg(F.count(F.lit(1)).alias("n_notas"))


def notification_closure_lead_time(notes: DataFrame) -> DataFrame:
    """Mean and maximum days from creation to closure of closed notes."""
    cur = current_notes(notes).where(F.col("data_encerramento").isNotNull())
    dias = days_between("data_encerramento", "data_criacao")
    return cur.groupBy(
        platform_code("local_instalacao").alias("cod_plat"), norm_code("tipo_nota").alias("tipo")
    ).agg(
        F.count(F.lit(1)).alias("n_fechadas"), F.avg(dias).alias("media_dias"), F.max(dias).alias("max_dias")
    )


def open_notification_aging(notes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open notes (no closure, no modification) per platform and age bucket."""
    cur = current_notes(notes).where(
        F.col("data_encerramento").isNull() & F.col("data_ultima_modificacao").isNull()
    )
    age = F.floor(days_between(F.lit(as_of).cast("timestamp_ntz"), "data_criacao"))
    bucket = F.when(age >= AGE_BUCKETS[-1][1], AGE_BUCKETS[-1][0])
    for label, low in reversed(AGE_BUCKETS[:-1]):
        bucket = bucket.when(age >= low, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_BUCKETS[0][0]))
    return cur.groupBy(platform_code("local_instalacao").alias("cod_plat"), bucket.alias("faixa")).agg(
        F.count(F.lit(1)).alias("n_notas")
    )


def top_equipment_by_notifications(notes: DataFrame, k: int = TOP_EQUIPMENT) -> DataFrame:
    """Per platform the ``k`` pieces of equipment with the most notes."""
    cur = current_notes(notes).where(
        F.col("equipamento").isNotNull() & F.col("local_instalacao").isNotNull()
    )
    counts = cur.groupBy(platform_code("local_instalacao").alias("cod_plat"), "equipamento").agg(
        F.countDistinct("nota").alias("n_notas")
    )
    w = Window.partitionBy("cod_plat").orderBy(F.col("n_notas").desc(), F.col("equipamento").asc())
    return counts.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k).select(
        "cod_plat", F.col("posicao").cast("int").alias("posicao"), "equipamento", "n_notas"
    )


def equipment_repeat_notifications(notes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Notes raised within 30 days of the previous note on the same equipment."""
    cur = current_notes(notes).where(F.col("equipamento").isNotNull()).select(
        "equipamento", "nota", "data_criacao"
    )
    seq = with_successor(cur, "equipamento", ["data_criacao", "nota"], ["nota", "data_criacao"], chunk_rows)
    gap = hours_between("next_data_criacao", "data_criacao")
    return seq.where(F.col("next_nota").isNotNull()).select(
        "equipamento",
        F.col("next_nota").alias("nota"),
        F.col("nota").alias("nota_anterior"),
        gap.alias("horas"),
    ).where(F.col("horas") <= REPEAT_WINDOW_HOURS)


# ------------------------------------------------------------------ orders

def work_order_backlog_by_platform_stage(orders: DataFrame) -> DataFrame:
    """Current work orders per platform and stage with flag counts."""
    rep = work_order_report(current_orders(orders))
    flags = ["aber", "lib", "lib_cnpa", "lib_conf", "ente", "ence"]
    return rep.groupBy("cod_plat", "sit_ordem").agg(
        F.count(F.lit(1)).alias("n_ordens"),
        *[F.count_if(F.col(f) == 1).alias(f"n_{f}") for f in flags],
    )


def order_operation_summary(operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order: operations, planned and actual work, confirmations, and whether the order exists."""
    ops = operations.distinct()
    per_order = ops.groupBy("ordem").agg(
        F.countDistinct("sequencia_criacao_oper", "operacao").alias("n_operacoes"),
        F.sum("trabalho").alias("trabalho_planejado"),
        F.sum("trabalho_real").alias("trabalho_real"),
        F.count_if(F.col("confirmacao").isNotNull()).alias("n_confirmadas"),
        F.sum("qtde_apropriacoes").alias("apropriacoes"),
    )
    known = orders.select("ordem").where(F.col("ordem").isNotNull()).distinct().withColumn("__k", F.lit(1))
    return per_order.join(known, "ordem", "left").select(
        "ordem", "n_operacoes", "trabalho_planejado", "trabalho_real", "n_confirmadas",
        F.col("apropriacoes").cast("long").alias("apropriacoes"),
        F.coalesce("__k", F.lit(0)).cast("int").alias("ordem_existe"),
    )


def work_center_hours_by_month(operations: DataFrame) -> DataFrame:
    """Planned and actual hours per work center and month of operation start."""
    ops = operations.distinct().where(F.col("data_inicio").isNotNull())
    return ops.groupBy(
        F.upper(F.trim("ct")).alias("ct"), F.trunc(F.to_date("data_inicio"), "month").alias("mes")
    ).agg(
        F.sum("trabalho").alias("horas_planejadas"),
        F.sum("trabalho_real").alias("horas_reais"),
        F.count(F.lit(1)).alias("n_operacoes"),
    )


def order_operation_hours_by_stage(operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Planned versus actual operation hours per platform and stage of the current work orders.

    Operations are summed per order first (distinct rows, map-side partial
    sums), so the join to the orders sees one row per order on both sides and a
    hot order cannot skew it.  Orders without operations still count in
    ``n_ordens``; the ratio is actual over planned hours where planned is positive.
    """
    per_order = operations.distinct().groupBy("ordem").agg(
        F.count_distinct(F.struct("sequencia_criacao_oper", "operacao")).alias("__ops"),
        F.sum("trabalho").alias("__plan"),
        F.sum("trabalho_real").alias("__real"),
    )
    stages = work_order_report(current_orders(orders)).select("ordem", "cod_plat", "sit_ordem")
    planned, actual = F.sum("__plan"), F.sum("__real")
    return (
        stages.join(per_order, "ordem", "left")
        .groupBy("cod_plat", "sit_ordem")
        .agg(
            F.count(F.lit(1)).alias("n_ordens"),
            F.count("__ops").alias("n_ordens_com_operacoes"),
            F.coalesce(F.sum("__ops"), F.lit(0)).cast("long").alias("n_operacoes"),
            planned.alias("horas_planejadas"),
            actual.alias("horas_reais"),
            F.when(planned > 0, actual / planned).alias("razao_real_planejado"),
        )
    )


def order_schedule_slip(orders: DataFrame) -> DataFrame:
    """Days the actual finish slipped past the planned finish, per current order."""
    cur = current_orders(orders).where(F.col("data_fim_real").isNotNull())
    return cur.select(
        "ordem",
        platform_code("local_instalacao").alias("cod_plat"),
        days_between("data_fim_real", "data_base_fim").alias("dias_atraso"),
        F.when(F.col("data_fim_real") > F.col("data_base_fim"), 1).otherwise(0).cast("int").alias("atrasada"),
    )


def measure_order_status(measures: DataFrame, orders: DataFrame) -> DataFrame:
    """Current measures pointing to a work order, with that order's current stage."""
    cur = current_measures(measures).where(
        F.col("numero_ordem_manuntecao").isNotNull() & ~is_blank(F.trim("numero_ordem_manuntecao"))
    ).select("numero_objeto", F.trim("numero_ordem_manuntecao").alias("ordem"))
    stages = work_order_report(current_orders(orders)).select("ordem", "sit_ordem", F.lit(1).alias("__k"))
    return cur.join(stages, "ordem", "left").select(
        "numero_objeto", "ordem", "sit_ordem", F.coalesce("__k", F.lit(0)).cast("int").alias("ordem_existe")
    )


# --------------------------------------------------------------- dashboard

def platform_overview(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per platform: open notes, pending and overdue measures, open orders."""
    notes = current_note_report(t.notifications).where(F.col("pend") == 1).groupBy("cod_plat").agg(
        F.count(F.lit(1)).alias("n_notas_abertas")
    )
    summary = measure_summary(t.notifications, t.measures, t.status_history, None)
    pending = summary.where(F.col("pend") == 1).groupBy("cod_plat").agg(
        F.count(F.lit(1)).alias("n_medidas_pendentes"),
        F.count_if(F.col("dt_venc") < F.lit(as_of).cast("timestamp_ntz")).alias("n_medidas_vencidas"),
    )
    orders = work_order_report(current_orders(t.work_orders)).where(
        (F.col("aber") == 1) | (F.col("lib") == 1)
    ).groupBy("cod_plat").agg(F.count(F.lit(1)).alias("n_ordens_abertas"))
    out = t.platforms.select("cod_plat", "em_escopo")
    for part in (notes, pending, orders):
        out = out.join(part, "cod_plat", "left")
    counts = ["n_notas_abertas", "n_medidas_pendentes", "n_medidas_vencidas", "n_ordens_abertas"]
    return out.select("cod_plat", "em_escopo", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


# ------------------------------------------------------------- entry points

def _summary(spark, tables_dir, with_text=True):
    t = Tables(spark, tables_dir)
    return measure_summary(t.notifications, t.measures, t.status_history, t.long_text if with_text else None)


def run_measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir).select(*SUMMARY_COLUMNS)


def run_current_notification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification report of the current version of each note."""
    return current_note_report(Tables(spark, tables_dir).notifications)


def run_current_work_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work-order report of the current version of each order."""
    return work_order_report(current_orders(Tables(spark, tables_dir).work_orders))


def run_overdue_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overdue_measures(_summary(spark, tables_dir, with_text=False))


def run_sla_compliance_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla_compliance_by_platform(_summary(spark, tables_dir, with_text=False))


def run_ph_to_closure_days_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ph_to_closure_days_by_platform(_summary(spark, tables_dir, with_text=False))


def run_measure_backlog_by_platform_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_backlog_by_platform_stage(t.notifications, t.measures)


def run_notification_backlog_by_platform_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_backlog_by_platform_stage(Tables(spark, tables_dir).notifications)


def run_monthly_notification_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_notification_intake(Tables(spark, tables_dir).notifications)


def run_notification_closure_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_closure_lead_time(Tables(spark, tables_dir).notifications)


def run_open_notification_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_notification_aging(Tables(spark, tables_dir).notifications)


def run_top_equipment_by_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_equipment_by_notifications(Tables(spark, tables_dir).notifications)


def run_equipment_repeat_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return equipment_repeat_notifications(Tables(spark, tables_dir).notifications)


def run_work_order_backlog_by_platform_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_order_backlog_by_platform_stage(Tables(spark, tables_dir).work_orders)


def run_order_operation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_operation_summary(t.order_operations, t.work_orders)


def run_work_center_hours_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_center_hours_by_month(Tables(spark, tables_dir).order_operations)


def run_order_operation_hours_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_operation_hours_by_stage(t.order_operations, t.work_orders)


def run_order_schedule_slip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_schedule_slip(Tables(spark, tables_dir).work_orders)


def run_measure_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_order_status(t.measures, t.work_orders)


def run_platform_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_overview(Tables(spark, tables_dir))


# ------------------------------------------------------- cross-object checks

# Note stages that mean the note itself is finished.
FINISHED_NOTE_STAGES = ["5 - QUITADA/ENCERRADA", "6 - ELIMINADA"]


def closed_notes_with_open_measures(notes: DataFrame, measures: DataFrame, history: DataFrame) -> DataFrame:
    """Current ZR notes whose own status says settled or eliminated while measures are still pending.

    The note stage uses the note rules on the note's status; pending measures
    come from the measure summary of the same notes.
    """
    cur = current_notes(notes).where(is_zr())
    status = st.status_string("status_sistema", "status_usuario")
    staged = cur.select(
        "nota", platform_code("local_instalacao").alias("cod_plat"),
        st.note_stage(status, F.col("ordem")).alias("sit_nota"),
    ).where(F.col("sit_nota").isin(*FINISHED_NOTE_STAGES))
    pending = measure_summary(notes, measures, history, None).where(F.col("pend") == 1).groupBy("nota").agg(
        F.count(F.lit(1)).alias("n_medidas_pendentes")
    )
    return staged.join(pending, "nota")


def run_closed_notes_with_open_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return closed_notes_with_open_measures(t.notifications, t.measures, t.status_history)
