"""The five maintenance reports and the milestone pivot behind them.

* ``measure_detail``: ZR notes with their measures, long-text lines and
  milestone dates (one row per note x measure x text line).
* ``measure_report``: measure workflow stage, flags, due and closure dates,
  one row per ``measure_detail`` row.
* ``notification_report``: stage and markers of the other note types.
* ``work_order_report``: owner, platform codes, stage and flags per order.
* ``operation_report``: plain projection of order operations.

Reports reproduce the legacy reporting rules exactly, including their
quirks: strict and lenient concatenation side by side, substring code tests,
a note's "has order" meaning not NULL while a measure's means not blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions import status as st
from rigflow.functions.text import (
    concat_lenient,
    concat_strict,
    norm_code,
    platform_code,
    strip_spaces,
    system_code,
)
from rigflow.operators.skew import DEFAULT_HOT_ROWS, salted_left_join
from rigflow.sources.tables import Tables

NOTE_DETAIL_COLUMNS = [
    "nota", "tipo_nota", "texto_breve", "status_sistema", "status_usuario", "ordem",
    "local_instalacao", "equipamento", "autor_nota", "data_criacao", "sala",
    "data_encerramento",
]

MEASURE_DETAIL_COLUMNS = [
    "numero_nota", "numero_interno_medida", "numero_medida", "numero_interno_parte",
    "codigo_code_medida", "texto_breve_medida", "texto_status_sistema",
    "texto_status_usuario", "numero_objeto", "codigo_parceiro_funcao",
    "codigo_parceiro_responsavel", "codigo_catalogo_medida",
    "indicador_marcacao_eliminacao", "numero_ordem_manuntecao",
    "codigo_centro_sap_localizacao", "codigo_localizacao", "indicador_existe_texto_longo",
    "codigo_usuario_criacao", "data_criacao", "codigo_usuario_modificacao",
    "data_modificacao", "data_conclusao_planejada", "codigo_usuario_conclusao",
    "data_conclusao",
]

OPERATION_COLUMNS = [
    "ordem", "sequencia_criacao_oper", "operacao", "sub_operacao", "ct", "chave_controle",
    "texto_operacao", "executantes", "duracao", "unidade_duracao",
    "status_sistema_operacao", "status_usuario_operacao", "trabalho", "trabalho_real",
    "cod_restricao_inicio", "restricao_inicio", "cod_restricao_fim", "restricao_fim",
    "numero_objeto_operacao", "confirmacao", "qtde_apropriacoes", "data_inicio",
    "data_fim", "data_hora_atualizacao_staging", "data_hora_atualizacao_ods",
]

# Milestone status codes pivoted into date columns, in output order.
MILESTONE_CODES = ["PH", "MSUC", "ELIM", "CANC"]


def is_zr(tipo_nota_col: str = "tipo_nota"):
    """Note type ZR (reported through its measures), ignoring case and trailing spaces."""
    return norm_code(tipo_nota_col) == "ZR"


# ------------------------------------------------------------- milestones

def measure_milestones(history: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Per object, the latest active date of each milestone code.

    Only rows whose inactive marker is NULL count ('' does not).  Objects with
    no qualifying row are absent.  A hash aggregate with map-side partial
    aggregation, so an object holding a large share of the history is reduced
    inside each map task before the shuffle.
    """
    code = norm_code("hiso_tx_breve_status")
    key = strip_spaces("hiso_cd_objeto") if normalize_keys else F.col("hiso_cd_objeto")
    active = history.where(
        F.col("hiso_in_status_inativo").isNull() & code.isin(*MILESTONE_CODES)
    ).select(key.alias("hiso_cd_objeto"), code.alias("code"), "hiso_dt_modificacao_status")
    return active.groupBy("hiso_cd_objeto").agg(
        *[
            F.max(F.when(F.col("code") == c, F.col("hiso_dt_modificacao_status"))).alias(c.lower())
            for c in MILESTONE_CODES
        ]
    )


# ---------------------------------------------------------------- detail

def measure_detail(
    notes: DataFrame,
    measures: DataFrame,
    long_text: DataFrame,
    history: DataFrame,
    normalize_keys: bool = False,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """ZR notes x measures x long-text lines, with the milestone dates of each measure.

    Keys compare as stored unless ``normalize_keys``, which removes every space
    from both sides of the text and milestone joins.  The two fan-out joins
    (measures of a note, lines of a measure) salt keys with more than
    ``hot_rows`` rows on the many side.
    """
    zr = notes.where(is_zr()).select(
        *[F.col(c).alias(f"nota_{c}") for c in NOTE_DETAIL_COLUMNS]
    )
    meas = measures.select(*[F.col(c).alias(f"medida_{c}") for c in MEASURE_DETAIL_COLUMNS])
    with_measures = salted_left_join(zr, meas, "nota_nota", "medida_numero_nota", hot_rows)

    text = long_text.select(
        F.col("telo_cd_objeto").alias("txt_longo_telo_cd_objeto"),
        F.col("telo_tx_linha").alias("txt_longo_telo_tx_linha"),
        # A hot object's lines are spread by the whole row, and empty or repeated lines differ only in these.
        "telo_qn_linha",
        "telo_df_atualizacao_ods",
    )
    miles = measure_milestones(history, normalize_keys).select(
        F.col("hiso_cd_objeto").alias("status_hiso_cd_objeto"),
        *[F.col(c.lower()).alias(f"status_{c.lower()}") for c in MILESTONE_CODES],
    )
    obj = F.col("medida_numero_objeto")
    if normalize_keys:
        text = text.withColumn("__text_key", strip_spaces("txt_longo_telo_cd_objeto"))
        obj_key = strip_spaces(obj)
    else:
        text = text.withColumn("__text_key", F.col("txt_longo_telo_cd_objeto"))
        obj_key = obj

    # Rows without an object key match nothing; a key made from the note spreads them over all tasks.
    keyed = with_measures.withColumn("__obj_key", F.coalesce(obj_key, F.concat(F.lit("\0"), F.coalesce("nota_nota", F.lit("")))))
    detail = salted_left_join(keyed, text, "__obj_key", "__text_key", hot_rows).join(
        miles, F.col("__obj_key") == F.col("status_hiso_cd_objeto"), "left"
    )
    return detail.select(
        *[f"nota_{c}" for c in NOTE_DETAIL_COLUMNS],
        *[f"medida_{c}" for c in MEASURE_DETAIL_COLUMNS],
        "txt_longo_telo_cd_objeto",
        "txt_longo_telo_tx_linha",
        "status_hiso_cd_objeto",
        *[f"status_{c.lower()}" for c in MILESTONE_CODES],
    )


# ---------------------------------------------------------------- measures

def measure_rule_columns(
    system: str, user: str, order: str, code: str, ph: str, msuc: str, canc: str, elim: str
) -> dict:
    """Stage, flags, due and closure dates of a measure from its columns."""
    status = st.status_string(system, user)
    flags = st.measure_flags(status)
    return {
        "sit_medida": st.measure_stage(status, F.col(order)),
        "dt_venc": st.measure_due_date(F.col(code), F.col(ph)),
        "pend": flags["pend"],
        "quit": flags["quit"],
        "canc": flags["canc"],
        "dt_encerramento": st.measure_closed_at(F.col(msuc), F.col(canc), F.col(elim)),
    }


def measure_report(detail: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Measure workflow report over ``measure_detail`` rows.

    ``carry`` names detail columns to keep after the report columns.
    """
    rules = measure_rule_columns(
        "medida_texto_status_sistema", "medida_texto_status_usuario",
        "medida_numero_ordem_manuntecao", "medida_codigo_code_medida",
        "status_ph", "status_msuc", "status_canc", "status_elim",
    )
    loc = F.col("nota_local_instalacao")
    return detail.select(
        concat_lenient(
            "medida_numero_nota", F.lit("-"), F.trim("medida_numero_interno_parte"),
            F.lit("-"), "medida_numero_medida",
        ).alias("nota_nr"),
        F.col("nota_nota").alias("nota_zr"),
        F.col("nota_ordem").alias("ordem_zr"),
        F.col("medida_numero_interno_medida").alias("medida_nr_int"),
        F.col("nota_tipo_nota").alias("nota_tipo"),
        concat_lenient(
            F.lit("Med: "), F.trim("medida_texto_breve_medida"), F.lit(" "),
            F.trim("txt_longo_telo_tx_linha"),
        ).alias("descricao"),
        F.col("medida_data_criacao").alias("dt_criacao"),
        F.col("medida_codigo_usuario_criacao").alias("criado_por"),
        concat_lenient(
            "medida_codigo_parceiro_responsavel", F.lit("-"), "medida_codigo_centro_sap_localizacao"
        ).alias("cod_resp"),
        loc.alias("loc_inst"),
        platform_code(loc).alias("cod_plat"),
        system_code(loc).alias("cod_sist"),
        rules["sit_medida"].alias("sit_medida"),
        F.col("nota_equipamento").alias("equip"),
        F.col("medida_codigo_code_medida").alias("crit_selec"),
        F.col("medida_codigo_localizacao").alias("localizacao"),
        F.col("medida_codigo_catalogo_medida").alias("parada_campanha"),
        concat_lenient(
            "medida_texto_status_sistema", F.lit(" "), "medida_texto_status_usuario"
        ).alias("status"),
        F.col("medida_codigo_parceiro_responsavel").alias("ct_direcionador"),
        concat_lenient("nota_status_sistema", F.lit(" "), "nota_status_usuario").alias("status_zr"),
        F.col("medida_numero_ordem_manuntecao").alias("ordem"),
        F.col("status_msuc").alias("dt_msuc"),
        F.col("status_elim").alias("dt_elim"),
        F.col("status_canc").alias("dt_canc"),
        F.col("status_ph").alias("dt_ph"),
        rules["dt_venc"].alias("dt_venc"),
        rules["pend"].alias("pend"),
        rules["quit"].alias("quit"),
        rules["canc"].alias("canc"),
        rules["dt_encerramento"].alias("dt_encerramento"),
        *carry,
    )


# ------------------------------------------------------------------- notes

def notification_report(notes: DataFrame) -> DataFrame:
    """Report on notes of every type but ZR (and not NULL)."""
    tipo = norm_code("tipo_nota")
    rows = notes.where(tipo.isNotNull() & (tipo != "ZR"))
    status = st.status_string("status_sistema", "status_usuario")
    closed_at = st.note_closed_at(F.col("data_encerramento"), F.col("data_ultima_modificacao"))
    flags = st.note_flags(status, F.col("ordem"), closed_at)
    loc = F.col("local_instalacao")
    return rows.select(
        F.col("nota").alias("nota_nr"),
        F.col("tipo_nota").alias("nota_tipo"),
        concat_strict(F.lit("Nota: "), "texto_breve").alias("descricao"),
        "ordem",
        F.col("data_criacao").alias("dt_criacao"),
        F.col("chave_criador_nota").alias("criado_por"),
        concat_strict("gpm_nota", F.lit("-"), "centro_planejamento").alias("cod_resp"),
        concat_strict("ct_responsavel", F.lit("-"), "centro_planejamento").alias("cod_ct_resp"),
        loc.alias("loc_inst"),
        platform_code(loc).alias("cod_plat"),
        system_code(loc).alias("cod_sist"),
        F.col("equipamento").alias("equip"),
        F.col("campo_selecao").alias("crit_selec"),
        status.alias("status"),
        F.col("data_encerramento").alias("data_ence"),
        closed_at.alias("nova_data_ence"),
        F.col("data_fim_desejado").alias("dt_venc"),
        "tipo_intervencao",
        st.note_stage(status, F.col("ordem")).alias("sit_notas"),
        *[expr.alias(name) for name, expr in flags.items()],
        st.note_contingency(status).alias("contingenciamento"),
        F.col("data_hora_atualizacao_ods").alias("ultima_carga_ods"),
    )


# ------------------------------------------------------------------ orders

def work_order_report(orders: DataFrame) -> DataFrame:
    """Work-order report, one row per order row, none filtered."""
    status = st.status_string("status_sistema_ordem", "status_usuario_ordem")
    flags = st.order_flags(status, F.col("ordem"))
    loc = F.col("local_instalacao")
    return orders.select(
        "ordem",
        "tipo_ordem",
        concat_strict("gpm_ordem", F.lit(" "), "centro_planejamento").alias("cod_resp"),
        "tam",
        "cpo",
        status.alias("status_ordem"),
        platform_code(loc).alias("cod_plat"),
        system_code(loc).alias("cod_sist"),
        F.col("ct_responsavel").alias("ct_resp_ordem"),
        F.col("centro_ct_responsavel").alias("centro"),
        st.order_stage(status).alias("sit_ordem"),
        *[expr.alias(name) for name, expr in flags.items()],
        "data_base_fim",
        "data_base_inicio",
        "data_ente",
        "data_ence",
        "data_inicio_real",
        "data_fim_real",
        F.col("data_hora_atualizacao_staging").alias("ultima_carga_staging"),
        F.col("data_hora_atualizacao_ods").alias("ultima_carga_ods"),
    )


def operation_report(operations: DataFrame) -> DataFrame:
    """Plain projection of work-order operations."""
    return operations.select(*OPERATION_COLUMNS)


# ------------------------------------------------------------- publishing

REPORT_VIEWS = [
    "measure_detail", "measure_report", "notification_report", "work_order_report",
    "operation_report",
]


def report_frames(t: Tables) -> dict[str, DataFrame]:
    detail = measure_detail(t.notifications, t.measures, t.long_text, t.status_history)
    return {
        "measure_detail": detail,
        "measure_report": measure_report(detail),
        "notification_report": notification_report(t.notifications),
        "work_order_report": work_order_report(t.work_orders),
        "operation_report": operation_report(t.order_operations),
    }


def publish_report_views(spark: SparkSession, t: Tables) -> DataFrame:
    """Register the five reports as temporary views and count each one.

    The counts are one union of five aggregates, so a single Spark job reads
    every view once.
    """
    frames = report_frames(t)
    counts = None
    for name in REPORT_VIEWS:
        frames[name].createOrReplaceTempView(name)
        view = spark.table(name)
        row = view.agg(F.count(F.lit(1)).alias("n_linhas")).select(
            F.lit(name).alias("view_name"),
            "n_linhas",
            F.lit(len(view.columns)).cast("int").alias("n_colunas"),
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


# ------------------------------------------------------------- entry points

def run_measure_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_milestones(Tables(spark, tables_dir).status_history)


def run_measure_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_detail(t.notifications, t.measures, t.long_text, t.status_history)


def run_measure_detail_normalized_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measure_detail(
        t.notifications, t.measures, t.long_text, t.status_history, normalize_keys=True
    )


def run_measure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_report(run_measure_detail(spark, tables_dir))


def run_notification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_report(Tables(spark, tables_dir).notifications)


def run_work_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_order_report(Tables(spark, tables_dir).work_orders)


def run_operation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operation_report(Tables(spark, tables_dir).order_operations)


def run_publish_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_report_views(spark, Tables(spark, tables_dir))
