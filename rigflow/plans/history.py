"""Status-history and long-text analytics.

Feeds re-send history changes and text lines, so most questions start from
the latest loaded version of each change or line.  Event sequences (intervals,
transitions) come from ``with_successor``, which splits hot objects instead of
sorting a whole object in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import days_between, epoch_micros, hours_between, strip_spaces
from rigflow.functions.versions import latest_order, latest_per_key
from rigflow.operators.quantiles import exact_median
from rigflow.operators.sequence import DEFAULT_CHUNK_ROWS, chunked, with_successor
from rigflow.session import new_run_folder
from rigflow.sources.control import read_watermark
from rigflow.sources.tables import Tables

HISTORY_COLUMNS = [
    "hiso_cd_objeto", "hiso_cd_status_objeto", "hiso_qn_modificacao_status",
    "hiso_in_tipo_status_objeto", "hiso_tx_breve_status", "hiso_tx_completo_status",
    "hiso_cd_usuario_modificacao", "hiso_dt_modificacao_status", "hiso_cd_transacao_sap",
    "hiso_in_status_inativo", "hiso_in_tipo_modificacao", "hiso_cd_tipo_objeto_text_longo",
    "hiso_df_atualizacao_staging", "hiso_df_atualizacao_ods",
]

LONG_TEXT_COLUMNS = [
    "telo_cd_tabela_sap", "telo_cd_tipo_texto", "telo_cd_objeto", "telo_qn_linha",
    "telo_tx_linha", "telo_df_atualizacao_staging", "telo_df_atualizacao_ods",
]

# Codes that put a measure back into work after a successful conclusion.
REOPENING_CODES = ["INIT", "CTEC", "PH", "RECB", "MEDE"]


# ------------------------------------------------------------ latest versions

def status_history_latest_version(history: DataFrame) -> DataFrame:
    """Latest loaded version of each (space-free object, change number, status code)."""
    keyed = history.select(strip_spaces("hiso_cd_objeto").alias("objeto"), *HISTORY_COLUMNS)
    order = latest_order(keyed, "hiso_df_atualizacao_ods", exclude=["objeto"])
    return latest_per_key(
        keyed, ["objeto", "hiso_qn_modificacao_status", "hiso_cd_status_objeto"],
        "hiso_df_atualizacao_ods", order,
    )


def long_text_latest_version(long_text: DataFrame) -> DataFrame:
    """Latest loaded version of each text line, keys normalised (table trimmed, object space-free)."""
    keyed = long_text.select(
        F.trim("telo_cd_tabela_sap").alias("telo_cd_tabela_sap"),
        "telo_cd_tipo_texto",
        strip_spaces("telo_cd_objeto").alias("telo_cd_objeto"),
        "telo_qn_linha",
        "telo_tx_linha",
        "telo_df_atualizacao_staging",
        "telo_df_atualizacao_ods",
    )
    order = [
        F.col("telo_df_atualizacao_ods").desc_nulls_last(),
        F.col("telo_tx_linha").desc_nulls_last(),
        F.col("telo_df_atualizacao_staging").desc_nulls_last(),
    ]
    return latest_per_key(
        keyed, ["telo_cd_tabela_sap", "telo_cd_tipo_texto", "telo_cd_objeto", "telo_qn_linha"],
        "telo_df_atualizacao_ods", order,
    )


def measure_text_assembled(long_text: DataFrame) -> DataFrame:
    """Full text per (space-free object, text type): latest line versions joined in line order.

    One version per line number (latest load, ties to the greatest text); exact
    repeats collapse.  NULL lines become empty strings; lines are kept as stored.
    """
    keyed = long_text.select(
        strip_spaces("telo_cd_objeto").alias("objeto"),
        "telo_cd_tipo_texto",
        "telo_qn_linha",
        "telo_tx_linha",
        "telo_df_atualizacao_ods",
    )
    order = [
        F.col("telo_df_atualizacao_ods").desc_nulls_last(),
        F.col("telo_tx_linha").desc_nulls_last(),
    ]
    lines = latest_per_key(
        keyed, ["objeto", "telo_cd_tipo_texto", "telo_qn_linha"], "telo_df_atualizacao_ods", order
    )
    grouped = lines.groupBy("objeto", "telo_cd_tipo_texto").agg(
        F.sort_array(
            F.collect_list(F.struct("telo_qn_linha", F.coalesce("telo_tx_linha", F.lit("")).alias("t")))
        ).alias("__lines"),
        F.count(F.lit(1)).alias("n_linhas"),
        F.max("telo_df_atualizacao_ods").alias("ultima_carga"),
    )
    return grouped.select(
        "objeto",
        "telo_cd_tipo_texto",
        F.array_join(F.transform("__lines", lambda x: x["t"]), "\n").alias("texto"),
        "n_linhas",
        "ultima_carga",
    )


# ------------------------------------------------------------ event sequences

def _events(history: DataFrame) -> DataFrame:
    latest = status_history_latest_version(history)
    return latest.select(
        "objeto",
        "hiso_qn_modificacao_status",
        "hiso_cd_status_objeto",
        F.upper(F.trim("hiso_tx_breve_status")).alias("codigo"),
        F.col("hiso_dt_modificacao_status").alias("inicio"),
        F.when(F.col("hiso_in_status_inativo").isNull(), 1).otherwise(0).alias("ativo"),
    )


EVENT_ORDER = ["inicio", "hiso_qn_modificacao_status", "hiso_cd_status_objeto"]


def measure_status_intervals(history: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each latest-version event with the time of the object's next event and the hours between."""
    ev = with_successor(_events(history), "objeto", EVENT_ORDER, ["inicio"], chunk_rows)
    return ev.select(
        "objeto",
        "hiso_qn_modificacao_status",
        "hiso_cd_status_objeto",
        "codigo",
        "inicio",
        F.col("next_inicio").alias("fim"),
        hours_between("next_inicio", "inicio").alias("horas"),
        F.col("ativo").cast("int").alias("ativo"),
    )


def measure_time_in_status(history: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Closed intervals per object and code: how many and their total hours."""
    iv = measure_status_intervals(history, chunk_rows).where(F.col("fim").isNotNull())
    return iv.groupBy("objeto", "codigo").agg(
        F.count(F.lit(1)).alias("n_vezes"), F.sum("horas").alias("horas_total")
    )


def measure_workflow_paths(history: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each distinct sequence of status codes that objects went through, with how many did and their median days.

    Directly repeated codes count once.  Events are put in order per object and time
    chunk, so that only the shortened paths of an object's chunks meet in one task.
    """
    spark = history.sparkSession
    root = new_run_folder(spark, "workflow_paths")
    _events(history).select("objeto", *EVENT_ORDER, "codigo").write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    cut = chunked(events, "objeto", EVENT_ORDER[0], chunk_rows)
    if cut is None:
        cut = events.withColumn("__chunk", F.lit(0))

    def codes(rows, field: str):
        return F.transform(F.sort_array(F.collect_list(rows)), lambda x: x[field])

    # F.get yields NULL before the first place, which keeps the first code.
    once = F.filter("codes", lambda c, i: (i == 0) | (c != F.get("codes", i - 1)))
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    parts = (
        cut.withColumns({"first": F.col(EVENT_ORDER[0]), "last": F.col(EVENT_ORDER[0])})
        .groupBy("objeto", "__chunk").agg(codes(F.struct(*EVENT_ORDER, "codigo"), "codigo").alias("codes"), *span)
        .withColumn("codes", once)
    )
    objects = parts.groupBy("objeto").agg(F.flatten(codes(F.struct("__chunk", "codes"), "codes")).alias("codes"), *span).withColumn("codes", once)
    objects.select(
        F.array_join("codes", " > ").alias("caminho"),
        (F.size("codes") - F.size(F.array_distinct("codes"))).cast("long").alias("n_retornos"),
        (epoch_micros("last") - epoch_micros("first")).alias("micros"),
    ).withColumn("path", F.sha2("caminho", 256)).write.parquet(f"{root}/objects")
    objects = spark.read.parquet(f"{root}/objects")
    # Long paths travel once; the median is worked out by their digests.
    paths = objects.groupBy("path").agg(F.any_value("caminho").alias("caminho"), F.any_value("n_retornos").alias("n_retornos"))
    return paths.join(exact_median(objects, "path", "micros"), "path").select(
        "caminho", F.col("n").alias("n_objetos"), "n_retornos", (F.col("median") / 86_400_000_000.0).alias("dias_mediana")
    )


def status_transition_counts(history: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How often each code is followed by each code, and by how many objects."""
    ev = with_successor(_events(history), "objeto", EVENT_ORDER, ["codigo", "inicio"], chunk_rows)
    pairs = ev.where(F.col("next_inicio").isNotNull()).select(
        F.col("codigo").alias("de"), F.col("next_codigo").alias("para"), "objeto"
    )
    return pairs.groupBy("de", "para").agg(
        F.count(F.lit(1)).alias("n_transicoes"), F.countDistinct("objeto").alias("n_objetos")
    )


def reopened_measures(history: DataFrame) -> DataFrame:
    """Objects with an active reopening event after their first active MSUC.

    Two grouped minima, no per-object sort: the first MSUC position per object,
    then the first reopening event after it.
    """
    ev = _events(history).where(F.col("ativo") == 1)
    pos = F.struct(*[F.col(c) for c in EVENT_ORDER])
    ev = ev.withColumn("__pos", pos)
    first_msuc = ev.where(F.col("codigo") == "MSUC").groupBy("objeto").agg(
        F.min("__pos").alias("__msuc")
    )
    later = (
        ev.where(F.col("codigo").isin(*REOPENING_CODES))
        .join(first_msuc, "objeto")
        .where(F.col("__pos") > F.col("__msuc"))
    )
    first = later.groupBy("objeto").agg(
        F.min(F.struct("__pos", "codigo")).alias("__r"), F.first("__msuc").alias("__msuc")
    )
    return first.select(
        "objeto",
        F.col("__msuc.inicio").alias("dt_msuc"),
        F.col("__r.__pos.inicio").alias("dt_reabertura"),
        F.col("__r.codigo").alias("codigo_reabertura"),
    )


def status_changes_by_user_month(history: DataFrame) -> DataFrame:
    """Status changes per user and calendar month, from the latest versions."""
    latest = status_history_latest_version(history)
    return latest.groupBy(
        F.col("hiso_cd_usuario_modificacao").alias("usuario"),
        F.trunc(F.to_date("hiso_dt_modificacao_status"), "month").alias("mes"),
    ).agg(F.count(F.lit(1)).alias("n_mudancas"), F.countDistinct("objeto").alias("n_objetos"))


def late_history_rows(history: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Rows loaded at or after the bookmark whose status changed before it (exact repeats once)."""
    if watermark is None:
        return history.select(*HISTORY_COLUMNS, F.lit(None).cast("double").alias("atraso_dias")).limit(0)
    w = F.lit(watermark).cast("timestamp_ntz")
    late = history.where(
        (F.col("hiso_df_atualizacao_ods") >= w) & (F.col("hiso_dt_modificacao_status") < w)
    ).select(*HISTORY_COLUMNS).distinct()
    return late.withColumn(
        "atraso_dias", days_between("hiso_df_atualizacao_ods", "hiso_dt_modificacao_status")
    )


# ------------------------------------------------------------- entry points

def run_status_history_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_history_latest_version(Tables(spark, tables_dir).status_history)


def run_long_text_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_text_latest_version(Tables(spark, tables_dir).long_text)


def run_measure_text_assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_text_assembled(Tables(spark, tables_dir).long_text)


def run_measure_status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_status_intervals(Tables(spark, tables_dir).status_history)


def run_measure_time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_time_in_status(Tables(spark, tables_dir).status_history)


def run_status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transition_counts(Tables(spark, tables_dir).status_history)


def run_reopened_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reopened_measures(Tables(spark, tables_dir).status_history)


def run_status_changes_by_user_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_changes_by_user_month(Tables(spark, tables_dir).status_history)


def run_late_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return late_history_rows(t.status_history, read_watermark(t.load_control, "status_history"))


def run_measure_workflow_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_workflow_paths(Tables(spark, tables_dir).status_history)
