"""Data-quality profiles and consistency checks over the maintenance tables.

Profiles are one aggregate pass per table, unioned, so each table is scanned
once however many columns it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rigflow.functions import status as st
from rigflow.functions.text import is_blank, strip_spaces
from rigflow.functions.versions import current_measures, current_notes, latest_per_key
from rigflow.plans.reports import notification_report, run_measure_report, work_order_report
from rigflow.sources.tables import MAINTENANCE_TABLES, Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ----------------------------------------------------------------- profiles

def duplicate_rows_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, NULL equal to NULL) and repeats."""
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            per_row.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_linhas"),
                F.count(F.lit(1)).alias("n_distintas"),
            ).select(
                F.lit(name).alias("tabela"),
                "n_linhas",
                "n_distintas",
                (F.col("n_linhas") - F.col("n_distintas")).alias("n_repetidas"),
            )
        )
    return _union(frames)


def null_blank_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: NULLs, empty-or-blank strings and the text 'Null' (any case, padded)."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for field in df.schema.fields:
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
            if isinstance(field.dataType, StringType):
                aggs.append(F.count_if(F.trim(c) == "").alias(f"b__{field.name}"))
                aggs.append(F.count_if(F.lower(F.trim(c)) == "null").alias(f"s__{field.name}"))
        wide = df.agg(*aggs)
        entries = []
        for field in df.schema.fields:
            is_str = isinstance(field.dataType, StringType)
            entries.append(
                F.struct(
                    F.lit(field.name).alias("coluna"),
                    F.col(f"n__{field.name}").alias("n_nulos"),
                    (F.col(f"b__{field.name}") if is_str else F.lit(0).cast("long")).alias("n_vazios"),
                    (F.col(f"s__{field.name}") if is_str else F.lit(0).cast("long")).alias("n_sentinela"),
                )
            )
        frames.append(
            wide.select(F.col("__rows").alias("n_linhas"), F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("tabela"),
                F.col("e.coluna").alias("coluna"),
                "n_linhas",
                F.col("e.n_nulos").cast("long").alias("n_nulos"),
                F.col("e.n_vazios").cast("long").alias("n_vazios"),
                F.col("e.n_sentinela").cast("long").alias("n_sentinela"),
            )
        )
    return _union(frames)


# Status fields searched for codes: (table, system column, user column).
STATUS_FIELDS = [
    ("notifications", "status_sistema", "status_usuario"),
    ("measures", "texto_status_sistema", "texto_status_usuario"),
    ("work_orders", "status_sistema_ordem", "status_usuario_ordem"),
    ("order_operations", "status_sistema_operacao", "status_usuario_operacao"),
]


def status_code_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Every code found in every status field, with the number of rows holding it."""
    frames = []
    for table, *columns in STATUS_FIELDS:
        df = tables[table]
        entries = [
            F.struct(
                F.lit(f"{table}.{c}").alias("fonte"),
                F.array_distinct(
                    F.filter(F.split(F.upper(F.col(c)), " "), lambda x: x != "")
                ).alias("codes"),
            )
            for c in columns
        ]
        fields = df.select(F.explode(F.array(*entries)).alias("f")).where(F.col("f.codes").isNotNull())
        frames.append(
            fields.select(F.col("f.fonte").alias("fonte"), F.explode("f.codes").alias("codigo"))
        )
    return _union(frames).groupBy("fonte", "codigo").agg(F.count(F.lit(1)).alias("n_linhas"))


# ------------------------------------------------------------ references

def _reference(name, rows: DataFrame, value, keys: DataFrame, key) -> DataFrame:
    # Counted per key first, so that a key with very many rows joins as one row.
    refs = rows.select(value.alias("__v")).where(F.col("__v").isNotNull() & (F.trim("__v") != "")).groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    targets = keys.select(key.alias("__v")).distinct().withColumn("__hit", F.lit(True))
    return refs.join(targets, "__v", "left").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n_linhas"),
        F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).alias("n_orfas"),
    ).select(F.lit(name).alias("relacao"), "n_linhas", "n_orfas")


def orphan_references(t: Tables) -> DataFrame:
    """For each reference between tables, referencing rows and those pointing to nothing."""
    c = F.col
    return _union([
        _reference("medida_nota", t.measures, c("numero_nota"), t.notifications, c("nota")),
        _reference("historico_medida", t.status_history, strip_spaces("hiso_cd_objeto"), t.measures, strip_spaces("numero_objeto")),
        _reference("texto_medida", t.long_text, strip_spaces("telo_cd_objeto"), t.measures, strip_spaces("numero_objeto")),
        _reference("operacao_ordem", t.order_operations, c("ordem"), t.work_orders, c("ordem")),
        _reference("nota_ordem", t.notifications, c("ordem"), t.work_orders, c("ordem")),
        _reference("medida_ordem", t.measures, c("numero_ordem_manuntecao"), t.work_orders, c("ordem")),
        _reference("nota_equipamento", t.notifications, c("equipamento"), t.equipment, c("equi_cd_equipamento")),
        _reference("equipamento_local", t.equipment, c("loin_nm_local_instalacao"), t.func_locations, c("loin_nm_local_instalacao")),
        _reference("local_pai", t.func_locations, c("loin_cd_local_superior"), t.func_locations, c("loin_nm_local_instalacao")),
    ])


def object_key_mismatches(measures: DataFrame, history: DataFrame, long_text: DataFrame) -> DataFrame:
    """Measure objects that reach history or text rows only when spaces are ignored.

    Source rows are first counted per stored key, so a hot object becomes one
    row before it meets the measures.
    """
    objects = measures.select("numero_objeto").distinct().withColumn("__k", strip_spaces("numero_objeto"))
    frames = []
    for fonte, df, key in [("historico", history, "hiso_cd_objeto"), ("texto", long_text, "telo_cd_objeto")]:
        per_key = df.groupBy(F.col(key).alias("__raw")).agg(F.count(F.lit(1)).alias("__n")).withColumn(
            "__k", strip_spaces("__raw")
        )
        joined = objects.join(per_key, "__k").groupBy("numero_objeto").agg(
            F.sum(F.when(F.col("__raw") == F.col("numero_objeto"), F.col("__n")).otherwise(0)).alias("n_exatas"),
            F.sum("__n").alias("n_sem_espaco"),
        )
        frames.append(
            joined.where(F.col("n_sem_espaco") > F.col("n_exatas")).select(
                "numero_objeto", F.lit(fonte).alias("fonte"),
                F.col("n_exatas").cast("long").alias("n_exatas"),
                F.col("n_sem_espaco").cast("long").alias("n_sem_espaco"),
            )
        )
    return _union(frames)


def location_hierarchy_check(locations: DataFrame) -> DataFrame:
    """Current locations whose parent is unknown, or whose path does not extend the parent's."""
    current = latest_per_key(locations, ["loin_nm_local_instalacao"], "loin_df_atualizacao_ods")
    known = locations.select(F.col("loin_nm_local_instalacao").alias("__p")).distinct().withColumn("__known", F.lit(True))
    loc, parent = F.col("loin_nm_local_instalacao"), F.col("loin_cd_local_superior")
    rows = current.where(parent.isNotNull()).join(known, parent == F.col("__p"), "left")
    extends = loc.startswith(F.concat(parent, F.lit("."))) | loc.startswith(F.concat(parent, F.lit("-")))
    problem = (
        F.when(F.col("__known").isNull(), F.lit("pai_inexistente"))
        .when(~extends, F.lit("caminho_incoerente"))
    )
    return rows.select(loc, parent, problem.alias("problema")).where(F.col("problema").isNotNull())


def unknown_due_codes(measures: DataFrame) -> DataFrame:
    """Current measures whose criticality code holds none of the letters A-D."""
    cur = current_measures(measures)
    code = F.upper(F.col("codigo_code_medida"))
    known = reduce(lambda a, b: a | b, [code.contains(letter) for letter, _ in st.DUE_DAYS_BY_CODE])
    return cur.where(F.col("codigo_code_medida").isNotNull() & ~known).select(
        "numero_objeto", "codigo_code_medida"
    )


# --------------------------------------------------------- rule conflicts

INCONSISTENCIES = ["inc1", "inc2", "inc3"]


def note_inconsistencies(notes: DataFrame) -> DataFrame:
    """Current non-ZR notes with a contradictory status and order, one row per flag set."""
    rep = notification_report(current_notes(notes))
    tags = F.array(*[F.when(F.col(f) == 1, F.lit(f.upper())) for f in INCONSISTENCIES])
    return rep.select(
        "nota_nr", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("inconsistencia"),
        "status", "ordem", "cod_plat",
    )


def order_stage_flag_conflicts(orders: DataFrame) -> DataFrame:
    """Work-order rows whose stage implies a flag that is 0."""
    rep = work_order_report(orders).where(F.col("ordem").isNotNull())
    expected = st.first_match([(F.col("sit_ordem") == stage, name) for stage, name in st.ORDER_STAGE_FLAG], None)
    value = None
    for stage, name in st.ORDER_STAGE_FLAG:
        cond = F.col("sit_ordem") == stage
        value = F.when(cond, F.col(name)) if value is None else value.when(cond, F.col(name))
    return rep.select("ordem", "status_ordem", "sit_ordem", expected.alias("conflito"), value.alias("__v")).where(
        F.col("conflito").isNotNull() & (F.col("__v") == 0)
    ).drop("__v")


def measure_stage_flag_conflicts(report: DataFrame) -> DataFrame:
    """Measure report rows whose stage label and flags disagree, one row per conflict."""
    sit = F.col("sit_medida")
    conflicts = F.array(
        F.when((sit == st.MEASURE_STAGE_SSUC) & (F.col("pend") == 1), F.lit("ssuc_pendente")),
        F.when((sit == st.MEASURE_STAGE_SETTLED) & (F.col("quit") == 0), F.lit("quitada_sem_quit")),
        F.when((sit == st.MEASURE_STAGE_ELIMINATED) & (F.col("canc") == 0), F.lit("eliminada_sem_canc")),
        F.when((sit == st.MEASURE_STAGE_OTHER) & ~is_blank("status"), F.lit("status_sem_estagio")),
    )
    return report.select(
        "nota_nr", "status", "sit_medida",
        F.explode(F.filter(conflicts, lambda x: x.isNotNull())).alias("conflito"),
    )


# ------------------------------------------------------------ entry points

def _all(spark, tables_dir) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t.get(name) for name in MAINTENANCE_TABLES}


def run_duplicate_rows_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows_profile(_all(spark, tables_dir))


def run_null_blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_blank_profile(_all(spark, tables_dir))


def run_status_code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_code_catalog(_all(spark, tables_dir))


def run_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_references(Tables(spark, tables_dir))


def run_object_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return object_key_mismatches(t.measures, t.status_history, t.long_text)


def run_location_hierarchy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_hierarchy_check(Tables(spark, tables_dir).func_locations)


def run_unknown_due_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_due_codes(Tables(spark, tables_dir).measures)


def run_note_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_inconsistencies(Tables(spark, tables_dir).notifications)


def run_order_stage_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_stage_flag_conflicts(Tables(spark, tables_dir).work_orders)


def run_measure_stage_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_stage_flag_conflicts(run_measure_report(spark, tables_dir))
