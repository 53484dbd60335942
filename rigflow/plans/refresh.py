"""Keeping a stored measure summary up to date.

A refresh finds the measures that rows loaded since the last one can touch, works
out the summary of those measures only, and stores the rows that changed.
Everything else stays as it is, files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.text import strip_spaces
from rigflow.functions.versions import latest_per_key
from rigflow.operators import upsert as up
from rigflow.plans.analytics import SUMMARY_COLUMNS, measure_summary
from rigflow.session import new_run_folder
from rigflow.sources.control import read_watermark
from rigflow.sources.store import KeyedTable
from rigflow.sources.tables import Tables

KEY = "numero_objeto"
HISTORY_TIME, TEXT_TIME = "hiso_df_atualizacao_ods", "telo_df_atualizacao_ods"
#: Summary columns that history and text rows decide.
WATCHED = ["dt_ph", "dt_venc", "dt_encerramento", "texto"]
#: Number of the refresh that wrote a row; the highest one of a measure counts.
REVISION = "revisao"


def summary_table(spark: SparkSession, root: str) -> KeyedTable:
    """A stored measure summary."""
    return KeyedTable(spark, root, lambda rows: latest_per_key(rows, [KEY], REVISION), lambda rows, new: up.upsert(rows, new, KEY))


def _latest(rows: DataFrame, column: str):
    return str(rows.agg(F.max(column)).first()[0])


def build_summary(table: KeyedTable, t: Tables, history: DataFrame, long_text: DataFrame) -> None:
    """Store the summary of the given history and text rows, and how far they reach."""
    summary = measure_summary(t.notifications, t.measures, history, long_text).select(*SUMMARY_COLUMNS, F.lit(0).alias(REVISION))
    table.write(summary, note={"history": _latest(history, HISTORY_TIME), "text": _latest(long_text, TEXT_TIME)})


def refresh_summary(table: KeyedTable, t: Tables) -> DataFrame:
    """Bring a stored summary up to date with all history and text rows; returns the measures that changed.

    Notes and measures count as they are now, for touched measures only; after
    changes to them build the summary anew.  Rows loaded at the very time that the
    last refresh reached are looked at again, as more may have come.
    """
    spark, version = table.spark, table.version()
    reached = next(v.note for v in reversed(table.versions()) if v.note)

    def since(rows: DataFrame, column: str, mark: str) -> DataFrame:
        return rows if mark == "None" else rows.where(F.col(column) >= F.lit(mark).cast("timestamp_ntz"))

    history, long_text = t.status_history, t.long_text
    by_history = since(history, HISTORY_TIME, reached["history"]).select(F.col("hiso_cd_objeto").alias(KEY)).distinct()
    by_text = since(long_text, TEXT_TIME, reached["text"]).select(strip_spaces("telo_cd_objeto").alias("__obj")).distinct()
    keys = t.measures.select(KEY, strip_spaces(KEY).alias("__obj")).distinct()
    path = new_run_folder(spark, "touched_measures")
    keys.join(by_history, KEY, "left_semi").union(keys.join(by_text, "__obj", "left_semi").select(KEY, "__obj")).distinct().write.parquet(path)
    touched = spark.read.parquet(path)

    measures = t.measures.join(touched, KEY, "left_semi")
    notes = t.notifications.join(measures, F.col("nota") == F.col("numero_nota"), "left_semi")
    now = measure_summary(
        notes, measures,
        history.join(touched, F.col("hiso_cd_objeto") == F.col(KEY), "left_semi"),
        long_text.join(touched, strip_spaces("telo_cd_objeto") == F.col("__obj"), "left_semi"),
    ).select(*SUMMARY_COLUMNS)
    before = table.read_version(version).select(KEY, *[F.col(c).alias(f"{c}_antes") for c in WATCHED])
    same = [F.col(c).eqNullSafe(F.col(f"{c}_antes")) for c in WATCHED]
    changed = now.join(before, KEY, "left").where(~(same[0] & same[1] & same[2] & same[3])).select(
        *now.columns, F.lit(version.number + 1).alias(REVISION), *[f"{c}_antes" for c in WATCHED[:-1]],
        F.when(same[3], 0).otherwise(1).alias("texto_mudou"),
    )
    stored = table.store(changed)
    table.add_changes(stored, note={"history": _latest(history, HISTORY_TIME), "text": _latest(long_text, TEXT_TIME)})
    return spark.read.parquet(stored).select(KEY, *[x for c in WATCHED[:-1] for x in (f"{c}_antes", c)], "texto_mudou")


def run_measure_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as it was at the sync jobs' bookmarks, brought up to date."""
    t = Tables(spark, tables_dir)

    def up_to(rows: DataFrame, name: str, keep) -> DataFrame:
        mark = read_watermark(t.load_control, name)
        return rows.where(F.lit(False)) if mark is None else rows.where(keep(F.lit(mark).cast("timestamp_ntz")))

    table = summary_table(spark, new_run_folder(spark, "measure_summary"))
    build_summary(
        table, t,
        up_to(t.status_history, "status_history", lambda mark: F.col(HISTORY_TIME) < mark),
        up_to(t.long_text, "long_text", lambda mark: F.col(TEXT_TIME) <= mark),
    )
    changed = refresh_summary(table, t)
    if not refresh_summary(table, t).isEmpty():
        raise AssertionError("a second refresh on the same tables found changes")
    return changed
