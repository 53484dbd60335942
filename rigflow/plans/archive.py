"""Moving closed measures out of the live tables into an archive by year.

All tables of an ``Archive`` change together: one version names, for each of them,
the folders written so far.  A run writes every table once, split by archive year;
live rows lie in the last folder, archived ones in all of them.  So a reader of any
version sees each row exactly once, live or archived.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rigflow.functions.text import strip_spaces
from rigflow.plans.analytics import measure_summary
from rigflow.session import new_run_folder
from rigflow.sources import fs
from rigflow.sources.store import SnapshotTable, Version
from rigflow.sources.tables import Tables

#: Tables that hold a measure's data, each with its object key.
KEYS = {
    "measures": "numero_objeto",
    "status_history": "hiso_cd_objeto",
    "long_text": "telo_cd_objeto",
    "measure_findings": "acha_cd_objeto",
}
#: Folder column of the archive year; live rows have year 0.
YEAR = "ano_arquivo"
DEFAULT_CUTOFF = dt.datetime(2023, 1, 1)


class Archive(SnapshotTable):
    """The tables named in ``KEYS``, live and archived, starting from ``first`` with an empty archive."""

    def __init__(self, spark: SparkSession, root: str, first: Tables):
        super().__init__(spark, root)
        self.first = first

    def _folder(self, name: str, path: str) -> DataFrame:
        fields = self.first.get(name).schema.fields
        return self.spark.read.schema(StructType([*fields, StructField(YEAR, IntegerType())])).parquet(path)

    def live(self, name: str, version: Version | None = None) -> DataFrame:
        """Rows of a table that are not archived."""
        folders = (version or self.version()).note
        if not folders:
            return self.first.get(name)
        return self._folder(name, folders[name][-1]).where(F.col(YEAR) == 0).drop(YEAR)

    def archived(self, name: str, version: Version | None = None) -> DataFrame:
        """Archived rows of a table, with their year."""
        folders = (version or self.version()).note
        parts = [self._folder(name, path) for path in folders[name]] if folders else [self.first.get(name).withColumn(YEAR, F.lit(0))]
        return reduce(DataFrame.unionByName, parts).where(F.col(YEAR) > 0)

    def move(self, before: Version, closed: DataFrame) -> dict[str, str] | None:
        """Archive all rows of the objects ``closed`` (``objeto``, ``ano``); None if another writer was faster."""
        added = {}
        for name, key in KEYS.items():
            rows = self.live(name, before)
            marked = rows.join(closed, strip_spaces(key) == F.col("objeto"), "left")
            added[name] = self.store(marked.select(*rows.columns, F.coalesce("ano", F.lit(0)).alias(YEAR)), by=YEAR)
        folders = {name: [*(before.note or {}).get(name, []), path] for name, path in added.items()}
        if self._commit(before, None, note=folders):
            return added
        for path in added.values():
            fs.delete_tree(self.spark, path)
        return None


def closed_objects(notes: DataFrame, measures: DataFrame, history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Objects (keys without spaces) closed before ``cutoff`` under every spelling of their key, with the year of closure."""
    over = ((F.col("quit") == 1) | (F.col("canc") == 1)) & (F.col("dt_encerramento") < F.lit(cutoff).cast("timestamp_ntz"))
    summary = measure_summary(notes, measures, history, None).select("numero_objeto", "dt_encerramento", over.alias("over"))
    spelled = measures.select("numero_objeto").where("numero_objeto is not null").distinct()
    return (
        spelled.join(summary, "numero_objeto", "left")
        .groupBy(strip_spaces("numero_objeto").alias("objeto"))
        .agg(F.bool_and(F.coalesce("over", F.lit(False))).alias("over"), F.year(F.max("dt_encerramento")).alias("ano"))
        .where("over").select("objeto", "ano")
    )


def archive_closed_measures(tables: Archive, notes: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Archive every measure closed before ``cutoff`` with all its rows; returns the rows and objects moved per table and year.

    Each year with archived objects has a row for every table, zeros included.  When
    nothing is left to archive, nothing is written.
    """
    spark = tables.spark
    while True:
        before = tables.version()
        path = new_run_folder(spark, "closed_objects")
        closed_objects(notes, tables.live("measures", before), tables.live("status_history", before), cutoff).write.parquet(path)
        closed = spark.read.parquet(path)
        moved = {} if closed.isEmpty() else tables.move(before, closed)
        if moved is not None:
            break
    years = closed.select("ano").distinct()

    def counts(name: str) -> DataFrame:
        found = years.withColumn("n_objetos", F.lit(0)).withColumn("n_linhas", F.lit(0))
        if moved:
            rows = tables._folder(name, moved[name]).where(F.col(YEAR) > 0)
            found = years.join(
                rows.groupBy(F.col(YEAR).alias("ano")).agg(F.count_distinct(strip_spaces(KEYS[name])).alias("n_objetos"), F.count(F.lit(1)).alias("n_linhas")), "ano", "left"
            )
        return found.select(F.lit(name).alias("tabela"), "ano", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_objetos", "n_linhas")])

    return reduce(DataFrame.union, [counts(name) for name in KEYS])


def run_archive_closed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the measures closed before 2023 from a fresh copy of the tables."""
    t = Tables(spark, tables_dir)
    return archive_closed_measures(Archive(spark, new_run_folder(spark, "measure_archive"), t), t.notifications)
