"""Exports for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.plans.reports import run_measure_report
from rigflow.session import new_run_folder
from rigflow.sources.store import SnapshotTable

PLATFORM = "cod_plat"


def export_by_platform(report: DataFrame, table: SnapshotTable) -> DataFrame:
    """Replace what ``table`` exported before by ``report``, in one folder per platform; returns the rows of each.

    Rows without a platform have a folder of their own.  ``table.current_path()``
    is the folder to read; it changes at once when the new export is complete, and
    the folder of the old one stays for those still reading it.
    """
    path = table.write(report, by=PLATFORM)
    # With the schema given, platform codes stay text.
    written = report.sparkSession.read.schema(report.schema).parquet(path)
    return written.groupBy(PLATFORM).agg(F.count(F.lit(1)).alias("n_linhas"))


def run_export_measure_report_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the measure report, then replace that export by a new one."""
    table = SnapshotTable(spark, new_run_folder(spark, "measure_report_export"))
    report = run_measure_report(spark, tables_dir)
    export_by_platform(report, table)
    return export_by_platform(report, table)
