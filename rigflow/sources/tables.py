"""Reading the maintenance tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a folder.
``Tables`` opens them lazily, so a query only scans the tables and columns it
uses; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The maintenance tables, in the order used by the per-table profiles.
MAINTENANCE_TABLES = [
    "platforms",
    "load_control",
    "notifications",
    "measures",
    "status_history",
    "long_text",
    "work_orders",
    "order_operations",
    "equipment",
    "equipment_target",
    "func_locations",
    "func_locations_target",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).notifications`` is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
