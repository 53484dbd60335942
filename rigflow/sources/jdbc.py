"""Relational sources and sinks through Spark's JDBC data source.

Reads are split by platform: one JDBC predicate per platform code, so each
platform's rows are fetched by its own task in parallel, and the database
applies the prefix filter.  Writes append in batches of ``batch_size`` rows
per statement, committed per partition by Spark's JDBC writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def platform_predicates(location_col: str, platform_codes: Sequence[str]) -> list[str]:
    """One ``LIKE 'code%'`` predicate per platform code (codes are digits; quotes are escaped)."""
    return [f"{location_col} LIKE '{code.replace(chr(39), chr(39) * 2)}%'" for code in platform_codes]


def read_by_platform(
    spark: SparkSession,
    url: str,
    table: str,
    location_col: str,
    platform_codes: Sequence[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table, view or ``(subquery) alias`` read with one parallel JDBC query per platform."""
    return spark.read.jdbc(
        url, table, predicates=platform_predicates(location_col, platform_codes), properties=properties or {}
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append by column name; the table is created when absent."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="append", properties=props)


def overwrite_staging(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Replace a staging table the database then uses for a set-based update."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="overwrite", properties=props)
