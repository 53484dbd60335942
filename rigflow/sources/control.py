"""The load-control table: one watermark row (or several) per synced table.

``nome_tabela`` names a job's table, ``ultima_atualizacao`` is its bookmark and
``usuario`` who advanced it.  A name may have several rows (the latest wins);
a missing or NULL bookmark means a full load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watermark_lookup(control: DataFrame) -> DataFrame:
    """Per name: the latest non-NULL bookmark and how many control rows it has."""
    return control.groupBy("nome_tabela").agg(
        F.max("ultima_atualizacao").alias("ultima_atualizacao"),
        F.count(F.lit(1)).alias("n_linhas"),
    )


def read_watermark(control: DataFrame, name: str) -> dt.datetime | None:
    """The bookmark of ``name`` as a Python value (one aggregated row), or None."""
    row = (
        control.where(F.col("nome_tabela") == name)
        .agg(F.max("ultima_atualizacao").alias("w"))
        .first()
    )
    return row["w"] if row is not None else None


def advance_watermarks(
    control: DataFrame, new_values: dict[str, dt.datetime | None], user: str
) -> DataFrame:
    """Control table with the named bookmarks moved; ``None`` keeps the old value.

    Every row of a name gets the same new value; other names are unchanged and
    no row is added or removed.
    """
    ts = F.col("ultima_atualizacao")
    usr = F.col("usuario")
    for name, value in new_values.items():
        if value is None:
            continue
        hit = F.col("nome_tabela") == name
        ts = F.when(hit, F.lit(value).cast("timestamp_ntz")).otherwise(ts)
        usr = F.when(hit, F.lit(user)).otherwise(usr)
    return control.select("nome_tabela", ts.alias("ultima_atualizacao"), usr.alias("usuario"))


def ensure_rows(control: DataFrame, names: list[str]) -> DataFrame:
    """Add a control row with a NULL bookmark for each name that has none."""
    spark = control.sparkSession
    missing = spark.createDataFrame([(n,) for n in names], "nome_tabela string").join(
        control.select("nome_tabela"), "nome_tabela", "left_anti"
    )
    return control.unionByName(
        missing.select(
            "nome_tabela",
            F.lit(None).cast("timestamp_ntz").alias("ultima_atualizacao"),
            F.lit(None).cast("string").alias("usuario"),
        )
    )
