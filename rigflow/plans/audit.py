"""Comparing the upsert targets with everything their feeds hold.

Both sides are first compared by a checksum over small groups of keys.  Only
groups that differ are compared row by row and column by column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators import upsert as up
from rigflow.plans.sync import EQUIPMENT, FUNC_LOCATIONS, UpsertSpec, in_scope_codes
from rigflow.session import new_run_folder
from rigflow.sources.control import read_watermark
from rigflow.sources.tables import Tables

#: Keys that share a checksum, on average.
GROUP_KEYS = 16


def _checksums(rows: DataFrame, columns: list[str]) -> DataFrame:
    # The marks tell a NULL from an empty text and from the value of a neighbouring column.
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*marked)).alias("sum"))


def audit_target(feed: DataFrame, target: DataFrame, spec: UpsertSpec, platforms: list[str], watermark: dt.datetime | None) -> DataFrame:
    """What is wrong with a target, one row per key and kind of fault.

    The expected row of a key is its latest feed row on the given platforms.  Kinds:
    ``ausente`` (expected but missing), ``diferente`` (a target row differs; the
    columns are listed), ``sem_origem`` (in no feed row at all) and ``repetida`` (on
    several target rows).  ``perdida`` marks missing and differing keys that no
    later run loads, as their change is not after the bookmark.
    """
    spark, columns = target.sparkSession, target.columns
    parts = max(target.count() // GROUP_KEYS, 1)
    part = F.pmod(F.xxhash64(spec.key), F.lit(parts)).alias("part")
    keyed, _ = up.split_quarantine(feed.select(*columns), spec.key)
    path = new_run_folder(spark, "expected_rows")
    up.latest_changes(keyed.where(up.in_scope(F.col(spec.location_col), platforms)), spec.key, spec.time_col).select("*", part).write.parquet(path)
    expected = spark.read.parquet(path)
    present = target.where(F.col(spec.key).isNotNull()).select("*", part)

    a, b = _checksums(expected, columns).alias("a"), _checksums(present, columns).alias("b")
    equal = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.sum").eqNullSafe(F.col("b.sum"))
    unequal = a.join(b, F.col("a.part") == F.col("b.part"), "full_outer").where(~equal).select(F.coalesce("a.part", "b.part").alias("part"))

    suspects = present.join(unequal, "part", "left_semi").select(F.col(spec.key).alias("chave"), F.struct(*columns).alias("is"))
    wanted = expected.join(unequal, "part", "left_semi").select(F.col(spec.key).alias("chave"), F.struct(*columns).alias("should"))
    pairs = suspects.join(wanted, "chave", "full_outer")
    differs = [F.max(~F.col(f"is.{c}").eqNullSafe(F.col(f"should.{c}"))).alias(f"d{i}") for i, c in enumerate(columns)]
    by_key = pairs.groupBy("chave").agg(
        F.count("is").alias("rows"), F.max(F.col("should").isNotNull()).alias("expected"), F.max(f"should.{spec.time_col}").alias("changed"), *differs
    )
    origin = keyed.select(F.col(spec.key).alias("chave"), F.lit(True).alias("fed")).distinct()
    found = by_key.join(origin, "chave", "left")
    here, expected_here = F.col("rows") > 0, F.col("expected")
    names = F.filter(F.array(*[F.when(F.col(f"d{i}"), F.lit(c)) for i, c in enumerate(columns)]), lambda c: c.isNotNull())
    faults = {
        "ausente": expected_here & ~here,
        "diferente": expected_here & here & (F.size(names) > 0),
        "sem_origem": here & F.col("fed").isNull(),
        "repetida": F.col("rows") > 1,
    }
    kinds = F.explode(F.filter(F.array(*[F.when(fault, F.lit(kind)) for kind, fault in faults.items()]), lambda k: k.isNotNull()))
    late = F.col("changed") <= F.lit(watermark).cast("timestamp_ntz")
    return found.select("chave", kinds.alias("situacao"), names.alias("names"), late.alias("late")).select(
        F.lit(spec.name).alias("tabela"), "chave", "situacao",
        F.when(F.col("situacao") == "diferente", F.col("names")).otherwise(F.array().cast("array<string>")).alias("colunas"),
        F.when(F.col("situacao").isin("ausente", "diferente") & F.col("late"), 1).otherwise(0).alias("perdida"),
    )


def run_sync_target_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    platforms = in_scope_codes(t)
    first, second = (
        audit_target(t.get(spec.feed), t.get(spec.target), spec, platforms, read_watermark(t.load_control, spec.name))
        for spec in (EQUIPMENT, FUNC_LOCATIONS)
    )
    return first.unionByName(second)
