"""Keyed upsert and change sets for the equipment and location feeds.

The change set of a run is the in-scope feed rows changed after the bookmark.
Rows without a key are quarantined.  Per key the latest version is kept (ties
to the greatest row by the other columns, NULL lowest).  Each key is an update
when it occurs anywhere in the target, whatever platform it is on now, else an
insert; values are not compared.

The upsert itself is one full outer join on the key: matched target rows take
every column of the kept row (NULLs included), unmatched target rows stay as
they are (repeats included), unmatched kept rows are inserted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rigflow.functions.text import epoch_micros
from rigflow.functions.versions import latest_per_key


def in_scope(location: Column, platform_codes: Sequence[str]) -> Column:
    """Location starts (exactly) with one of the platform codes.

    An OR of ``startswith`` terms: Spark pushes each into the Parquet scan as a
    ``StringStartsWith`` filter, so row groups of other platforms are skipped.
    """
    if not platform_codes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [location.startswith(code) for code in platform_codes])


def changed_rows(
    feed: DataFrame,
    time_col: str,
    watermark: dt.datetime | None,
    location_col: str | None,
    platform_codes: Sequence[str] | None,
    inclusive: bool = False,
) -> DataFrame:
    """Feed rows after the bookmark (all rows when it is None) on in-scope platforms."""
    rows = feed
    if watermark is not None:
        w = F.lit(watermark).cast("timestamp_ntz")
        rows = rows.where(F.col(time_col) >= w if inclusive else F.col(time_col) > w)
    if location_col is not None and platform_codes is not None:
        rows = rows.where(in_scope(F.col(location_col), platform_codes))
    return rows


def split_quarantine(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows whose key is NULL)."""
    return rows.where(F.col(key).isNotNull()), rows.where(F.col(key).isNull())


def latest_changes(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    return latest_per_key(rows, [key], time_col)


def mark_actions(kept: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Add ``acao``: 'update' when the key is anywhere in the target, else 'insert'."""
    keys = target.select(key).distinct().withColumn("__in_target", F.lit(True))
    return kept.join(keys, key, "left").select(
        *kept.columns,
        F.when(F.col("__in_target"), F.lit("update")).otherwise(F.lit("insert")).alias("acao"),
    )


def upsert(target: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The target after applying ``kept`` (one row per key) by ``key``."""
    t = target.alias("t")
    k = kept.withColumn("__hit", F.lit(True)).alias("k")
    joined = t.join(k, F.col(f"t.{key}") == F.col(f"k.{key}"), "full_outer")
    return joined.select(
        *[
            F.when(F.col("k.__hit"), F.col(f"k.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in target.columns
        ]
    )


def sentinel_to_null(df: DataFrame, sentinel: str = "Null") -> DataFrame:
    """Every string value exactly equal to ``sentinel`` becomes NULL."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit(sentinel)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def render_as_text(df: DataFrame) -> DataFrame:
    """Every column as text for a staging table; NULL stays NULL.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss`` plus the fraction of a second
    without trailing zeros when it is not zero.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            micros = F.pmod(epoch_micros(c), F.lit(1_000_000))
            frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
            text = F.concat(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
            )
            out.append(text.alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)
