"""Small helpers shared by the text operators: column choice, held-out split, written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.session import new_run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage: later jobs read the files, so a lost executor never makes
    them recompute what came before, and row numbers given here stay fixed.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_remainder(key: Column, folds: int = 3) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds`` (NULL for a NULL key)."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def held_out(key: Column) -> Column:
    """True for the third of the rows that models never learn from (False for a NULL key)."""
    return F.coalesce(split_remainder(key) == 1, F.lit(False))


def learnable(key: Column) -> Column:
    """True for rows a model may learn from; a NULL key belongs to no fold and is not learned from."""
    return F.coalesce(split_remainder(key) != 1, F.lit(False))


def text_key(text: Column) -> Column:
    """Two 64-bit hashes of a text as one value: equal texts have equal keys, others don't for all practical purposes."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


#: Rows of a few numbers that are sent to every executor at most, some tens of MB.
BROADCAST_ROWS = 500_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` (stored, of a few numbers each) marked for broadcast if there are few enough; else the join shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
