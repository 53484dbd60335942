"""Picking the current version of a key.

Feeds re-send rows: a note, a measure or a history change can arrive several
times with later load times.  The current version of a key is its row with the
latest load time; rows tied on it are ordered by the remaining columns in table
order, NULL lowest, and the greatest wins, so the pick is deterministic and
exact repeats collapse.

Implemented as ``row_number() = 1`` over a window partitioned by the key.
Catalyst turns this into a partial group-limit before the shuffle
(``WindowGroupLimit``), so every map task forwards at most one row per key and
a hot key that holds a large share of the rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_order(
    df: DataFrame, time_col: str, exclude: Sequence[str] = (), first: Sequence[Column] = ()
) -> list[Column]:
    """Ordering: ``first`` columns, the time column, then every other column, all descending, NULL lowest."""
    rest = [c for c in df.columns if c != time_col and c not in exclude]
    return list(first) + [F.col(time_col).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in rest
    ]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    time_col: str,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key: the latest ``time_col``, ties to the greatest row (NULL lowest)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    ordering = list(order) if order is not None else latest_order(df, time_col)
    w = Window.partitionBy(*key_cols).orderBy(*ordering)
    rn = "__version_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def current_notes(notes: DataFrame) -> DataFrame:
    """Current version of each note (``nota``) by ``data_hora_atualizacao_ods``."""
    return latest_per_key(notes, ["nota"], "data_hora_atualizacao_ods")


def current_measures(measures: DataFrame) -> DataFrame:
    """Current version of each measure object (``numero_objeto``)."""
    return latest_per_key(measures, ["numero_objeto"], "data_hora_atualizacao_ods")


def current_orders(orders: DataFrame) -> DataFrame:
    """Current version of each non-NULL work order number."""
    return latest_per_key(
        orders.where(F.col("ordem").isNotNull()), ["ordem"], "data_hora_atualizacao_ods"
    )
