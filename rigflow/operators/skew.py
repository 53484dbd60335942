"""Left join that spreads hot keys of the right side over several tasks.

In a one-to-many left join every right row of a key meets the key's left rows
in one task.  When one key holds a large share of the right side that task
does the whole join.  ``salted_left_join`` counts right rows per key (a
partial aggregate), and for keys with more than ``hot_rows`` rows:

* splits the key's right rows into ``ceil(count / hot_rows)`` salts by a hash
  of the row, so equal rows share a salt and retries recompute the same split,
* copies each left row of the key once per salt and joins on (key, salt).

Hot keys always have right rows, so their left rows are inner-joined; other
keys take the ordinary left join.  The hot-key table is written once to the
run folder (its size observed while it is written) and broadcast: it has at
most ``rows / hot_rows`` entries.  When no key is hot the plain left join is
used, so the common case costs one extra partial count of the right side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rigflow.session import new_run_folder

DEFAULT_HOT_ROWS = 2_000_000


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with hot right keys salted."""
    spark = right.sparkSession
    counts = right.groupBy(F.col(right_key).alias("__hk")).agg(F.count(F.lit(1)).alias("__n"))
    found = Observation("hot_keys")
    path = f"{new_run_folder(spark, 'hot_keys')}/keys"
    counts.where(F.col("__n") > hot_rows).select(
        "__hk", F.ceil(F.col("__n") / F.lit(hot_rows)).cast("int").alias("__salts")
    ).observe(found, F.count(F.lit(1)).alias("keys")).write.parquet(path)
    if found.get["keys"] == 0:
        return left.join(right, F.col(left_key) == F.col(right_key), "left")
    hot_b = F.broadcast(spark.read.parquet(path))

    r = right.join(hot_b, F.col(right_key) == F.col("__hk"), "left")
    row_hash: Column = F.xxhash64(*[F.col(c) for c in right.columns])
    r = r.withColumn(
        "__salt", F.when(F.col("__salts").isNotNull(), F.pmod(row_hash, F.col("__salts"))).otherwise(F.lit(0))
    )
    r_hot = r.where(F.col("__salts").isNotNull()).drop("__hk", "__salts")
    r_cold = r.where(F.col("__salts").isNull()).drop("__hk", "__salts", "__salt")

    l = left.join(hot_b, F.col(left_key) == F.col("__hk"), "left")
    l_hot = (
        l.where(F.col("__salts").isNotNull())
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.col("__salts") - 1)))
        .drop("__hk", "__salts")
    )
    l_cold = l.where(F.col("__salts").isNull()).drop("__hk", "__salts")

    hot_part = l_hot.join(
        r_hot, (F.col(left_key) == F.col(right_key)) & (l_hot["__salt"] == r_hot["__salt"]), "inner"
    ).drop("__salt")
    cold_part = l_cold.join(r_cold, F.col(left_key) == F.col(right_key), "left")
    return cold_part.unionByName(hot_part)
