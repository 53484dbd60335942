"""Bucketed tables that streaming micro-batches merge into.

Rows are spread over hash buckets of the key.  A merge writes the buckets its
batch touches as a new version ``v=N``; the version counts from the moment
Spark's committer writes its ``_SUCCESS`` marker, and each bucket is read from the
newest version that holds it.  A crash at any point leaves the previous buckets in
place, and re-running a batch after a restart gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rigflow.sources import fs

BUCKET = "__bucket"
VERSION = "v"


class BucketedTable:
    """Rows in numbered buckets; a write replaces whole buckets at once."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._made: set[str] = set()

    def _versions(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in fs.list_dirs(self.spark, self.root) if name.startswith(f"{VERSION}=")
        )

    def _folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        current = {}
        for version in self._versions():
            path = f"{self.root}/{VERSION}={version}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                for name in fs.list_dirs(self.spark, path):
                    if name.startswith(f"{BUCKET}="):
                        current[int(name.partition("=")[2])] = f"{path}/{name}"
        return current

    def _raw(self, buckets: Sequence[int] | None = None) -> DataFrame:
        folders = [path for b, path in self._folders().items() if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], StructType(self.schema.fields).add(BUCKET, IntegerType()))
        stored = StructType(self.schema.fields).add(VERSION, IntegerType()).add(BUCKET, IntegerType())
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(*folders).drop(VERSION)

    def read(self) -> DataFrame:
        return self._raw().select(*self.schema.fieldNames())

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Rows of the given buckets; no other folder is read."""
        return self._raw(set(buckets)).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` (with their bucket in ``BUCKET``) the content of every bucket that occurs in them."""
        before = self._folders()
        path = f"{self.root}/{VERSION}={max(self._versions(), default=0) + 1}"
        # One task and file for each bucket: a bucket is sized to be merged by one task.
        rows.select(*self.schema.fieldNames(), BUCKET).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        self._made.add(path)
        now = self._folders()
        for bucket, old in before.items():
            if now[bucket] != old and old.rpartition("/")[0] in self._made:
                fs.delete_tree(self.spark, old)


class KeyedTable(BucketedTable):
    """A bucketed table whose bucket follows from the key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, buckets: int = 64):
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.buckets = buckets

    def bucket_of(self, *key_cols: F.Column) -> F.Column:
        """The bucket of a key given as columns (same hash as the table's own keys)."""
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.buckets)).cast("int")

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of the touched buckets by ``combine(old rows of those buckets, updates)``.

        Returns the touched buckets (at most ``buckets`` numbers).
        """
        bucket = self.bucket_of(*[F.col(k) for k in self.keys])
        updates = updates.persist()
        try:
            touched = sorted(r[0] for r in updates.select(bucket).distinct().collect())
            if touched:
                self.replace(combine(self.read_buckets(touched), updates).withColumn(BUCKET, bucket))
        finally:
            updates.unpersist()
        return touched


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: rows of updated keys are replaced by the update."""

    def combine(old: DataFrame, upd: DataFrame) -> DataFrame:
        return old.join(upd.select(*keys), list(keys), "left_anti").unionByName(upd)

    return combine


def greatest_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: each column keeps the greatest value that a key ever had."""

    def combine(old: DataFrame, upd: DataFrame) -> DataFrame:
        return old.unionByName(upd).groupBy(*keys).agg(*[F.max(c).alias(c) for c in old.columns if c not in keys])

    return combine
