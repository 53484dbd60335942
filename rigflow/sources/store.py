"""Tables that jobs write: versioned snapshots, keyed tables merged on read, and append-only tables.

A snapshot table keeps its data in folders that never change, and a numbered file
per version that names the folders of that version.  A writer first stores its
data, then creates the next version's file.  Only one writer can create a given
number; one that comes second starts again from the version that it missed.  So
readers see whole versions only, no writer touches another's data, and changes
made at the same time all survive.  The first version may be a seed: an existing
Parquet dataset the table starts from.

A keyed table stores a batch of changed rows as one more folder and merges it with
the others when read; a few batches at a time are folded into a new base.

An append table is one Parquet folder that only ever gains files, one commit
per batch.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rigflow.sources import fs

_VERSIONS = "_versions"
#: Seconds after which a version file without text belongs to a writer that died while creating it.
_ABANDONED = 10


class Version(NamedTuple):
    """One state of a table: its number, the folder of its rows, folders of later changes, and what its writer noted."""

    number: int
    base: str | None
    changes: tuple[str, ...] = ()
    note: dict | None = None


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    # -- versions

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in fs.list_files(self.spark, f"{self.root}/{_VERSIONS}") if name.isdigit())

    def _load(self, number: int) -> Version | None:
        text = fs.read_text(self.spark, f"{self.root}/{_VERSIONS}/{number:06d}")
        return Version(number, **json.loads(text)) if text else None

    def versions(self) -> list[Version]:
        """All versions from the first to the current one, without the seed."""
        return [v for v in map(self._load, self._numbers()) if v is not None]

    def version(self) -> Version:
        """The current version; number 0 is the seed."""
        for number in reversed(self._numbers()):
            found = self._load(number)
            if found is not None:
                return found
        return Version(0, self.seed)

    def _commit(self, after: Version, base: str | None, changes: tuple[str, ...] = (), note: dict | None = None) -> bool:
        """Make the given folders the version that follows ``after``; False if another writer's follows it already."""
        text = json.dumps({"base": base, "changes": list(changes), "note": note})
        number = after.number + 1
        waited = 0.0
        while not fs.create_new(self.spark, f"{self.root}/{_VERSIONS}/{number:06d}", text):
            if self._load(number) is not None:
                return False
            if waited >= _ABANDONED:
                number, waited = number + 1, 0.0
            else:
                time.sleep(0.2)
                waited += 0.2
        return True

    def current_path(self) -> str | None:
        return self.version().base

    # -- rows

    def read_version(self, version: Version) -> DataFrame:
        if version.base is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.parquet(version.base)

    def read(self) -> DataFrame:
        return self.read_version(self.version())

    def store(self, df: DataFrame, by: str | None = None) -> str:
        """Write rows to a new folder of the table, partitioned by the column ``by`` if given; they count once a version names it."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        try:
            if by is None:
                df.write.parquet(path)
            else:  # a value's rows meet in few tasks, so in few files; large values are split
                df.hint("rebalance", by).write.partitionBy(by).parquet(path)
        except Exception:
            fs.delete_tree(self.spark, path)
            raise
        return path

    def write(self, df: DataFrame, note: dict | None = None, by: str | None = None) -> str:
        """Make ``df`` the table's rows, whatever other writers do; on failure the current version is unchanged."""
        path = self.store(df) if by is None else self.store(df, by)
        while not self._commit(self.version(), path, note=note):
            pass
        return path

    def update(self, change: Callable[[DataFrame], DataFrame], note: dict | None = None) -> str:
        """Make ``change(current rows)`` the table's rows.

        If another writer was faster, its version is read and changed anew.
        """
        while True:
            before = self.version()
            path = self.store(change(self.read_version(before)))
            if self._commit(before, path, note=note):
                return path
            fs.delete_tree(self.spark, path)


class KeyedTable(SnapshotTable):
    """A snapshot table that takes changed rows by key and merges them when read.

    ``latest`` reduces all rows changed since the base to one for each key, and
    ``merge`` applies those to the base.  A merge reads the whole table, so after
    ``most_changes`` batches they are folded into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        latest: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        seed: str | None = None,
        most_changes: int = 8,
    ):
        super().__init__(spark, root, seed)
        self.latest, self.merge, self.most_changes = latest, merge, most_changes

    def read_version(self, version: Version) -> DataFrame:
        base = super().read_version(version)
        if not version.changes:
            return base
        changes = reduce(DataFrame.unionByName, [self.spark.read.parquet(path).select(*base.columns) for path in version.changes])
        return self.merge(base, self.latest(changes))

    def add_changes(self, path: str, note: dict | None = None) -> Version:
        """Make the changed rows stored in ``path`` (with the table's columns, others are ignored) part of the table."""
        while True:
            before = self.version()
            if self._commit(before, before.base, (*before.changes, path), note):
                break
        if len(before.changes) + 1 >= self.most_changes:
            self.fold()
        return self.version()

    def fold(self) -> None:
        """Write base and changes as a new base; changes that arrive meanwhile stay in front of it."""
        old = self.version()
        base = self.store(self.read_version(old))
        while True:
            now = self.version()
            if now.base != old.base:  # another writer has folded or replaced the table
                fs.delete_tree(self.spark, base)
                return
            if self._commit(now, base, tuple(now.changes[len(old.changes) :])):
                return


class AppendTable:
    """An append-only table, optionally partitioned by the month of a load-time column.

    With ``month_of`` set, every batch lands in ``load_month=YYYY-MM-01`` folders, so
    a lookup of rows loaded since a bookmark reads only the folders from the
    bookmark's month on.  Rows are brought together by month before the write, in
    tasks of a fair size, so the number of files follows the volume of data.
    """

    MONTH = "load_month"

    def __init__(self, spark: SparkSession, root: str, schema: StructType, month_of: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.month_of = month_of

    def _stored_schema(self) -> StructType:
        fields = list(self.schema.fields)
        if self.month_of:
            fields.append(StructField(self.MONTH, DateType()))
        return StructType(fields)

    def read(self, loaded_since=None) -> DataFrame:
        """All rows, or (with ``loaded_since``) the rows whose load time is at or after it."""
        if not fs.exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self._stored_schema()).parquet(self.root)
        if loaded_since is not None and self.month_of:
            since = F.lit(loaded_since).cast("timestamp_ntz")
            df = df.where((F.col(self.MONTH) >= F.trunc(since, "month")) & (F.col(self.month_of) >= since))
        return df.select(*self.schema.fieldNames())

    def append(self, df: DataFrame) -> None:
        out = df.select(*self.schema.fieldNames())
        if self.month_of:
            dated = out.withColumn(self.MONTH, F.trunc(self.month_of, "month")).hint("rebalance", self.MONTH)
            dated.write.mode("append").partitionBy(self.MONTH).parquet(self.root)
        else:
            out.write.mode("append").parquet(self.root)


class StagingTable:
    """A scratch table a job overwrites with its batch and drops after use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def overwrite(self, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.root)
        return self.spark.read.parquet(self.root)

    def drop(self) -> None:
        fs.delete_tree(self.spark, self.root)
