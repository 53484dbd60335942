"""Streaming jobs: feeds read with ``readStream``, results merged per micro-batch.

Every job keeps its progress and its tables below ``root``: called again with the
same folder, it resumes where it left off (without one, it starts in a new
folder).  Jobs write through ``foreachBatch`` in a way that makes a
replayed micro-batch harmless:

* appends write each batch into its own ``batch_id`` partition with dynamic
  partition overwrite, after removing rows other batches already hold;
* counts are stored for each batch, in its own ``batch_id`` partition;
* upserts and latest dates merge into keyed tables with absolute values, so
  applying a batch twice gives the same table.

Aggregates that must count late rows use no event-time watermark: state is
kept for every key and nothing is dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from rigflow.functions.text import strip_spaces
from rigflow.operators import upsert as up
from rigflow.plans.analytics import notification_backlog
from rigflow.plans.history import HISTORY_COLUMNS, LONG_TEXT_COLUMNS
from rigflow.plans.reports import measure_milestones, notification_report
from rigflow.plans.sync import EQUIPMENT, in_scope_codes, scoped_objects
from rigflow.functions.versions import latest_order, latest_per_key
from rigflow.session import new_run_folder
from rigflow.sources import fs, store
from rigflow.sources.tables import Tables
from rigflow.streaming.state import BUCKET as BUCKET_COL
from rigflow.streaming.state import BucketedTable, KeyedTable, greatest_by_key

BATCH = "batch_id"
MONTH = "load_month"
#: Bytes of new files that a micro-batch takes, or one larger file.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, t: Tables, name: str) -> DataFrame:
    """A table read as a stream of its files (schema taken from the table).

    A table stored as a folder streams that folder; a single-file table streams
    its parent folder filtered to that file name.  Every micro-batch has costs of
    its own, so their number follows the volume of the feed, not the number of its files.
    """
    reader = spark.readStream.schema(t.get(name).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    path = t.path(name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's rows as its partition of the table in ``path``; a replayed batch replaces its own."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH).parquet(path)


# ------------------------------------------------------------------ appends

def idempotent_append(table_root: str, columns: list[str], time_col: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: append the batch's new distinct rows below their load month, as partition ``batch_id``.

    Equal rows have the same load time.  So a batch is compared with the months that
    it has rows of, however long the table has grown.
    """
    month = F.date_format(time_col, "yyyy-MM")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fresh = batch.select(*columns).distinct().withColumn(MONTH, month)
        if fs.exists(spark, table_root):
            rows.persist()
            months = [r[0] for r in rows.select(MONTH).distinct().collect()]
            fresh = rows.subtract(stored_rows(spark, table_root, rows.drop(MONTH).schema, months).where(F.col(BATCH) != batch_id).select(*rows.columns))
        (
            fresh.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .hint("rebalance", MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, BATCH)
            .parquet(table_root)
        )
        rows.unpersist()

    return handle


def stored_rows(spark: SparkSession, table_root: str, schema: StructType, months: list[str] | None = None) -> DataFrame:
    """Rows of an appended table, of the given load months only (all if None); no other folder is read."""
    stored = spark.read.schema(StructType(schema.fields).add(MONTH, StringType()).add(BATCH, LongType())).parquet(table_root)
    return stored if months is None else stored.where(F.col(MONTH).isin(months))


def read_appended(spark: SparkSession, table_root: str, columns: list[str], schema_of: DataFrame) -> DataFrame:
    schema = schema_of.select(*columns).schema
    if not fs.exists(spark, table_root):
        return spark.createDataFrame([], schema)
    return stored_rows(spark, table_root, schema).select(*columns)


def stream_scoped_append(spark: SparkSession, tables_dir: str, feed: str, key: str, strip_key: bool, columns: list[str], time_col: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = root or new_run_folder(spark, f"stream_{feed}_append")
    # Kept while the stream runs, so that they are worked out once and not for every micro-batch.  Rebalanced
    # rows are dealt anew for the join, which lets Spark split an object with very many rows among tasks.
    objects = scoped_objects(t.measures, t.notifications, in_scope_codes(t)).hint("rebalance").persist()
    # The objects are distinct, so the join repeats no row.  Unlike a semi join, an inner one keeps the key
    # as a column below it; otherwise a sort strips the spaces again at every comparison.
    keyed = read_stream(spark, t, feed).withColumn("__key", strip_spaces(key) if strip_key else F.col(key))
    scoped = keyed.join(objects, F.col("__key") == F.col("__obj"))
    table = f"{root}/table"
    try:
        run_to_end(scoped, idempotent_append(table, columns, time_col), f"{root}/checkpoint")
    finally:
        objects.unpersist()
    return read_appended(spark, table, columns, t.get(feed))


def run_stream_status_history_append(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return stream_scoped_append(spark, tables_dir, "status_history", "hiso_cd_objeto", False, HISTORY_COLUMNS, "hiso_df_atualizacao_ods", root)


def run_stream_long_text_append(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return stream_scoped_append(spark, tables_dir, "long_text", "telo_cd_objeto", True, LONG_TEXT_COLUMNS, "telo_df_atualizacao_ods", root)


# ------------------------------------------------------------------ upserts

def newest_wins(key: str, time_col: str, columns: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule for feed versions: a row replaces a target row only when it is greater
    by (change time, remaining columns, NULL lowest); keys new to the target are inserted."""
    rest = [c for c in columns if c != time_col]

    def rank(prefix: str):
        return F.struct(F.col(f"{prefix}.{time_col}"), *[F.col(f"{prefix}.{c}") for c in rest])

    def combine(old: DataFrame, upd: DataFrame) -> DataFrame:
        o = old.alias("o")
        u = upd.withColumn("__hit", F.lit(True)).alias("u")
        j = o.join(u, F.col(f"o.{key}") == F.col(f"u.{key}"), "full_outer")
        take_new = F.col("u.__hit") & (F.col(f"o.{key}").isNull() | (rank("u") > rank("o")))
        return j.select(
            *[F.when(take_new, F.col(f"u.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in columns]
        )

    return combine


def run_stream_equipment_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the equipment feed, as a stream, to the target; each micro-batch stores its changed rows only."""
    t = Tables(spark, tables_dir)
    root = root or new_run_folder(spark, "stream_equipment_upsert")
    spec = EQUIPMENT
    columns = t.get(spec.target).columns
    codes = in_scope_codes(t)
    # Batches are merged by change time, so a batch that is replayed, or comes late, changes nothing newer.
    target = store.KeyedTable(
        spark, f"{root}/target", lambda rows: up.latest_changes(rows, spec.key, spec.time_col), newest_wins(spec.key, spec.time_col, columns), t.path(spec.target)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(up.in_scope(F.col(spec.location_col), codes))
        keyed, quarantined = up.split_quarantine(rows, spec.key)
        store_batch(quarantined, batch_id, f"{root}/quarantine")
        kept = up.latest_changes(keyed, spec.key, spec.time_col)
        target.add_changes(target.store(kept))

    run_to_end(read_stream(spark, t, spec.feed), handle, f"{root}/checkpoint")
    return target.read()


# -------------------------------------------------------------- aggregates

BACKLOG_COUNTS = ["n_notas", "n_pend", "n_quit", "n_canc"]


def run_stream_notification_backlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-platform, per-stage backlog of non-ZR notes, kept current as note versions stream in.

    State is the current version of every note in a bucketed keyed table: a
    batch's versions replace a note's row only when newer (latest load time,
    ties to the greatest row), so a late older version changes nothing.  The
    backlog is kept as partial counts per bucket; a micro-batch recounts only
    the buckets it touched, so its cost follows the batch.  Both steps derive
    from the merged state, so a replayed batch rewrites the same rows.
    """
    t = Tables(spark, tables_dir)
    root = root or new_run_folder(spark, "stream_notification_backlog")
    notes_schema = t.notifications.schema
    columns = notes_schema.fieldNames()
    current = KeyedTable(spark, f"{root}/current_notes", ["nota"], notes_schema, buckets=256)
    merge = newest_wins("nota", "data_hora_atualizacao_ods", columns)
    partial_schema = spark.createDataFrame(
        [], "cod_plat string, sit_notas string, n_notas long, n_pend long, n_quit long, n_canc long, __marker boolean"
    ).schema
    partials = BucketedTable(spark, f"{root}/backlog_partials", partial_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ["nota"], "data_hora_atualizacao_ods")
        touched = current.merge(latest, merge)
        if not touched:
            return
        counts = notification_backlog(notification_report(current.read_buckets(touched)).withColumn(
            BUCKET_COL, current.bucket_of(F.col("nota_nr"))
        ), extra_keys=[BUCKET_COL]).withColumn("__marker", F.lit(False))
        # one marker row per touched bucket, so a bucket whose notes all left the backlog is rewritten too
        markers = spark.createDataFrame([(b,) for b in touched], f"{BUCKET_COL} int").select(
            F.lit(None).cast("string").alias("cod_plat"), F.lit(None).cast("string").alias("sit_notas"),
            *[F.lit(0).cast("long").alias(c) for c in BACKLOG_COUNTS], F.lit(True).alias("__marker"), BUCKET_COL,
        )
        partials.replace(counts.select(*partial_schema.fieldNames(), BUCKET_COL).unionByName(markers))

    run_to_end(read_stream(spark, t, "notifications"), handle, f"{root}/checkpoint")
    return partials.read().where(~F.col("__marker")).groupBy("cod_plat", "sit_notas").agg(
        *[F.sum(c).cast("long").alias(c) for c in BACKLOG_COUNTS]
    )


def run_stream_measure_milestones(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Milestone dates per object maintained from the history stream (state per object, no late-data cut-off)."""
    t = Tables(spark, tables_dir)
    root = root or new_run_folder(spark, "stream_measure_milestones")
    table = KeyedTable(spark, f"{root}/milestones", ["hiso_cd_objeto"], measure_milestones(t.status_history).schema)
    run_to_end(
        read_stream(spark, t, "status_history"),
        lambda batch, _: table.merge(measure_milestones(batch), greatest_by_key(["hiso_cd_objeto"])),
        f"{root}/checkpoint",
    )
    return table.read()


def run_stream_daily_status_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Status changes per day and code over the history stream; late rows still count.

    Every micro-batch stores its own counts, which are added up when read.
    """
    t = Tables(spark, tables_dir)
    root = root or new_run_folder(spark, "stream_daily_status_counts")
    table = f"{root}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            F.to_date("hiso_dt_modificacao_status").alias("dia"),
            F.upper(F.trim("hiso_tx_breve_status")).alias("codigo"),
        ).agg(F.count(F.lit(1)).alias("n_mudancas"))
        store_batch(counts, batch_id, table)

    run_to_end(read_stream(spark, t, "status_history"), handle, f"{root}/checkpoint")
    schema = f"dia date, codigo string, n_mudancas long, {BATCH} long"
    stored = spark.read.schema(schema).parquet(table) if fs.exists(spark, table) else spark.createDataFrame([], schema)
    return stored.groupBy("dia", "codigo").agg(F.sum("n_mudancas").alias("n_mudancas"))
