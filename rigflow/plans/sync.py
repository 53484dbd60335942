"""Incremental sync jobs: keyed upserts of the equipment and location feeds and
replay-safe appends of measure status history and long text.

A ``Warehouse`` holds the tables the jobs write, below one root folder:

* ``load_control``: a snapshot table; jobs that finish at the same time all keep
  their bookmarks,
* ``equipment_target``, ``func_locations_target``: keyed tables that store each
  run's changed rows and merge them when read; both start from the given tables,
* ``status_history``, ``long_text``: append tables, empty at first,
* ``staging`` and ``quarantine`` folders per run.

Every job follows the same order: read the bookmark, build one filtered scan of
the feed, write its output, and only then write the control table with the
bookmark moved to the latest change time it loaded (full precision).  A failed
write raises and leaves both the target and the bookmark as they were; a job
that loaded nothing keeps its bookmark; replays change nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import getpass
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rigflow.functions.text import platform_code, strip_spaces
from rigflow.operators import upsert as up
from rigflow.plans.history import HISTORY_COLUMNS, LONG_TEXT_COLUMNS
from rigflow.session import new_run_folder
from rigflow.sources import control as ctl
from rigflow.sources import fs
from rigflow.sources.store import AppendTable, KeyedTable, SnapshotTable, StagingTable
from rigflow.sources.tables import Tables


@dataclasses.dataclass(frozen=True)
class UpsertSpec:
    """One keyed upsert: control name, feed and target tables, key, change time and location."""

    name: str
    feed: str
    target: str
    key: str
    time_col: str
    location_col: str


@dataclasses.dataclass(frozen=True)
class AppendSpec:
    """One replay-safe append: control name, feed, object key, load time, bound and key matching."""

    name: str
    feed: str
    object_col: str
    time_col: str
    columns: tuple[str, ...]
    inclusive: bool
    strip_feed_key: bool
    not_null: str


EQUIPMENT = UpsertSpec(
    "equipment", "equipment", "equipment_target", "equi_cd_equipamento",
    "equi_df_atualizacao_ods", "loin_nm_local_instalacao",
)
FUNC_LOCATIONS = UpsertSpec(
    "func_locations", "func_locations", "func_locations_target", "loin_nm_local_instalacao",
    "loin_df_atualizacao_ods", "loin_nm_local_instalacao",
)
# History loads from the bookmark inclusive and matches the stored object key;
# long text loads strictly after it and ignores spaces in the text's key.
STATUS_HISTORY = AppendSpec(
    "status_history", "status_history", "hiso_cd_objeto", "hiso_df_atualizacao_ods",
    tuple(HISTORY_COLUMNS), True, False, "hiso_qn_modificacao_status",
)
LONG_TEXT = AppendSpec(
    "long_text", "long_text", "telo_cd_objeto", "telo_df_atualizacao_ods",
    tuple(LONG_TEXT_COLUMNS), False, True, "telo_qn_linha",
)


class Warehouse:
    """The tables the sync jobs maintain, rooted at one shared folder."""

    def __init__(self, spark: SparkSession, root: str, sources: Tables):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = sources
        self.control = SnapshotTable(spark, f"{self.root}/load_control", sources.path("load_control"))
        self.targets = {
            spec.target: upsert_target(spark, f"{self.root}/{spec.target}", spec, sources.path(spec.target))
            for spec in (EQUIPMENT, FUNC_LOCATIONS)
        }
        self.appends = {
            spec.name: AppendTable(
                spark, f"{self.root}/{spec.name}",
                sources.get(spec.feed).select(*spec.columns).schema,
                month_of=spec.time_col,
            )
            for spec in (STATUS_HISTORY, LONG_TEXT)
        }

    @classmethod
    def fresh(cls, spark: SparkSession, tables_dir: str, purpose: str) -> "Warehouse":
        """A new, empty warehouse for one run below the checkpoint root."""
        return cls(spark, new_run_folder(spark, purpose), Tables(spark, tables_dir))

    def run_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def scope_codes(self) -> list[str]:
        return in_scope_codes(self.sources)

    def store_counts(self, name: str, counts: DataFrame) -> DataFrame:
        """The counts per platform of one run (``cod_plat``, ``acao``, ``n``), kept below ``load_counts``."""
        path = self.run_folder(f"load_counts/{name}")
        counts.write.parquet(path)
        return self.spark.read.parquet(path)

    def advance(self, new_values: dict[str, dt.datetime | None], create: bool = False, note: dict | None = None) -> None:
        """Move the named bookmarks, keeping those that other jobs move at the same time; ``note`` is stored with the move."""
        if all(v is None for v in new_values.values()) and not create and note is None:
            return

        def moved(control: DataFrame) -> DataFrame:
            if create:
                control = ctl.ensure_rows(control, [n for n, v in new_values.items() if v is not None])
            return ctl.advance_watermarks(control, new_values, running_user())

        self.control.update(moved, note)

    def quarantined(self, spec: UpsertSpec) -> DataFrame:
        """Rows without a key that finished runs of ``spec`` met, each once.

        A run meets every row later than the time it started from, so earlier runs
        count up to that time only.
        """
        found, reach = self.sources.get(spec.feed).limit(0), "9999-12-31"
        for note in [v.note for v in reversed(self.control.versions()) if v.note and v.note["job"] == spec.name]:
            rows = self.spark.read.parquet(note["quarantine"])
            found = found.unionByName(rows.where(F.col(spec.time_col) <= F.lit(reach).cast("timestamp_ntz")))
            reach = min(reach, note["after"])
        return found


def upsert_target(spark: SparkSession, root: str, spec: UpsertSpec, seed: str) -> KeyedTable:
    """The table that an upsert job maintains."""
    return KeyedTable(
        spark, root, lambda changes: up.latest_changes(changes, spec.key, spec.time_col), lambda rows, kept: up.upsert(rows, kept, spec.key), seed
    )


def in_scope_codes(t: Tables) -> list[str]:
    """Codes of in-scope platforms.  The platform registry is a small fixed list, read once per job."""
    rows = t.platforms.where(F.col("em_escopo")).select("cod_plat").distinct().collect()
    return sorted(r["cod_plat"] for r in rows)


def running_user() -> str:
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


# ----------------------------------------------------------------- upserts

@dataclasses.dataclass
class UpsertRun:
    spec: UpsertSpec
    target_after: DataFrame
    load_counts: DataFrame
    watermark: dt.datetime | None
    keys_loaded: int


def upsert_change_set(
    wh: Warehouse, spec: UpsertSpec, watermark: dt.datetime | None, month: dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    """(in-scope rows changed after ``watermark``, of one month if given; latest version per non-NULL key with ``acao``)."""
    extracted = up.changed_rows(
        wh.sources.get(spec.feed), spec.time_col, watermark, spec.location_col, wh.scope_codes()
    )
    if month is not None:
        first = F.lit(month)
        extracted = extracted.where((F.col(spec.time_col) >= first.cast("timestamp_ntz")) & (F.col(spec.time_col) < F.add_months(first, 1).cast("timestamp_ntz")))
    keyed, _ = up.split_quarantine(extracted, spec.key)
    kept = up.latest_changes(keyed, spec.key, spec.time_col)
    return extracted, up.mark_actions(kept, wh.targets[spec.target].read(), spec.key)


def run_upsert(wh: Warehouse, spec: UpsertSpec, full_reload: bool = False, month: dt.date | None = None) -> UpsertRun:
    """Add the change set to the target, store keyless rows and the counts per platform, then move the bookmark.

    With ``month`` (its first day) only that month's changes are loaded.
    """
    watermark = None if full_reload else ctl.read_watermark(wh.control.read(), spec.name)
    extracted, marked = upsert_change_set(wh, spec, watermark, month)

    # The change set is stored once, in the target; the counts and the bookmark come from the same rows.
    target = wh.targets[spec.target]
    observed = Observation(f"{spec.name}_changes")
    path = target.store(marked.observe(observed, F.max(spec.time_col).alias("w"), F.count(F.lit(1)).alias("n")))
    stats = observed.get
    if stats["n"]:
        target.add_changes(path)
    _, keyless = up.split_quarantine(extracted, spec.key)
    quarantine = wh.run_folder(f"quarantine/{spec.name}")
    keyless.write.parquet(quarantine)
    counts = wh.store_counts(spec.name, upsert_load_counts(extracted, wh.spark.read.parquet(path), spec))
    wh.advance({spec.name: stats["w"]}, create=full_reload, note={"job": spec.name, "quarantine": quarantine, "after": str(month or watermark or "0001-01-01")})
    return UpsertRun(spec, target.read(), counts, stats["w"], stats["n"])


def upsert_load_counts(extracted: DataFrame, marked: DataFrame, spec: UpsertSpec) -> DataFrame:
    """Rows extracted and quarantined, and keys updated and inserted, per platform."""
    plat = platform_code(spec.location_col).alias("cod_plat")
    raw = extracted.select(plat, F.col(spec.key).isNull().alias("__q"))
    extracted_counts = raw.groupBy("cod_plat").agg(
        F.count(F.lit(1)).alias("extraida"), F.count_if("__q").alias("quarentena")
    )
    by_action = marked.groupBy(plat).agg(
        F.count_if(F.col("acao") == "update").alias("atualizada"),
        F.count_if(F.col("acao") == "insert").alias("inserida"),
    )
    wide = extracted_counts.join(by_action, "cod_plat", "full_outer")
    actions = ["extraida", "quarentena", "atualizada", "inserida"]
    long = wide.select(
        "cod_plat",
        F.explode(F.array(*[F.struct(F.lit(a).alias("acao"), F.coalesce(F.col(a), F.lit(0)).cast("long").alias("n")) for a in actions])).alias("e"),
    ).select("cod_plat", "e.acao", "e.n")
    return long.where(F.col("n") > 0)


# ----------------------------------------------------------------- appends

def scoped_zr_measures(measures: DataFrame, notes: DataFrame, platforms_in_scope: list[str]) -> DataFrame:
    """Measures of ZR notes (type exactly 'ZR') on in-scope platforms, one row per object and platform."""
    codes = measures.sparkSession.createDataFrame([(c,) for c in platforms_in_scope], "cod_plat string")
    zr = notes.where((F.col("tipo_nota") == "ZR") & up.in_scope(F.col("local_instalacao"), platforms_in_scope))
    zr = zr.select("nota", platform_code("local_instalacao").alias("cod_plat")).join(
        F.broadcast(codes), "cod_plat"
    ).distinct()
    return (
        measures.select("numero_objeto", "numero_nota")
        .join(zr, F.col("numero_nota") == F.col("nota"))
        .select("numero_objeto", "cod_plat", strip_spaces("numero_objeto").alias("objeto_sem_espaco"))
        .distinct()
    )


def scoped_objects(measures: DataFrame, notes: DataFrame, platforms: list[str]) -> DataFrame:
    """Space-free object keys of the scoped measures."""
    return scoped_zr_measures(measures, notes, platforms).select(
        F.col("objeto_sem_espaco").alias("__obj")
    ).distinct()


def matching_rows(
    wh: Warehouse, spec: AppendSpec, watermark: dt.datetime | None, platforms: list[str], ignore_watermark: bool = False
) -> DataFrame:
    """Feed rows of scoped objects loaded after (or at) the bookmark, repeats included."""
    feed = wh.sources.get(spec.feed)
    rows = up.changed_rows(
        feed, spec.time_col, None if ignore_watermark else watermark, None, None, spec.inclusive
    )
    objects = scoped_objects(wh.sources.measures, wh.sources.notifications, platforms)
    key = strip_spaces(spec.object_col) if spec.strip_feed_key else F.col(spec.object_col)
    matched = rows.join(objects, key == F.col("__obj"), "left_semi").select(*spec.columns)
    # A NULL change or line number is a broken feed: fail the job before anything is written.
    checked = F.when(
        F.col(spec.not_null).isNull(), F.raise_error(F.lit(f"{spec.not_null} is NULL in {spec.feed}"))
    ).otherwise(F.col(spec.not_null))
    return matched.withColumn(spec.not_null, checked.cast("long"))


def counted_batch(rows: DataFrame, stored: DataFrame, spec: AppendSpec) -> DataFrame:
    """Each different row of ``rows`` once, with how often it came (``__times``) and whether ``stored`` has it (``__known``).

    One grouping does both; NULLs group together, so they compare as values.
    """
    both = rows.withColumn("__feed", F.lit(1)).unionByName(stored.select(*spec.columns).withColumn("__feed", F.lit(0)))
    return both.groupBy(*spec.columns).agg(
        F.sum("__feed").alias("__times"), (F.min("__feed") == 0).alias("__known")
    ).where(F.col("__times") > 0)


def append_load_counts(batch: DataFrame, scoped: DataFrame, spec: AppendSpec) -> DataFrame:
    """Rows extracted (repeats included) and inserted per platform.

    An object's rows count on every platform that has a measure for it.
    """
    key = strip_spaces(spec.object_col) if spec.strip_feed_key else F.col(spec.object_col)
    per_object = batch.groupBy(key.alias("objeto_sem_espaco")).agg(
        F.sum("__times").alias("extraida"), F.count_if(~F.col("__known")).alias("inserida")
    )
    placed = per_object.join(scoped.select("objeto_sem_espaco", "cod_plat").distinct(), "objeto_sem_espaco")
    totals = placed.groupBy("cod_plat").agg(F.sum("extraida").alias("extraida"), F.sum("inserida").alias("inserida"))
    return totals.unpivot("cod_plat", ["extraida", "inserida"], "acao", "n").where(F.col("n") > 0)


@dataclasses.dataclass
class AppendRun:
    spec: AppendSpec
    load_counts: DataFrame
    appended: int
    watermark: dt.datetime | None


def run_append(
    wh: Warehouse,
    spec: AppendSpec,
    advance: bool = True,
    platforms: list[str] | None = None,
    ignore_watermark: bool = False,
) -> AppendRun:
    """Append the new scoped rows, then (optionally) move the bookmark to the batch's latest load time.

    Two write jobs: the batch is staged, grouped with the table's rows that may
    equal it (its latest load time and the number of new rows are observed while it
    is written), then the new rows are appended.  Only table rows loaded at or after the bookmark can be equal, so
    only the table's folders from the bookmark's month on are read.
    """
    watermark = ctl.read_watermark(wh.control.read(), spec.name)
    scope = platforms if platforms is not None else wh.scope_codes()
    table = wh.appends[spec.name]
    staging = StagingTable(wh.spark, wh.run_folder(f"staging/{spec.name}"))
    staged_stats = Observation(f"{spec.name}_batch")
    rows = matching_rows(wh, spec, watermark, scope, ignore_watermark)
    batch = staging.overwrite(
        counted_batch(rows, table.read(loaded_since=None if ignore_watermark else watermark), spec).observe(
            staged_stats, F.max(spec.time_col).alias("latest"), F.count_if(~F.col("__known")).alias("new")
        )
    )
    try:
        latest, appended = staged_stats.get["latest"], staged_stats.get["new"]
        if appended:
            table.append(batch.where(~F.col("__known")))
        scoped = scoped_zr_measures(wh.sources.measures, wh.sources.notifications, scope)
        counts = wh.store_counts(spec.name, append_load_counts(batch, scoped, spec))
    finally:
        staging.drop()
    if advance:
        wh.advance({spec.name: latest})
    return AppendRun(spec, counts, appended, latest)


def blank_filled(df: DataFrame) -> DataFrame:
    """Every NULL string written as '' (how a legacy loader stored missing text)."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# ------------------------------------------------------------- the nightly run

def nightly_runs(wh: Warehouse) -> list[UpsertRun | AppendRun]:
    """Run the four jobs once.

    A failing job leaves its own target and bookmark untouched and does not stop
    the others; an error is raised at the end if any job failed.
    """
    jobs = [(run_upsert, EQUIPMENT), (run_upsert, FUNC_LOCATIONS), (run_append, STATUS_HISTORY), (run_append, LONG_TEXT)]
    runs, errors = [], []
    for job, spec in jobs:
        try:
            runs.append(job(wh, spec))
        except Exception as exc:
            errors.append((spec.name, exc))
    if errors:
        raise RuntimeError(f"sync jobs failed: {[name for name, _ in errors]}") from errors[0][1]
    return runs


def nightly_sync(wh: Warehouse) -> DataFrame:
    """Run the four jobs once; report rows loaded and the new bookmark of each."""
    results = [(run.spec.name, run.keys_loaded if isinstance(run, UpsertRun) else run.appended) for run in nightly_runs(wh)]
    report = wh.spark.createDataFrame(results, "nome_tabela string, linhas long")
    marks = ctl.watermark_lookup(wh.control.read()).select("nome_tabela", "ultima_atualizacao")
    return report.join(marks, "nome_tabela", "left")


#: Columns of the run log and the stored count that each one shows.
LOG_COUNTS = {"n_extraidas": "extraida", "n_quarentena": "quarentena", "n_inseridas": "inserida", "n_atualizadas": "atualizada"}


def run_log(wh: Warehouse, runs: list[UpsertRun | AppendRun]) -> DataFrame:
    """What each run did on every in-scope platform, zeros included: rows read, set aside for want of a key, inserted, updated."""
    counts = reduce(DataFrame.unionByName, [run.load_counts.withColumn("nome_tabela", F.lit(run.spec.name)) for run in runs])
    wide = counts.groupBy("nome_tabela", "cod_plat").agg(
        *[F.sum(F.when(F.col("acao") == action, F.col("n"))).alias(name) for name, action in LOG_COUNTS.items()]
    )
    names = F.explode(F.array(*[F.lit(run.spec.name) for run in runs])).alias("nome_tabela")
    platforms = wh.sources.platforms.where(F.col("em_escopo")).select(names, "cod_plat")
    return platforms.join(wide, ["nome_tabela", "cod_plat"], "left").select(
        "nome_tabela", "cod_plat", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in LOG_COUNTS]
    )


# ------------------------------------------------------------- catching up

def catch_up(wh: Warehouse, spec: UpsertSpec) -> list[tuple]:
    """Load all changes since the bookmark, month by month; one row of counts per run.

    Each run moves the bookmark, so a stopped catch-up goes on with the month that
    it was at.
    """
    since = ctl.read_watermark(wh.control.read(), spec.name)
    changes, _ = upsert_change_set(wh, spec, since)
    months = sorted(r[0] for r in changes.select(F.trunc(spec.time_col, "month")).distinct().collect())
    rows = []
    for month in months:
        run = run_upsert(wh, spec, month=month)
        counts = dict(run.load_counts.groupBy("acao").agg(F.sum("n")).collect())
        since = run.watermark or since
        rows.append((spec.name, month, *[counts.get(action, 0) for action in LOG_COUNTS.values()], run.target_after.count(), since))
    return rows


def catch_up_by_month(wh: Warehouse) -> DataFrame:
    """Catch up both upsert targets at once."""
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(catch_up, wh, spec) for spec in (EQUIPMENT, FUNC_LOCATIONS)]
        rows = [row for run in runs for row in run.result()]
    counts = ", ".join(f"{name} long" for name in LOG_COUNTS)
    return wh.spark.createDataFrame(rows, f"nome_tabela string, mes date, {counts}, n_alvo long, ultima_atualizacao timestamp_ntz")


# ------------------------------------------------------------- entry points

def _wh(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    return Warehouse.fresh(spark, tables_dir, purpose)


def run_sync_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upsert(_wh(spark, tables_dir, "sync_equipment"), EQUIPMENT).target_after


def run_sync_func_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upsert(_wh(spark, tables_dir, "sync_func_locations"), FUNC_LOCATIONS).target_after


def run_initial_load_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upsert(_wh(spark, tables_dir, "initial_load_equipment"), EQUIPMENT, full_reload=True).target_after


class UnwritableTable(KeyedTable):
    """A table whose every write fails in its tasks, to rehearse a failed run."""

    def __init__(self, table: KeyedTable):
        super().__init__(table.spark, table.root, table.latest, table.merge, table.seed)

    def store(self, df: DataFrame) -> str:
        return super().store(df.select(*[F.raise_error(F.lit("this table rejects writes")).cast(f.dataType).alias(f.name) for f in df.schema.fields]))


def run_restart_equipment_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run whose target write fails, then a rerun; the failure must leave target and bookmark alone."""
    wh = _wh(spark, tables_dir, "restart_equipment_sync")
    target = wh.targets[EQUIPMENT.target]
    before = (target.version(), wh.control.version())
    wh.targets[EQUIPMENT.target] = UnwritableTable(target)
    try:
        run_upsert(wh, EQUIPMENT)
    except Exception:
        wh.targets[EQUIPMENT.target] = target
    else:
        raise AssertionError("the failed write did not surface")
    if (target.version(), wh.control.version()) != before:
        raise AssertionError("a failed run moved the target or the bookmark")
    return run_upsert(wh, EQUIPMENT).target_after


def _nightly_change_set(wh: Warehouse, spec: UpsertSpec) -> tuple[DataFrame, DataFrame]:
    return upsert_change_set(wh, spec, ctl.read_watermark(wh.control.read(), spec.name))


def run_equipment_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nightly_change_set(_wh(spark, tables_dir, "equipment_change_set"), EQUIPMENT)[1]


def run_func_location_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nightly_change_set(_wh(spark, tables_dir, "func_location_change_set"), FUNC_LOCATIONS)[1]


def run_sync_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracted, marked = _nightly_change_set(_wh(spark, tables_dir, "sync_load_counts"), EQUIPMENT)
    return upsert_load_counts(extracted, marked, EQUIPMENT)


def run_staging_text_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the update set as text into a staging table, read it back, then drop the table."""
    wh = _wh(spark, tables_dir, "staging_text_render")
    _, marked = _nightly_change_set(wh, EQUIPMENT)
    rendered = up.render_as_text(marked.where(F.col("acao") == "update").drop("acao"))
    staging = StagingTable(spark, wh.run_folder("staging/equipment_text"))
    staged = staging.overwrite(rendered)
    kept_copy = f"{wh.root}/published/equipment_update_text"
    staged.write.mode("overwrite").parquet(kept_copy)
    staging.drop()
    return spark.read.parquet(kept_copy)


def run_upsert_with_null_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    key = FUNC_LOCATIONS.key
    source = up.sentinel_to_null(t.func_locations)
    keyed, _ = up.split_quarantine(source, key)
    kept = up.latest_changes(keyed, key, FUNC_LOCATIONS.time_col)
    return up.upsert(t.func_locations_target, kept, key)


def run_sync_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, "sync_status_history")
    run_append(wh, STATUS_HISTORY)
    return wh.appends[STATUS_HISTORY.name].read()


def run_sync_long_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, "sync_long_text")
    run_append(wh, LONG_TEXT)
    return wh.appends[LONG_TEXT.name].read()


def run_restart_status_history_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after its append but before the bookmark moved, then a full rerun."""
    wh = _wh(spark, tables_dir, "restart_status_history_sync")
    run_append(wh, STATUS_HISTORY, advance=False)
    run_append(wh, STATUS_HISTORY)
    return wh.appends[STATUS_HISTORY.name].read()


def run_status_history_blank_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, "status_history_blank_filled")
    watermark = ctl.read_watermark(wh.control.read(), STATUS_HISTORY.name)
    return blank_filled(matching_rows(wh, STATUS_HISTORY, watermark, wh.scope_codes()).distinct())


def first_out_of_scope_platform(t: Tables) -> str:
    row = t.platforms.where(~F.col("em_escopo")).agg(F.min("cod_plat")).first()
    return row[0]


def run_backfill_platform_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole history of one newly added platform, appended without moving the shared bookmark."""
    wh = _wh(spark, tables_dir, "backfill_platform_status_history")
    platform = first_out_of_scope_platform(wh.sources)
    run_append(wh, STATUS_HISTORY, advance=False, platforms=[platform], ignore_watermark=True)
    return wh.appends[STATUS_HISTORY.name].read()


def run_scoped_zr_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoped_zr_measures(t.measures, t.notifications, in_scope_codes(t))


def run_watermark_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.watermark_lookup(Tables(spark, tables_dir).load_control)


def run_nightly_sync_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_sync(_wh(spark, tables_dir, "nightly_sync_run"))


def run_watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, "watermark_advance")
    nightly_sync(wh)
    return wh.control.read()


def run_sync_run_log_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, "sync_run_log_by_platform")
    return run_log(wh, nightly_runs(wh))


def run_catch_up_sync_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catch_up_by_month(_wh(spark, tables_dir, "catch_up_sync_by_month"))
