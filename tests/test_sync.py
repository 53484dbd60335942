"""Sync and streaming semantics on small tables built here: bookmarks, failures, replays, restarts."""

import datetime as dt
import os
import tempfile
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rigflow.plans import sync
from rigflow.plans.history import HISTORY_COLUMNS
from rigflow.sources import control as ctl
from rigflow.streaming import jobs as streams

T0 = dt.datetime(2025, 3, 1, 6, 0)
EQUIPMENT_SCHEMA = (
    "equi_cd_equipamento string, equi_tx_descricao string, equi_cd_tag string, equi_cd_categoria string, "
    "equi_nm_fabricante string, equi_cd_modelo string, equi_cd_numero_serie string, "
    "loin_nm_local_instalacao string, equi_dt_inicio_validade timestamp_ntz, equi_in_status string, "
    "equi_df_atualizacao_ods timestamp_ntz"
)
HISTORY_SCHEMA = (
    "hiso_cd_objeto string, hiso_cd_status_objeto string, hiso_qn_modificacao_status long, "
    "hiso_in_tipo_status_objeto string, hiso_tx_breve_status string, hiso_tx_completo_status string, "
    "hiso_cd_usuario_modificacao string, hiso_dt_modificacao_status timestamp_ntz, hiso_cd_transacao_sap string, "
    "hiso_in_status_inativo string, hiso_in_tipo_modificacao string, hiso_cd_tipo_objeto_text_longo string, "
    "hiso_df_atualizacao_staging timestamp_ntz, hiso_df_atualizacao_ods timestamp_ntz"
)


def equip(key, loc, ts, desc="d"):
    return (key, desc, "tag", "cat", "fab", "mod", "sn", loc, None, "A", ts)


def hist(obj, n, ts, code="PH", inactive=None):
    return (obj, "E0001", n, "E", code, "text", "U1", ts - dt.timedelta(days=1), "IW", inactive, "I", "QMSM", ts, ts)


@pytest.fixture()
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("platforms", [("900001", "P1", "FPSO", "Sul", True), ("900002", "P2", "FPSO", "Sul", False)],
          "cod_plat string, nome_plat string, tipo_unidade string, polo string, em_escopo boolean")
    write("load_control", [("equipment", T0, "svc"), ("status_history", T0, "svc"), ("long_text", None, None),
                           ("func_locations", T0, "svc")],
          "nome_tabela string, ultima_atualizacao timestamp_ntz, usuario string")
    write("equipment", [
        equip("E1", "900001.5400.1", T0 + dt.timedelta(days=1), "new"),      # update
        equip("E1", "900001.5400.1", T0 + dt.timedelta(hours=1), "older"),   # older version of the same key
        equip("E2", "900001.5400.2", T0, "boundary"),                        # equal to the bookmark: not loaded
        equip("E3", "900001.5400.3", T0 + dt.timedelta(days=2), "insert"),  # new key
        equip(None, "900001.5400.4", T0 + dt.timedelta(days=2)),             # quarantined
        equip("E4", "900002.5400.1", T0 + dt.timedelta(days=2)),             # out of scope
        equip("E5", "900001.5400.5", T0 + dt.timedelta(days=3), "moved"),   # moved here from another platform
    ], EQUIPMENT_SCHEMA)
    write("equipment_target", [
        equip("E1", "900001.5400.1", T0 - dt.timedelta(days=9), "stale"),
        equip("E2", "900001.5400.2", T0 - dt.timedelta(days=9), "stale"),
        equip("E5", "900002.5400.9", T0 - dt.timedelta(days=9), "stale"),
        equip("E9", "900001.5400.9", T0 - dt.timedelta(days=9), "retired"),
    ], EQUIPMENT_SCHEMA)
    loc_schema = ("loin_nm_local_instalacao string, loin_tx_descricao string, loin_cd_local_superior string, "
                  "loin_cd_categoria string, loin_cd_centro_planejamento string, loin_in_status string, "
                  "loin_df_atualizacao_staging timestamp_ntz, loin_df_atualizacao_ods timestamp_ntz")
    write("func_locations", [("900001.5400", "x", "900001", "c", "p", "A", T0, T0 + dt.timedelta(days=1))], loc_schema)
    write("func_locations_target", [("900001.5400", "old", "900001", "c", "p", "A", T0, T0)], loc_schema)
    notes_schema = ("nota string, tipo_nota string, local_instalacao string")
    write("notifications", [("N1", "ZR", "900001.5400.1"), ("N2", "ZR", "900002.5400.1"), ("N3", "Z1", "900001.5400.1")],
          notes_schema)
    write("measures", [("N1", "QM 1"), ("N1", "QM 1"), ("N2", "QM2"), ("N3", "QM3")], "numero_nota string, numero_objeto string")
    write("status_history", [
        hist("QM1", 1, T0),                                   # at the bookmark: loaded (inclusive)
        hist("QM1", 1, T0),                                   # exact repeat: once
        hist("QM1", 1, T0 + dt.timedelta(days=1), inactive="X"),  # later version beside the first
        hist("QM1", 2, T0 - dt.timedelta(days=1)),            # before the bookmark
        hist("QM 1", 3, T0 + dt.timedelta(days=1)),           # stored key has a space: no match as stored
        hist("QM2", 1, T0 + dt.timedelta(days=1)),            # out-of-scope platform
        hist("QM3", 1, T0 + dt.timedelta(days=1)),            # not a ZR note
    ], HISTORY_SCHEMA)
    write("long_text", [("QMEL", "LTXT", "QM1", 1, "line", T0, T0 + dt.timedelta(days=1)),
                        ("QMEL", "LTXT", "QM 1", 2, "line two", T0, T0)],
          "telo_cd_tabela_sap string, telo_cd_tipo_texto string, telo_cd_objeto string, telo_qn_linha long, "
          "telo_tx_linha string, telo_df_atualizacao_staging timestamp_ntz, telo_df_atualizacao_ods timestamp_ntz")
    return folder


def test_equipment_upsert_and_bookmark(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    run = sync.run_upsert(wh, sync.EQUIPMENT)
    got = {r["equi_cd_equipamento"]: (r["equi_tx_descricao"], r["loin_nm_local_instalacao"]) for r in run.target_after.collect()}
    assert got == {
        "E1": ("new", "900001.5400.1"), "E2": ("stale", "900001.5400.2"), "E3": ("insert", "900001.5400.3"),
        "E5": ("moved", "900001.5400.5"), "E9": ("retired", "900001.5400.9"),
    }
    assert run.target_after.count() == 5
    assert ctl.read_watermark(wh.control.read(), "equipment") == T0 + dt.timedelta(days=3)
    assert ctl.read_watermark(wh.control.read(), "status_history") == T0
    # a replay from the new bookmark loads nothing and keeps the bookmark
    again = sync.run_upsert(wh, sync.EQUIPMENT)
    assert again.keys_loaded == 0
    assert sorted(map(tuple, again.target_after.collect())) == sorted(map(tuple, run.target_after.collect()))
    assert ctl.read_watermark(wh.control.read(), "equipment") == T0 + dt.timedelta(days=3)


def test_failed_write_keeps_target_and_bookmark(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    target = wh.targets["equipment_target"]
    before = (target.version(), wh.control.version())
    wh.targets["equipment_target"] = sync.UnwritableTable(target)
    with pytest.raises(Exception, match="rejects writes"):
        sync.run_upsert(wh, sync.EQUIPMENT)
    assert (target.version(), wh.control.version()) == before
    assert ctl.read_watermark(wh.control.read(), "equipment") == T0
    # a run stopped before its bookmark moved, and its rerun, keep the keyless row once
    wh.targets["equipment_target"] = target
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(wh, "advance", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync.run_upsert(wh, sync.EQUIPMENT)
    sync.run_upsert(wh, sync.EQUIPMENT)
    sync.run_upsert(wh, sync.EQUIPMENT)
    assert wh.quarantined(sync.EQUIPMENT).count() == 1


def test_upserts_store_changed_rows_only(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    target = wh.targets["equipment_target"]
    seed = set(spark.read.parquet(target.seed).inputFiles())
    after = sync.run_upsert(wh, sync.EQUIPMENT).target_after
    rows = sorted(map(tuple, after.collect()))
    version = target.version()
    assert version.base == target.seed and seed < set(after.inputFiles())
    assert spark.read.parquet(*version.changes).count() == 3
    target.fold()
    assert not target.version().changes and sorted(map(tuple, target.read().collect())) == rows


def test_changes_that_arrive_while_a_table_is_folded_stay(spark):
    from rigflow.operators.upsert import upsert
    from rigflow.sources.store import KeyedTable

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = lambda rows: spark.createDataFrame(rows, "k int, v int")
    latest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    table = KeyedTable(spark, f"{folder}/t", latest, lambda rows, new: upsert(rows, new, "k"), most_changes=3)
    table.write(frame([(1, 0), (2, 0)]))
    table.add_changes(table.store(frame([(1, 1)])))
    store = table.store

    def slow_store(df):
        path = store(df)
        table.store = store
        table.add_changes(store(frame([(3, 3)])))
        return path

    table.store = slow_store
    table.fold()
    assert len(table.version().changes) == 1
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 0), (3, 3)]
    for v in (5, 6):
        table.add_changes(table.store(frame([(2, v)])))
    assert not table.version().changes and sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 6), (3, 3)]


def test_bookmarks_moved_at_the_same_time_all_survive(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    names = ["equipment", "func_locations", "status_history", "long_text"]
    together = threading.Barrier(len(names))
    update = wh.control.update

    def update_together(change, note=None):
        waiting = [True]

        def changed(rows):
            if waiting.pop() if waiting else False:
                together.wait(timeout=60)  # every job has read the same version before one of them writes
            return change(rows)

        return update(changed, note)

    wh.control.update = update_together
    moved = {name: T0 + dt.timedelta(days=k + 1) for k, name in enumerate(names)}
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(lambda name: wh.advance({name: moved[name]}), names))
    assert {n: ctl.read_watermark(wh.control.read(), n) for n in names} == moved
    assert [v.number for v in wh.control.versions()] == [1, 2, 3, 4]


def test_a_failed_write_leaves_other_writers_data(spark):
    from rigflow.sources.store import SnapshotTable

    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    table.write(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.write(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert table.read().count() == 3


def test_every_run_reports_counts_per_platform(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    counts = lambda run: {(r["cod_plat"], r["acao"]): r["n"] for r in run.load_counts.collect()}
    assert counts(sync.run_upsert(wh, sync.EQUIPMENT)) == {
        ("900001", "extraida"): 5, ("900001", "quarentena"): 1, ("900001", "atualizada"): 2, ("900001", "inserida"): 1,
    }
    assert counts(sync.run_upsert(wh, sync.FUNC_LOCATIONS)) == {("900001", "extraida"): 1, ("900001", "atualizada"): 1}
    assert counts(sync.run_append(wh, sync.STATUS_HISTORY)) == {("900001", "extraida"): 3, ("900001", "inserida"): 2}
    assert counts(sync.run_append(wh, sync.LONG_TEXT)) == {("900001", "extraida"): 2, ("900001", "inserida"): 2}
    # The history bookmark is inclusive: the latest row is read again, and known.
    assert counts(sync.run_append(wh, sync.STATUS_HISTORY)) == {("900001", "extraida"): 1}


def test_run_log_has_every_job_and_platform(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    log = {tuple(r)[0]: tuple(r)[1:] for r in sync.run_log(wh, sync.nightly_runs(wh)).collect()}
    assert log == {
        "equipment": ("900001", 5, 1, 1, 2), "func_locations": ("900001", 1, 0, 0, 1),
        "status_history": ("900001", 3, 0, 2, 0), "long_text": ("900001", 2, 0, 2, 0),
    }


def test_append_table_files_follow_months_not_tasks(spark):
    from rigflow.sources.store import AppendTable

    rows = spark.range(3000).repartition(40).select(
        "id", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 90 as int))").alias("at"))
    table = AppendTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", rows.schema, month_of="at")
    table.append(rows)
    assert table.read().count() == 3000 and len(table.read().inputFiles()) == 3
    assert table.read(loaded_since=dt.datetime(2024, 3, 1)).count() == rows.where("at >= '2024-03-01'").count()


def test_streams_resume_in_their_folder(spark, odd_dir):
    """Half of the files, a stop, then the rest on the same folder: as if all had come at once."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = {"notifications": "data_hora_atualizacao_ods", "status_history": "hiso_df_atualizacao_ods", "equipment": "equi_df_atualizacao_ods"}
    for name in ["platforms", "equipment_target"]:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    jobs = [streams.run_stream_notification_backlog, streams.run_stream_measure_milestones,
            streams.run_stream_daily_status_counts, streams.run_stream_equipment_upsert]
    roots = [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in jobs]
    for part in (0, 1):
        for name, time_col in feeds.items():
            rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").where(F.pmod(F.xxhash64(time_col), F.lit(2)) == part)
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        results = [job(spark, folder, root) for job, root in zip(jobs, roots)]
    for job, result in zip(jobs, results):
        assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, job(spark, odd_dir).collect()), key=str), job.__name__


def test_bucket_write_that_never_finished_is_not_read(spark):
    from rigflow.sources import fs
    from rigflow.streaming.state import KeyedTable, replace_by_key

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = lambda rows: spark.createDataFrame(rows, "k string, n long")
    table = KeyedTable(spark, root, ["k"], frame([]).schema, buckets=4)
    table.merge(frame([("a", 1), ("b", 1), ("c", 1)]), replace_by_key(["k"]))
    table.merge(frame([("a", 2)]), replace_by_key(["k"]))
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1), ("c", 1)]
    frame([("a", 9)]).withColumn("__bucket", table.bucket_of(F.col("k"))).write.partitionBy("__bucket").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=3")
    assert not fs.exists(spark, f"{root}/v=3/_SUCCESS")
    table.merge(frame([("d", 1)]), replace_by_key(["k"]))
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1), ("c", 1), ("d", 1)]


def test_history_append_is_replay_safe(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    first = sync.run_append(wh, sync.STATUS_HISTORY, advance=False)
    table = wh.appends["status_history"]
    rows = sorted((r["hiso_cd_objeto"], r["hiso_qn_modificacao_status"], r["hiso_in_status_inativo"] or "") for r in table.read().collect())
    assert rows == [("QM1", 1, ""), ("QM1", 1, "X")]
    assert first.appended == 2
    second = sync.run_append(wh, sync.STATUS_HISTORY)
    assert second.appended == 0 and table.read().count() == 2
    assert ctl.read_watermark(wh.control.read(), "status_history") == T0 + dt.timedelta(days=1)


def test_long_text_matches_keys_without_spaces(spark, tables):
    wh = sync.Warehouse.fresh(spark, tables, "test")
    sync.run_append(wh, sync.LONG_TEXT)
    got = sorted((r["telo_cd_objeto"], r["telo_qn_linha"]) for r in wh.appends["long_text"].read().collect())
    assert got == [("QM 1", 2), ("QM1", 1)]
    assert ctl.read_watermark(wh.control.read(), "long_text") == T0 + dt.timedelta(days=1)


def test_null_change_number_fails_before_writing(spark, tables):
    bad = spark.read.parquet(f"{tables}/status_history.parquet").withColumn(
        "hiso_qn_modificacao_status", F.lit(None).cast("long"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["platforms", "load_control", "notifications", "measures", "long_text", "equipment",
                 "equipment_target", "func_locations", "func_locations_target"]:
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    bad.write.parquet(f"{folder}/status_history.parquet")
    wh = sync.Warehouse.fresh(spark, folder, "test")
    with pytest.raises(Exception):
        sync.run_append(wh, sync.STATUS_HISTORY)
    assert wh.appends["status_history"].read().count() == 0
    assert ctl.read_watermark(wh.control.read(), "status_history") == T0


def test_stream_append_restart_is_exactly_once(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = streams.stream_scoped_append(spark, tables, "status_history", "hiso_cd_objeto", False, HISTORY_COLUMNS, "hiso_df_atualizacao_ods", root=root)
    n1 = once.count()
    # a restart on the same checkpoint finds nothing new and changes nothing
    again = streams.stream_scoped_append(spark, tables, "status_history", "hiso_cd_objeto", False, HISTORY_COLUMNS, "hiso_df_atualizacao_ods", root=root)
    assert again.count() == n1 == 3


@pytest.fixture()
def batch_for_each_file(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


@pytest.mark.parametrize("name, feed", [
    ("daily_status_counts", "status_history"),
    ("measure_milestones", "status_history"),
    ("long_text_append", "long_text"),
    ("equipment_upsert", "equipment"),
    ("status_history_append", "status_history"),
])
def test_small_files_share_a_micro_batch(spark, tables, name, feed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert len(spark.read.parquet(f"{tables}/{feed}.parquet").inputFiles()) > 1
    getattr(streams, f"run_stream_{name}")(spark, tables, root)
    assert [b for b in os.listdir(f"{root}/checkpoint/commits") if b.isdigit()] == ["0"]


def test_small_files_of_notes_share_a_micro_batch(spark, odd_dir):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.read.parquet(f"{odd_dir}/notifications.parquet").repartition(3).write.parquet(f"{folder}/notifications.parquet")
    streams.run_stream_notification_backlog(spark, folder, root)
    assert [b for b in os.listdir(f"{root}/checkpoint/commits") if b.isdigit()] == ["0"]


def test_streams_over_many_micro_batches_equal_batch_results(spark, tables, batch_for_each_file):
    """History split into several files streams one file per micro-batch; late and repeated rows included."""
    from rigflow.plans.reports import measure_milestones

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["platforms", "load_control", "notifications", "measures", "long_text", "equipment",
                 "equipment_target", "func_locations", "func_locations_target"]:
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = []
    for i in range(60):
        obj = ["QM1", "QM 1", "QM2", "QM9"][i % 4]
        code = ["PH", "MSUC", "ELIM", "CANC", "INIT", "ph "][i % 6]
        rows.append(hist(obj, i % 5, T0 + dt.timedelta(hours=i), code=code, inactive=[None, None, "X", ""][i % 4]))
    rows += rows[:7]  # exact repeats arriving in a later batch
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    # late rows (old change dates) land in the last file
    df.repartition(5).write.parquet(f"{folder}/status_history.parquet")
    got = {tuple(r) for r in streams.run_stream_measure_milestones(spark, folder).collect()}
    want = {tuple(r) for r in measure_milestones(spark.read.parquet(f"{folder}/status_history.parquet")).collect()}
    assert got == want and got
    daily = {(r["dia"], r["codigo"]): r["n_mudancas"] for r in streams.run_stream_daily_status_counts(spark, folder).collect()}
    assert sum(daily.values()) == len(rows)
    assert daily == {(r[0], r[1]): r[2] for r in df.groupBy(F.to_date("hiso_dt_modificacao_status"), F.upper(F.trim("hiso_tx_breve_status"))).count().collect()}
    appended = streams.run_stream_status_history_append(spark, folder)
    batch = spark.read.parquet(f"{folder}/status_history.parquet").where(F.col("hiso_cd_objeto") == "QM1").distinct()
    assert sorted(map(tuple, appended.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_appends_work_out_the_scoped_objects_once(spark, tables, batch_for_each_file, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        made.add(1)
        return key

    scoped = streams.scoped_objects
    expected = scoped(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ["measures", "notifications"]), sync.in_scope_codes(streams.Tables(spark, tables))).count()
    monkeypatch.setattr(streams, "scoped_objects", lambda *args: scoped(*args).select(counted.asNondeterministic()("__obj").alias("__obj")))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert streams.run_stream_status_history_append(spark, tables, root).count() == 3
    assert len([b for b in os.listdir(f"{root}/checkpoint/commits") if b.isdigit()]) > 1
    assert made.value == expected > 0


def test_stream_append_strips_the_spaces_of_a_key_once(spark, tables, monkeypatch):
    """The join sorts by a column: an expression would be worked out again at every comparison."""
    plans = []
    monkeypatch.setattr(streams, "run_to_end", lambda stream, handler, checkpoint: plans.append(stream))
    monkeypatch.setattr(streams, "read_stream", lambda spark, t, name: t.get(name))
    streams.run_stream_long_text_append(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    joins = [line for line in plans[0].hint("merge")._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and "translate(" not in joins[0]


def test_backlog_stream_ignores_late_older_versions(spark, odd_dir, batch_for_each_file):
    from rigflow.plans.analytics import notification_backlog_by_platform_stage

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    notes = spark.read.parquet(f"{odd_dir}/notifications.parquet")
    # newest versions first, older ones in later files: late versions must change nothing
    notes.orderBy(F.col("data_hora_atualizacao_ods").desc()).repartitionByRange(
        4, F.col("data_hora_atualizacao_ods").desc()
    ).write.parquet(f"{folder}/notifications.parquet")
    got = {tuple(r) for r in streams.run_stream_notification_backlog(spark, folder).collect()}
    want = {tuple(r) for r in notification_backlog_by_platform_stage(notes).collect()}
    assert got == want


def test_streamed_equipment_upsert_matches_brute_force(spark, odd_dir):
    """Newest version wins per target row; out-of-scope and keyless rows never land; new keys are inserted."""
    feed = spark.read.parquet(f"{odd_dir}/equipment.parquet")
    target = spark.read.parquet(f"{odd_dir}/equipment_target.parquet")
    scope = [r["cod_plat"] for r in spark.read.parquet(f"{odd_dir}/platforms.parquet").where("em_escopo").collect()]
    cols = target.columns
    time_i = cols.index("equi_df_atualizacao_ods")

    def rank(row):
        values = [row[time_i]] + [v for i, v in enumerate(row) if i != time_i]
        return [(v is not None, v) for v in values]

    best = {}
    for r in map(tuple, feed.select(*cols).collect()):
        loc = r[cols.index("loin_nm_local_instalacao")]
        if r[0] is None or loc is None or not any(loc.startswith(c) for c in scope):
            continue
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    want, seen = [], set()
    for r in map(tuple, target.collect()):
        k = best.get(r[0])
        want.append(k if k is not None and rank(k) > rank(r) else r)
        seen.add(r[0])
    want += [r for key, r in best.items() if key not in seen]
    got = [tuple(r) for r in streams.run_stream_equipment_upsert(spark, odd_dir).select(*cols).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_stream_appends_read_only_the_months_of_a_batch(spark):
    """Twelve monthly batches, each followed by a repeat of its last rows: late batches look at no more than early ones."""
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.range(1200).select("id", F.expr("timestamp_ntz'2024-01-01' + make_ym_interval(0, cast(id div 100 as int))").alias("at"))
    append = streams.idempotent_append(table, ["id", "at"], "at")
    for k in range(12):
        append(rows.where(F.col("id").between(100 * k, 100 * k + 99)).unionAll(rows.where(F.col("id") == 100 * k)), k)
        append(rows.where(F.col("id").between(100 * k + 90, 100 * k + 99)), 100 + k)
        read = streams.stored_rows(spark, table, rows.schema, [f"2024-{k + 1:02d}"])
        scan = read._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in scan and "load_month" in scan and read.count() == 100
    append(rows.where("id < 100"), 0)  # a replayed batch
    stored = streams.read_appended(spark, table, ["id", "at"], rows)
    assert stored.count() == stored.distinct().count() == 1200


def test_catching_up_by_month_ends_like_one_run(spark, tables, odd_dir):
    # In the small tables all changes are of March 2025.
    rows = {tuple(r) for r in sync.run_catch_up_sync_by_month(spark, tables).collect()}
    march = dt.date(2025, 3, 1)
    assert rows == {
        ("equipment", march, 5, 1, 1, 2, 5, T0 + dt.timedelta(days=3)),
        ("func_locations", march, 1, 0, 0, 1, 1, T0 + dt.timedelta(days=1)),
    }
    by_month, at_once = (sync.Warehouse.fresh(spark, odd_dir, "test") for _ in range(2))
    log = sync.catch_up_by_month(by_month).collect()
    assert len({r["mes"] for r in log}) > 1
    for spec in (sync.EQUIPMENT, sync.FUNC_LOCATIONS):
        run = sync.run_upsert(at_once, spec)
        found = by_month.targets[spec.target].read()
        assert found.exceptAll(run.target_after).isEmpty() and run.target_after.exceptAll(found).isEmpty()
        assert ctl.read_watermark(by_month.control.read(), spec.name) == run.watermark
        keyless = by_month.quarantined(spec)
        assert keyless.count() == at_once.quarantined(spec).count() == sum(r["n_quarentena"] for r in log if r["nome_tabela"] == spec.name)
