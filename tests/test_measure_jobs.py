"""Jobs on measures, operations and targets against plain searches in Python over the small odd tables."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rigflow.plans import audit, crew, export, refresh, trend
from rigflow.plans.analytics import measure_summary
from rigflow.plans.reports import run_measure_report
from rigflow.plans.sync import EQUIPMENT, FUNC_LOCATIONS, in_scope_codes
from rigflow.sources.control import read_watermark
from rigflow.sources.store import SnapshotTable
from rigflow.sources.tables import Tables

DAY = dt.timedelta(days=1)


def day_of(at):
    return dt.datetime(at.year, at.month, at.day)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refreshed_summary_equals_a_new_one(spark, odd_dir, folder):
    t = Tables(spark, odd_dir)
    marks = {n: read_watermark(t.load_control, n) for n in ("status_history", "long_text")}
    assert None not in marks.values()
    old = (t.status_history.where(F.col(refresh.HISTORY_TIME) < marks["status_history"]), t.long_text.where(F.col(refresh.TEXT_TIME) <= marks["long_text"]))
    rows = lambda summary: {r[0]: tuple(r) for r in summary.select("numero_objeto", *refresh.WATCHED).collect()}
    before, after = rows(measure_summary(t.notifications, t.measures, *old)), rows(measure_summary(t.notifications, t.measures, t.status_history, t.long_text))
    table = refresh.summary_table(spark, f"{folder}/summary")
    refresh.build_summary(table, t, *old)
    files = set(table.read().inputFiles())
    want = set()
    for key, now in after.items():
        was = before[key]
        if now != was:
            want.add((key, was[1], now[1], was[2], now[2], was[3], now[3], int(was[4] != now[4])))
    assert want and {tuple(r) for r in refresh.refresh_summary(table, t).collect()} == want
    assert rows(table.read()) == after and files < set(table.read().inputFiles())
    assert refresh.refresh_summary(table, t).isEmpty()


def plain_crew(rows):
    active, changes = defaultdict(set), defaultdict(set)
    rows = [(p, s, e, w) for p, s, e, w in rows]
    for k, (plat, start, end, _) in enumerate(rows):
        day = day_of(start)
        while day < end:
            active[plat, day.date()].add(k)
            changes[plat, day.date()].add(max(start, day))
            day += DAY
    return {
        (plat, day, len(found), max(sum(rows[k][3] for k in found if rows[k][1] <= at < rows[k][2]) for at in changes[plat, day]))
        for (plat, day), found in active.items()
    }


def test_crew_equals_counting_at_every_start(spark, odd_dir):
    at = lambda d, h=0, m=0: dt.datetime(2024, 1, d, h, m)
    made = [
        ("A", at(1, 8), at(1, 10), 2), ("A", at(1, 10), at(1, 12), 3), ("A", at(1, 9), at(4), 1), ("A", at(2), at(3), 5),
        ("A", at(3, 23), at(5, 1), 4), ("A", at(9), at(9, 0, 1), 0), (None, at(1, 5), at(2, 5), 7), (None, at(1, 5), at(2, 5), 7),
    ]
    frame = spark.createDataFrame(made, "cod_plat string, start timestamp_ntz, end timestamp_ntz, workers long")
    assert {tuple(r) for r in crew.crew_by_day(frame).collect()} == plain_crew(made)
    t = Tables(spark, odd_dir)
    scheduled = crew.scheduled_operations(t.order_operations, t.work_orders)
    got = crew.run_platform_crew_by_day(spark, odd_dir).collect()
    assert got and {tuple(r) for r in got} == plain_crew([tuple(r)[:4] for r in scheduled.collect()])


def test_clashes_equal_comparing_all_operations(spark, odd_dir):
    at = lambda d, h=0: dt.datetime(2024, 1, d, h)
    made = [
        ("1", "a", "P", at(1, 8), at(1, 10)), ("2", "a", "P", at(1, 10), at(5)), ("3", "a", "P", at(1, 9), at(1, 11)), ("3", "b", "P", at(1, 9), at(4)),
        ("4", "a", "Q", at(1, 8), at(9)), ("5", "a", "P", at(4), at(4, 1)), ("0", "a", "P", at(1, 9), at(1, 10)), ("6", "a", None, at(1), at(9)), ("7", "a", None, at(1), at(9)),
    ]
    t = Tables(spark, odd_dir)
    columns = ["ordem", "sequencia_criacao_oper", "local_instalacao", "start", "end"]
    frame = spark.createDataFrame(made, "ordem string, sequencia_criacao_oper string, local_instalacao string, start timestamp_ntz, end timestamp_ntz")
    for scheduled in (frame, crew.scheduled_operations(t.order_operations, t.work_orders)):
        ops, want = [tuple(r) for r in scheduled.select(*columns).collect()], set()
        for a in ops:
            for b in ops:
                start, end = max(a[3], b[3]), min(a[4], b[4])
                if a[0] < b[0] and a[2] is not None and a[2] == b[2] and start < end:
                    want.add((a[2], a[0], a[1], b[0], b[1], start, end, (end - start).total_seconds() / 3600))
        got = [tuple(r) for r in crew.simultaneous_operations(scheduled).collect()]
        assert len(got) == len(want) and {r[:7] for r in got} == {r[:7] for r in want}
        assert sum(r[7] for r in got) == pytest.approx(sum(r[7] for r in want))


def test_closure_curve_counts_open_measures_while_known(spark):
    """Worked out by hand: of four measures one closes on day 1 and one on day 3; one is open at day 2."""
    at = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [
        ("xa", 0, at(1), at(2, 5)), ("A", 0, at(1), at(4, 1)), ("ab", 1, at(8), at(9)), ("A", 0, at(1), at(20)),  # the last closes after the report time
        ("B", 1, at(1), None), (None, 0, at(5), at(3)), ("A", 0, at(11), at(12)), ("A", 0, at(1), None),
    ]
    frame = spark.createDataFrame(rows, "codigo_code_medida string, pend int, data_criacao timestamp_ntz, dt_encerramento timestamp_ntz")
    got = {tuple(r) for r in trend.measure_closure_curve(frame, at(10)).collect()}
    assert got == {("A", 1, 4, 1, 0.75), ("A", 3, 2, 1, 0.375), (None, 0, 1, 1, 0.0)}


def test_backlog_balances_and_ends_with_the_pending_measures(spark, odd_dir):
    at = lambda y, m: dt.datetime(y, m, 15)
    rows = [
        ("A", 1, at(2018, 5), None), ("A", 1, at(2019, 2), at(2019, 3)), ("A", 0, at(2018, 6), at(2019, 2)), ("A", 0, at(2019, 3), at(2019, 1)),
        ("A", 0, at(2019, 1), None), ("B", 0, at(2019, 1), None), (None, 0, at(2017, 1), at(2017, 2)), (None, 1, at(2019, 3), None), ("A", 1, at(2020, 1), None),
    ]
    frame = spark.createDataFrame(rows, "cod_plat string, pend int, data_criacao timestamp_ntz, dt_encerramento timestamp_ntz")
    month = lambda m: dt.date(2019, m, 1)
    assert {tuple(r) for r in trend.measure_backlog_trend(frame, month(1), month(3)).collect()} == {
        ("A", month(1), 0, 0, 2), ("A", month(2), 1, 1, 2), ("A", month(3), 1, 1, 2),
        (None, month(1), 0, 0, 0), (None, month(2), 0, 0, 0), (None, month(3), 1, 0, 1),
    }
    t = Tables(spark, odd_dir)
    pending = Counter(r[0] for r in measure_summary(t.notifications, t.measures, t.status_history, None).where("pend = 1").select("cod_plat").collect())
    found = defaultdict(dict)
    for plat, mes, opened, shut, left in trend.run_measure_backlog_trend(spark, odd_dir).collect():
        found[plat][mes] = (opened, shut, left)
    for plat, months in found.items():
        assert len(months) == 84
        ordered = [months[m] for m in sorted(months)]
        assert all(b[2] == a[2] + b[0] - b[1] for a, b in zip(ordered, ordered[1:])) and ordered[-1][2] == pending[plat]


def test_readers_see_one_export_only(spark, odd_dir, folder):
    report = run_measure_report(spark, odd_dir).select("nota_nr", "cod_plat")
    table = SnapshotTable(spark, f"{folder}/export")
    counts = {tuple(r) for r in export.export_by_platform(report, table).collect()}
    assert counts == set(Counter(r[0] for r in report.select("cod_plat").collect()).items())
    reader, n = table.read(), report.count()
    store = table.store

    def store_and_look(df, by):
        path = store(df, by)
        assert table.read().count() == n  # complete on disk, not yet an export
        return path

    table.store = store_and_look
    export.export_by_platform(report.where("cod_plat is null"), table)
    assert reader.count() == n and table.read().count() == dict(counts).get(None, 0)


def plain_audit(feed, target, columns, spec, platforms, mark):
    key, time, place = (columns.index(c) for c in (spec.key, spec.time_col, spec.location_col))
    order = lambda r: [(v is not None, v) if v is not None else (False,) for v in (r[time], *(v for k, v in enumerate(r) if k != time))]
    expected = {}
    for r in feed:
        if r[key] is not None and r[place] is not None and r[place].startswith(tuple(platforms)):
            if r[key] not in expected or order(r) > order(expected[r[key]]):
                expected[r[key]] = r
    by_key, out = defaultdict(list), []
    for r in target:
        by_key[r[key]].append(r)
    lost = lambda k: int(mark is not None and expected[k][time] <= mark)
    out += [(spec.name, k, "ausente", (), lost(k)) for k in expected if k not in by_key]
    fed = {r[key] for r in feed}
    for k, rows in by_key.items():
        names = tuple(c for i, c in enumerate(columns) if k in expected and any(r[i] != expected[k][i] for r in rows))
        out += [(spec.name, k, "diferente", names, lost(k))] if names else []
        out += [(spec.name, k, "sem_origem", (), 0)] if k not in fed else []
        out += [(spec.name, k, "repetida", (), 0)] if len(rows) > 1 else []
    return out


def test_audit_equals_comparing_every_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    want = []
    for spec in (EQUIPMENT, FUNC_LOCATIONS):
        columns = t.get(spec.target).columns
        rows = [[tuple(r) for r in t.get(name).select(*columns).collect()] for name in (spec.feed, spec.target)]
        want += plain_audit(*rows, columns, spec, in_scope_codes(t), read_watermark(t.load_control, spec.name))
    got = [(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in audit.run_sync_target_audit(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want) and {r[2] for r in got} >= {"ausente", "diferente", "sem_origem"}
