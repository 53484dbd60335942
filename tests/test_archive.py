"""The archive of closed measures and the paths measures take, against plain searches in Python."""

import datetime as dt
import statistics
import tempfile
from collections import Counter, defaultdict

import pytest

from rigflow.plans import archive
from rigflow.plans.analytics import SUMMARY_COLUMNS, measure_summary
from rigflow.plans.history import measure_workflow_paths, status_history_latest_version
from rigflow.sources.tables import Tables


def bag(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_archive_keeps_every_row_once(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tables = archive.Archive(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archive", t)
    summary = lambda measures, history, text: {r[0]: tuple(r) for r in measure_summary(t.notifications, measures, history, text).select(*SUMMARY_COLUMNS).collect()}
    before = summary(t.measures, t.status_history, t.long_text)
    columns = {c: i for i, c in enumerate(SUMMARY_COLUMNS)}
    spelled, gone = defaultdict(set), {}
    for (key,) in t.measures.select("numero_objeto").distinct().collect():
        spelled[key.replace(" ", "")].add(key)
    cutoff = dt.datetime(2023, 1, 1)
    for plain, keys in spelled.items():
        rows = [before.get(k) for k in keys]
        at = [r and r[columns["dt_encerramento"]] for r in rows]
        if all(r and a and a < cutoff and 1 in (r[columns["quit"]], r[columns["canc"]]) for r, a in zip(rows, at)):
            gone[plain] = max(at).year
    first = tables.version()
    got = {(r.tabela, r.ano): (r.n_objetos, r.n_linhas) for r in archive.archive_closed_measures(tables, t.notifications, cutoff).collect()}
    want = {}
    for name, key in archive.KEYS.items():
        all_rows = bag(t.get(name))
        assert bag(tables.live(name)) + bag(tables.archived(name).drop(archive.YEAR)) == all_rows
        assert bag(tables.live(name, first)) == all_rows  # a reader of the old version is not disturbed
        objects = [r[0].replace(" ", "") for r in t.get(name).select(key).collect()]
        for year in set(gone.values()):
            mine = [o for o in objects if gone.get(o) == year]
            want[name, year] = (len(set(mine)), len(mine))
    assert gone and got == want
    after = summary(*(tables.live(n) for n in ("measures", "status_history", "long_text")))
    assert after == {k: v for k, v in before.items() if k.replace(" ", "") not in gone}
    number = tables.version().number
    assert archive.archive_closed_measures(tables, t.notifications, cutoff).isEmpty() and tables.version().number == number
    assert not archive.archive_closed_measures(tables, t.notifications, dt.datetime(2100, 1, 1)).isEmpty()
    assert bag(tables.live("measures")) + bag(tables.archived("measures").drop(archive.YEAR)) == bag(t.measures)


@pytest.mark.parametrize("chunk_rows", [2_000_000, 7])
def test_workflow_paths_equal_walking_each_history(spark, odd_dir, chunk_rows):
    history = Tables(spark, odd_dir).status_history
    events = defaultdict(list)
    for r in status_history_latest_version(history).collect():
        code = r.hiso_cd_status_objeto
        events[r.objeto].append(((r.hiso_dt_modificacao_status, r.hiso_qn_modificacao_status, code is not None, code or ""), r.hiso_tx_breve_status.strip(" ").upper()))
    found = defaultdict(list)
    for rows in events.values():
        rows.sort()
        path = [c for i, (_, c) in enumerate(rows) if i == 0 or rows[i - 1][1] != c]
        found[tuple(path)].append((rows[-1][0][0] - rows[0][0][0]) / dt.timedelta(days=1))
    want = {" > ".join(p): (len(d), len(p) - len(set(p)), statistics.median(d)) for p, d in found.items()}
    got = {r[0]: tuple(r)[1:] for r in measure_workflow_paths(history, chunk_rows).collect()}
    assert got.keys() == want.keys()
    assert all(got[p][:2] == want[p][:2] and got[p][2] == pytest.approx(want[p][2]) for p in want)
