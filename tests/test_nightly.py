"""The nightly run and the repair of dates.  All subjects and weights here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import canonical, data_dir, diff_rows
from trendmark import jobs
from trendmark.operators import goals, series
from trendmark.plans import feed_sync, nightly, repair
from trendmark.plans.bootstrap import load_workspace
from trendmark.sources import schemas, store, tables

D = dt.date
AS_OF, NOON = D(2025, 8, 31), dt.datetime(2025, 8, 31, 12)
LANDED = ("daily_summaries", "measure_groups", "manual_entries")


def _small(spark, name):
    """Subject a is at 80.0 and delivers 78.8 by three feeds; b has a start weight only; c has nothing new."""
    ws = store.Workspace.fresh(spark, name)
    docs = [("a", "2025-07-24_1", "2025-07-24", 80.0), ("c", "2025-07-24", "2025-07-24", 90.0), ("c", "2025-08-01", "2025-08-01", 89.0)]
    stored = spark.createDataFrame([(*d, None, None, None, None) for d in docs], schemas.STORED_READINGS)
    store.write_store(tables.typed_readings(stored, keep_text=True), ws.readings)
    store.write_cursors(spark.createDataFrame([], schemas.SYNC_CURSORS), ws.cursors)
    store.write_daily(series.daily_mean(store.read_store(spark, ws.readings)), ws.daily)
    rows = {
        "daily_summaries": [
            ("a", 1, D(2025, 8, 20), '{"totalAverage":{"weight":79000}}', None),
            ("a", 2, D(2025, 8, 21), None, "HTTP 500"),
        ],
        "measure_groups": [("a", 3, dt.datetime(2025, 8, 22, 8), [(1, 78900, -3)])],
        "manual_entries": [("a", 4, D(2025, 8, 23), 78.8, None), ("a", 5, D(2025, 8, 23), 500.0, None)],
    }
    landed = {name: spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in LANDED}
    return ws, landed, spark.createDataFrame([("b", 70.0)], schemas.START_OVERRIDES)


WANT = {"a": (80.0, 78.8, 0.0, 3), "b": (70.0, None, None, 0), "c": (90.0, 89.0, 1.0, 0)}


def _found(rows):
    return {r.subject_id: (r.start_weight, r.latest_weight, r.loss_before, r.documents) for r in rows}


@pytest.mark.parametrize(
    ("where", "step"),
    [
        (None, None),
        (feed_sync, "append_readings"),
        (feed_sync, "upsert_daily_readings"),
        (feed_sync, "replace_feed_cursors"),
        (nightly, "run_group_sync"),
        (nightly, "run_manual_sync"),
        (nightly, "refresh_stored_daily"),
        (nightly, "write_run_partition"),
    ],
)
def test_a_stop_after_any_step_doubles_and_loses_nothing(spark, monkeypatch, where, step):
    ws, landed, overrides = _small(spark, "nightly")
    run = lambda: nightly.run_nightly_refresh(spark, ws, landed, overrides, AS_OF, NOON, "night-1").collect()

    def stop(*_):
        raise RuntimeError("stopped")

    if step:
        with monkeypatch.context() as m:
            m.setattr(where, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                run()
    assert _found(run()) == WANT
    assert store.read_store(spark, ws.readings).count() == 6
    cursors = {(r.subject_id, r.feed): r.last_date for r in store.read_cursors(spark, ws.cursors).collect()}
    assert cursors == {("a", "summary"): D(2025, 8, 20), ("a", "group"): D(2025, 8, 22)}
    everything = series.daily_mean(store.read_store(spark, ws.readings))
    assert not diff_rows(canonical(store.read_daily(spark, ws.daily).collect()), canonical(everything.collect()))


def test_nightly_run_equals_the_feeds_one_after_the_other(spark):
    root = data_dir("sf0.001")
    ws = load_workspace(spark, store.Workspace.fresh(spark, "in-turn"), root, with_daily=True)
    overrides = tables.read_table(spark, root, "start_overrides")
    progress = lambda: goals.progress_from_daily(series.daily_mean(store.read_store(spark, ws.readings)), overrides).collect()
    before = {r.subject_id: r.loss for r in progress()}
    written = [job(spark, root, workspace=ws).collect() for job in (jobs.summary_feed_sync, jobs.group_feed_sync, jobs.manual_entry_sync)]
    counts = {}
    for row in (r for rows in written for r in rows):
        counts[row.subject_id] = counts.get(row.subject_id, 0) + 1
    want = [(*r[:6], before.get(r.subject_id), counts.get(r.subject_id, 0)) for r in progress()]
    assert not diff_rows(canonical(jobs.nightly_refresh(spark, root).collect()), canonical(want))


def test_repaired_dates_are_stored_once(spark):
    ws = store.Workspace.fresh(spark, "repair")
    docs = [
        ("a", "2025-07-04", "2025-7-4", 80.0), ("a", "2025-07-05_1", "05/07/2025", 79.0), ("a", "2025-07-06_2", None, 78.0),
        ("a", "2025-07-07_1", " 2025-07-07", 77.0), ("a", "2025-07-08_1", "2025-07-08", 76.0), ("a", "note_1", "soon", 75.0),
        ("a", "2025-02-30_1", "", 74.0),
    ]
    stored = spark.createDataFrame([(*d, None, None, None, None) for d in docs], schemas.STORED_READINGS)
    store.write_store(tables.typed_readings(stored, keep_text=True), ws.readings)
    store.write_daily(series.daily_mean(store.read_store(spark, ws.readings)), ws.daily)
    found = {r.doc_id: (r.old_date, r.new_date) for r in repair.repair_stored_dates(spark, ws).collect()}
    assert found == {
        "2025-07-04": ("2025-7-4", D(2025, 7, 4)), "2025-07-05_1": ("05/07/2025", D(2025, 7, 5)), "2025-07-06_2": (None, D(2025, 7, 6)),
        "2025-07-07_1": (" 2025-07-07", D(2025, 7, 7)), "note_1": ("soon", None), "2025-02-30_1": ("", None),
    }
    assert {r.date.day: r.weight for r in store.read_daily(spark, ws.daily).collect()} == {4: 80.0, 5: 79.0, 6: 78.0, 7: 77.0, 8: 76.0}
    assert {r.doc_id for r in repair.repair_stored_dates(spark, ws).collect()} == {"note_1", "2025-02-30_1"}
