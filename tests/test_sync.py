"""Feed runs end to end on a small workspace built by the tests.

All subjects, payloads and stored documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from trendmark.operators import series, sync
from trendmark.plans import feed_sync
from trendmark.sources import store
from trendmark.sources.schemas import STORED_READINGS
from trendmark.sources.tables import typed_readings

from .support import rows_of

D = dt.date
RUN_TS = dt.datetime(2025, 7, 30, 12)
SUMMARY = "subject_id string, arrival_seq bigint, date date, payload string, error string"
GROUPS = (
    "subject_id string, arrival_seq bigint, measured_at timestamp, "
    "measures array<struct<type: int, value: bigint, unit: int>>"
)
MANUAL = "subject_id string, arrival_seq bigint, date date, weight double, body_fat double"


def _workspace(spark, docs, cursors):
    ws = store.Workspace.fresh(spark, f"test-{uuid.uuid4().hex[:6]}")
    store.write_store(
        typed_readings(spark.createDataFrame(docs, STORED_READINGS), keep_text=True), ws.readings
    )
    store.write_cursors(
        spark.createDataFrame(cursors, "subject_id string, feed string, last_date date"), ws.cursors
    )
    return ws


def _w(grams, fat=None):
    body = f'"weight":{grams}' + (f',"bodyFat":{fat}' if fat is not None else "")
    return "{" + f'"totalAverage":{{{body}}}' + "}"


@pytest.fixture
def summary_case(spark):
    docs = [("a", "2025-07-24_1", "2025-07-24", 78.0, None, "summary", "2025-07-24T08:00:00", None)]
    ws = _workspace(spark, docs, [("a", "summary", D(2025, 7, 24))])
    raw = spark.createDataFrame(
        [
            ("a", 1, D(2025, 7, 23), _w(78200), None),
            ("a", 2, D(2025, 7, 24), _w(78125), None),
            ("a", 3, D(2025, 7, 25), _w("78165.0", 21.5), None),
            ("a", 4, D(2025, 7, 26), _w(0, 21.0), None),
            ("a", 5, D(2025, 7, 27), None, "HTTP 500"),
            ("a", 6, D(2025, 7, 28), _w(77900), None),
            ("a", 7, D(2025, 7, 29), '{"totalAverage": {}}', None),
            ("a", 8, D(2025, 7, 30), None, "404 Not Found"),
            ("a", 9, D(2025, 7, 28), _w(77900), None),
            ("a", 9, D(2025, 7, 28), _w(77900), None),
            ("a", 10, D(2025, 7, 24), _w(78000), None),
            ("n", 1, D(2024, 12, 31), _w(90000), None),
            ("n", 2, D(2025, 1, 1), _w(90100), None),
            ("late", 1, D(2025, 7, 25), _w(70000), None),
        ],
        SUMMARY,
    )
    cursors = store.read_cursors(spark, ws.cursors).unionByName(
        spark.createDataFrame([("late", "summary", D(2025, 8, 30))], "subject_id string, feed string, last_date date")
    )
    store.write_cursors(cursors.checkpoint(eager=True), ws.cursors)
    return ws, raw


def test_summary_sync_worked_case(spark, summary_case):
    ws, raw = summary_case
    out = feed_sync.run_summary_sync(spark, ws, raw, D(2025, 7, 30), RUN_TS, "r1")
    assert rows_of(out, "subject_id", "doc_id", "weight", "body_fat", "source") == [
        ("a", "2025-07-24_2", 78.12, None, "summary"),
        ("a", "2025-07-25_1", 78.17, 21.5, "summary"),
        ("a", "2025-07-28_1", 77.9, None, "summary"),
        ("n", "2025-01-01_1", 90.1, None, "summary"),
    ]
    failed = spark.read.parquet(ws.quarantine)
    assert rows_of(failed, "arrival_seq", "reason") == [(5, "error"), (8, "no_data")]
    cur = {(r.subject_id, r.feed): r.last_date for r in store.read_cursors(spark, ws.cursors).collect()}
    assert cur[("a", "summary")] == D(2025, 7, 28)
    assert cur[("n", "summary")] == D(2025, 1, 1)
    assert cur[("late", "summary")] == D(2025, 8, 30)
    docs = store.read_store(spark, ws.readings)
    assert docs.count() == 5
    assert docs.filter(F.col("doc_id") == "2025-07-24_2").first().recorded_at == RUN_TS


def test_summary_sync_replay_adds_nothing(spark, summary_case):
    ws, raw = summary_case
    feed_sync.run_summary_sync(spark, ws, raw, D(2025, 7, 30), RUN_TS, "r1")
    again = feed_sync.run_summary_sync(spark, ws, raw, D(2025, 7, 30), RUN_TS, "r2")
    assert again.count() == 0
    assert store.read_store(spark, ws.readings).count() == 5


def test_summary_sync_resumes_a_stopped_run(spark, summary_case):
    ws, raw = summary_case
    # First attempt stops after merging documents, before moving cursors.
    plan = feed_sync.plan_summary_sync(
        raw, store.read_store(spark, ws.readings, with_text=True),
        store.read_cursors(spark, ws.cursors), D(2025, 7, 30), RUN_TS,
    )
    written = feed_sync._write_batch(spark, ws, "summary", plan.documents, "r1")
    feed_sync.append_readings(spark, ws.readings, written)
    out = feed_sync.run_summary_sync(spark, ws, raw, D(2025, 7, 30), RUN_TS, "r1")
    assert out.count() == 4
    assert store.read_store(spark, ws.readings).count() == 5


def test_group_sync_last_received_wins_and_upserts(spark):
    docs = [
        ("b", "2025-07-24", "2025-07-24", 101.0, 30.0, None, None, None),
        ("b", "2025-07-24_1", "2025-07-24", 100.9, None, None, None, "2025-07-24T07:00:00"),
    ]
    ws = _workspace(spark, docs, [])
    ts = dt.datetime
    raw = spark.createDataFrame(
        [
            ("b", 1, ts(2025, 7, 24, 20), [(1, 100400, -3), (6, 2850, -2)]),
            ("b", 2, ts(2025, 7, 24, 6), [(1, 99800, -3)]),
            ("b", 3, ts(2025, 7, 26, 6), [(1, 99000, -3), (1, 995, -1), (11, 60, 0)]),
            ("b", 4, ts(2025, 7, 27, 6), [(6, 2800, -2)]),
            ("c", 1, ts(2025, 7, 27, 6), [(11, 60, 0)]),
        ],
        GROUPS,
    )
    out = feed_sync.run_group_sync(spark, ws, raw, D(2025, 7, 30), "g1")
    assert rows_of(out, "doc_id", "weight", "body_fat") == [
        ("2025-07-24", 99.8, None),
        ("2025-07-26", 99.5, None),
    ]
    stored = {r.doc_id: (r.weight, r.body_fat) for r in store.read_store(spark, ws.readings).collect()}
    assert stored == {
        "2025-07-24": (99.8, None),
        "2025-07-24_1": (100.9, None),
        "2025-07-26": (99.5, None),
    }
    cur = rows_of(store.read_cursors(spark, ws.cursors))
    assert cur == [("b", "group", D(2025, 7, 26))]
    feed_sync.run_group_sync(spark, ws, raw, D(2025, 7, 30), "g2")
    assert store.read_store(spark, ws.readings).count() == 3


def test_manual_sync_numbers_after_stored_documents(spark):
    docs = [("b", "2025-07-24", "2025-07-24", 99.8, None, None, None, None)]
    ws = _workspace(spark, docs, [])
    store.write_daily(series.daily_mean(store.read_store(spark, ws.readings)), ws.daily)
    entries = spark.createDataFrame(
        [
            ("b", 1, D(2025, 7, 24), 100.2, 0.0),
            ("b", 2, D(2025, 7, 24), 100.2, 28.04),
            ("b", 3, D(2025, 7, 25), 29.99, 20.0),
            ("b", 4, D(2025, 7, 25), 100.0, 100.1),
            ("b", 5, D(2025, 7, 28), 200.0, 0.04),
        ],
        MANUAL,
    )
    out = feed_sync.run_manual_sync(spark, ws, entries, RUN_TS, "m1")
    assert rows_of(out, "arrival_seq", "doc_id", "weight", "body_fat") == [
        (1, "2025-07-24_2", 100.2, None),
        (2, "2025-07-24_3", 100.2, 28.0),
        (5, "2025-07-28_1", 200.0, 0.0),
    ]
    rejected = rows_of(spark.read.parquet(ws.rejected), "arrival_seq", "reject_reason")
    assert rejected == [(3, "weight_out_of_range"), (4, "body_fat_out_of_range")]
    daily = {r.date: r for r in store.read_daily(spark, ws.daily).collect()}
    assert daily[D(2025, 7, 24)].weight == pytest.approx(100.066667, abs=1e-6)
    assert daily[D(2025, 7, 24)].body_fat == pytest.approx(28.0)
    assert daily[D(2025, 7, 28)].weight == 200.0
    assert feed_sync.run_manual_sync(spark, ws, entries, RUN_TS, "m2").count() == 0
    assert store.read_store(spark, ws.readings).count() == 4


def test_cursors_never_move_back(spark):
    cursors = spark.createDataFrame(
        [("a", "summary", D(2025, 8, 1)), ("b", "summary", D(2025, 7, 1))],
        "subject_id string, feed string, last_date date",
    )
    taken = spark.createDataFrame(
        [("a", "summary", D(2025, 7, 20)), ("b", "summary", D(2025, 7, 5)), ("c", "group", D(2025, 7, 9))],
        "subject_id string, feed string, date date",
    )
    got = rows_of(sync.advance_cursors(cursors, taken))
    assert got == [
        ("a", "summary", D(2025, 8, 1)),
        ("b", "summary", D(2025, 7, 5)),
        ("c", "group", D(2025, 7, 9)),
    ]


def test_expand_sync_days(spark):
    windows = spark.createDataFrame(
        [("a", "summary", D(2025, 7, 24), D(2025, 7, 30)), ("z", "summary", D(2025, 8, 2), D(2025, 7, 30))],
        "subject_id string, feed string, start date, end date",
    )
    days = sync.expand_sync_days(windows).collect()
    assert len(days) == 7 and {r.subject_id for r in days} == {"a"}


def test_assign_ids_continue_after_all_stored_documents(spark):
    incoming = spark.createDataFrame(
        [("a", 5, D(2025, 7, 24)), ("a", 3, D(2025, 7, 24)), ("a", 4, D(2025, 9, 1))],
        "subject_id string, arrival_seq bigint, date date",
    )
    stored = spark.createDataFrame(
        [("a", "2025-07-24")] * 9 + [("a", "2025-7-24")], "subject_id string, date_text string"
    )
    got = rows_of(sync.assign_reading_ids(incoming, sync.stored_day_counts(stored)), "arrival_seq", "doc_id")
    assert got == [(3, "2025-07-24_10"), (4, "2025-09-01_1"), (5, "2025-07-24_11")]


def test_jobs_sync_into_a_standing_workspace(spark):
    from trendmark import jobs
    from trendmark.plans.bootstrap import load_workspace

    from .support import data_dir

    root = data_dir("sf0.001")
    ws = load_workspace(spark, store.Workspace.fresh(spark, "standing"), root)
    first = jobs.summary_feed_sync(spark, root, workspace=ws).count()
    assert first > 0
    assert jobs.summary_feed_sync(spark, root, workspace=ws.root).count() == 0
