"""Streams over files landed in several parts, stopped and restarted.

All subjects, payloads and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from trendmark import jobs
from trendmark.operators import feeds, goals, series
from trendmark.sources import store
from trendmark.sources.schemas import DAILY_SUMMARIES, STORED_READINGS
from trendmark.sources.tables import typed_readings
from trendmark.streaming import jobs as streams

from .support import canonical, diff_rows

D = dt.date

DOCS = [
    ("a", "2025-07-24_1", "2025-07-24", 78.0, 20.0, "summary", "2025-07-24T08:00:00", None),
    ("a", "2025-07-24_2", "2025-07-24", 78.4, None, "summary", "2025-07-24T09:00:00", None),
    ("a", "2025-07-25", "2025-7-25", 77.9, float("nan"), None, None, None),
    ("b", "2025-07-24_1", " 2025-07-24", 101.0, None, None, None, "2025-07-24T10:00:00"),
    ("b", "2025-08-01_1", "01/08/2025", 100.0, None, None, None, None),
    ("b", "2025-09-01_1", "2025-09-01", None, 30.0, None, None, None),
    ("c", "2025-07-20_1", "2025-07-20", float("nan"), None, "summary", None, None),
    ("a", "2025-07-24_3", "2025-07-24", 77.5, 21.0, None, None, "2025-08-30T10:00:00"),
    ("c", "2026-01-02_1", "2026-01-02", 88.0, None, None, None, None),
]


def _land(spark, folder, rows, schema, parts):
    size = max(1, len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_series_and_progress_survive_a_restart(spark):
    ws = store.Workspace.fresh(spark, f"stream-{uuid.uuid4().hex[:6]}")
    landing = f"{ws.root}/landing"
    overrides = spark.createDataFrame([("c", 90.0), ("z", 70.0)], "subject_id string, start_weight double")
    _land(spark, landing, DOCS[:5], STORED_READINGS, 3)
    streams.stream_daily_series(
        spark, streams.landed(spark, landing, STORED_READINGS, max_files=1), ws, overrides
    )
    _land(spark, landing, DOCS[5:], STORED_READINGS, 2)
    streams.stream_daily_series(
        spark, streams.landed(spark, landing, STORED_READINGS, max_files=1), ws, overrides
    )
    everything = typed_readings(spark.createDataFrame(DOCS, STORED_READINGS))
    want_daily = series.daily_mean(everything)
    problems = diff_rows(
        canonical(store.read_daily(spark, ws.daily).collect()), canonical(want_daily.collect())
    )
    assert not problems, problems
    want_progress = goals.progress_stats(want_daily, goals.resolve_baselines(want_daily, overrides))
    got_progress = streams.read_progress(spark, ws, overrides)
    problems = diff_rows(canonical(got_progress.collect()), canonical(want_progress.collect()))
    assert not problems, problems


def test_a_replaced_document_counts_once_after_a_restart(spark):
    ws = store.Workspace.fresh(spark, f"replaced-{uuid.uuid4().hex[:6]}")
    landing = f"{ws.root}/landing"
    overrides = spark.createDataFrame([], "subject_id string, start_weight double")
    doc = lambda day, weight: ("a", "2025-07-24", day, weight, None, None, None, None)
    for day, weight in (("2025-07-24", 100.0), ("2025-07-24", 90.0), ("2025-07-25", 80.0)):
        _land(spark, landing, [doc(day, weight)], STORED_READINGS, 1)
        streams.stream_daily_series(spark, streams.landed(spark, landing, STORED_READINGS), ws, overrides)
        found = [(r.date.isoformat(), r.weight) for r in store.read_daily(spark, ws.daily).collect()]
        assert found == [(day, weight)]
        assert [r.latest_weight for r in streams.read_progress(spark, ws, overrides).collect()] == [weight]


def _w(grams):
    return '{"totalAverage":{"weight":%s}}' % grams


def test_summary_stream_batches_keep_the_feed_rules(spark):
    ws = store.Workspace.fresh(spark, f"sstream-{uuid.uuid4().hex[:6]}")
    stored = [("a", "2025-07-24_1", "2025-07-24", 78.0, None, "summary", None, None)]
    store.write_store(typed_readings(spark.createDataFrame(stored, STORED_READINGS), keep_text=True), ws.readings)
    store.write_cursors(
        spark.createDataFrame([("a", "summary", D(2025, 7, 24))], "subject_id string, feed string, last_date date"),
        ws.cursors,
    )
    rows = [
        ("a", 1, D(2025, 7, 24), _w(78000), None),
        ("a", 2, D(2025, 7, 25), _w(77800), None),
        ("a", 3, D(2025, 7, 25), _w(77800), None),
        ("a", 4, D(2025, 7, 26), None, "HTTP 500"),
        ("a", 5, D(2025, 7, 25), _w(77650), None),
        ("a", 6, D(2025, 7, 24), _w(78100), None),
        ("a", 7, D(2025, 7, 27), _w(77500), None),
        ("b", 1, D(2025, 3, 1), _w(95000), None),
        ("b", 2, D(2025, 3, 1), _w(95000), None),
        ("b", 3, D(2025, 3, 2), _w(94800), None),
    ]
    landing = f"{ws.root}/landing"
    _land(spark, landing, rows, DAILY_SUMMARIES, 4)
    src = streams.landed(spark, landing, DAILY_SUMMARIES, max_files=1)
    streams.stream_summary_feed(spark, src, ws, D(2025, 7, 30), dt.datetime(2025, 7, 30, 12))
    docs = streams.written_documents(spark, ws, "summary").collect()
    per_day = {}
    for r in docs:
        per_day.setdefault((r.subject_id, r.date), []).append(r.weight)
    assert all(len(ws_) == len(set(ws_)) for ws_ in per_day.values())
    assert 78.0 not in per_day.get(("a", D(2025, 7, 24)), [])
    decoded = {
        (r.subject_id, r.date, r.weight)
        for r in feeds.parse_daily_summaries(spark.createDataFrame(rows, DAILY_SUMMARIES)).collect()
    }
    assert all((r.subject_id, r.date, r.weight) in decoded for r in docs)
    assert len({r.doc_id for r in docs if r.subject_id == "a"}) == len([r for r in docs if r.subject_id == "a"])
    # Restarting from the checkpoint finds nothing new to write.
    before = store.read_store(spark, ws.readings).count()
    streams.stream_summary_feed(
        spark, streams.landed(spark, landing, DAILY_SUMMARIES, max_files=1), ws,
        D(2025, 7, 30), dt.datetime(2025, 7, 30, 12),
    )
    assert store.read_store(spark, ws.readings).count() == before
    assert store.read_store(spark, ws.readings).filter(F.col("source") == "summary").count() == before


def test_manual_stream_replay_adds_nothing(spark):
    from trendmark.sources.schemas import MANUAL_ENTRIES

    ws = store.Workspace.fresh(spark, f"mstream-{uuid.uuid4().hex[:6]}")
    stored = [("b", "2025-07-24", "2025-07-24", 99.8, None, None, None, None)]
    docs = typed_readings(spark.createDataFrame(stored, STORED_READINGS), keep_text=True)
    store.write_store(docs, ws.readings)
    store.write_daily(series.daily_mean(store.read_store(spark, ws.readings)), ws.daily)
    rows = [
        ("b", 1, D(2025, 7, 24), 100.2, 0.0),
        ("b", 2, D(2025, 7, 24), 100.2, 28.04),
        ("b", 3, D(2025, 7, 25), 29.99, 20.0),
        ("b", 4, D(2025, 7, 28), 200.0, 0.04),
    ]
    landing = f"{ws.root}/landing"
    _land(spark, landing, rows, MANUAL_ENTRIES, 2)
    run_ts = dt.datetime(2025, 7, 30, 12)
    streams.stream_manual_entries(spark, streams.landed(spark, landing, MANUAL_ENTRIES, max_files=1), ws, run_ts)
    ids = sorted(r.doc_id for r in store.read_store(spark, ws.readings).collect())
    assert ids == ["2025-07-24", "2025-07-24_2", "2025-07-24_3", "2025-07-28_1"]
    # The same entries landing again are recognised as processed.
    _land(spark, landing, rows, MANUAL_ENTRIES, 1)
    streams.stream_manual_entries(spark, streams.landed(spark, landing, MANUAL_ENTRIES, max_files=1), ws, run_ts)
    assert store.read_store(spark, ws.readings).count() == 4
    day = {r.date: r.weight for r in store.read_daily(spark, ws.daily).collect()}
    assert abs(day[D(2025, 7, 24)] - 100.066667) < 1e-6


def test_group_stream_upserts_day_documents_once(spark):
    from trendmark.sources.schemas import MEASURE_GROUPS

    ws = store.Workspace.fresh(spark, f"gstream-{uuid.uuid4().hex[:6]}")
    stored = [("b", "2025-07-24_1", "2025-07-24", 100.9, None, None, None, None)]
    store.write_store(typed_readings(spark.createDataFrame(stored, STORED_READINGS), keep_text=True), ws.readings)
    store.write_cursors(
        spark.createDataFrame([], "subject_id string, feed string, last_date date"), ws.cursors
    )
    ts = dt.datetime
    rows = [
        ("b", 1, ts(2025, 7, 24, 20), [(1, 100400, -3), (6, 2850, -2)]),
        ("b", 2, ts(2025, 7, 24, 6), [(1, 99800, -3)]),
        ("b", 3, ts(2025, 7, 26, 6), [(1, 99000, -3), (1, 995, -1)]),
        ("b", 4, ts(2025, 7, 27, 6), [(6, 2800, -2)]),
        ("c", 1, ts(2025, 7, 27, 6), [(1, 70000, -3)]),
        ("c", 2, ts(2025, 7, 27, 9), [(1, 70200, -3)]),
    ]
    landing = f"{ws.root}/landing"
    _land(spark, landing, rows, MEASURE_GROUPS, 3)
    streams.stream_group_feed(spark, streams.landed(spark, landing, MEASURE_GROUPS, max_files=1), ws, D(2025, 7, 30))
    docs = {(r.subject_id, r.doc_id): r.weight for r in store.read_store(spark, ws.readings).collect()}
    assert docs[("b", "2025-07-24_1")] == 100.9
    assert docs[("b", "2025-07-26")] == 99.5
    assert docs[("c", "2025-07-27")] == 70.2
    assert all(r.source is None for r in streams.written_documents(spark, ws, "group").collect())
    cur = {(r.subject_id, r.feed): r.last_date for r in store.read_cursors(spark, ws.cursors).collect()}
    assert cur == {("b", "group"): D(2025, 7, 26), ("c", "group"): D(2025, 7, 27)}
    before = sorted(docs.items())
    streams.stream_group_feed(spark, streams.landed(spark, landing, MEASURE_GROUPS, max_files=1), ws, D(2025, 7, 30))
    after = sorted(((r.subject_id, r.doc_id), r.weight) for r in store.read_store(spark, ws.readings).collect())
    assert after == before


def test_streams_read_tables_of_one_file_and_of_many(spark):
    rows = typed_readings(spark.createDataFrame(DOCS, STORED_READINGS))
    want = canonical(series.daily_mean(rows).collect())
    root = f"{store.scratch_root(spark)}/landed-{uuid.uuid4().hex[:6]}"
    _land(spark, f"{root}/many/stored_readings.parquet", DOCS, STORED_READINGS, 3)
    os.makedirs(f"{root}/one")
    names = [c.split()[0] for c in STORED_READINGS.split(", ")]
    pd.DataFrame(DOCS, columns=names).to_parquet(f"{root}/one/stored_readings.parquet")
    for tables in ("many", "one"):
        problems = diff_rows(canonical(jobs.daily_series_stream(spark, f"{root}/{tables}").collect()), want)
        assert not problems, (tables, problems)
