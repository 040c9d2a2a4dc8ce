"""Worked results of reports and the backfill.  All subjects and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from trendmark import jobs
from trendmark.operators import reports, series
from trendmark.sources import schemas, store, tables

D = dt.date


@pytest.fixture
def readings(spark):
    """Subject a has a day with three weighed documents of two feeds; b has one document of each odd kind."""
    rows = [
        ("a", "2025-08-01_1", D(2025, 8, 1), 80.0, "summary"),
        ("a", "2025-08-01_2", D(2025, 8, 1), 81.5, None),
        ("a", "2025-08-01_3", D(2025, 8, 1), 80.5, None),
        ("a", "2025-08-02", D(2025, 8, 2), 79.0, None),
        ("a", "2025-08-03", D(2025, 8, 3), None, None),
        ("b", "2025-08-01", D(2025, 8, 1), math.nan, None),
        ("b", "2025-08-02", D(2025, 8, 2), 60.0, None),
        ("b", "2025-08-02_1", D(2025, 8, 2), None, "summary"),
        ("b", "2025-08-09", None, 61.0, None),
    ]
    typed = [(s, doc, day, w, None, source, None) for s, doc, day, w, source in rows]
    return spark.createDataFrame(typed, schemas.READINGS)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_freshness_counts_documents_but_dates_only_weights(readings):
    found = _rows(reports.feed_freshness(readings), "subject_id", "origin", "docs", "first_date", "last_date")
    assert found == {
        ("a", "summary", 1, D(2025, 8, 1), D(2025, 8, 1)),
        ("a", "manual", 2, D(2025, 8, 1), D(2025, 8, 1)),
        ("a", "group", 2, D(2025, 8, 2), D(2025, 8, 2)),
        ("b", "group", 3, D(2025, 8, 2), D(2025, 8, 2)),
        ("b", "summary", 1, None, None),
    }


def test_spread_needs_two_weights_on_a_day(readings):
    found = _rows(reports.daily_reading_spread(readings), "subject_id", "date", "docs", "min_weight", "max_weight", "spread")
    assert found == {("a", D(2025, 8, 1), 3, 80.0, 81.5, 1.5)}


def test_overlap_counts_documents_without_weight_too(readings):
    found = {(r.subject_id, r.date, tuple(r.origins), r.docs) for r in reports.source_overlap_days(readings).collect()}
    assert found == {("a", D(2025, 8, 1), ("manual", "summary"), 3), ("b", D(2025, 8, 2), ("group", "summary"), 2)}


def test_active_subjects_have_a_weight(readings):
    found = _rows(reports.daily_active_subjects(readings), "date", "subjects", "readings")
    assert found == {(D(2025, 8, 1), 1, 3), (D(2025, 8, 2), 2, 2)}


def test_cursor_lag_counts_failed_days_once(spark):
    cursors = spark.createDataFrame(
        [("a", "summary", D(2025, 8, 10)), ("a", "group", D(2025, 8, 31)), ("b", "summary", D(2025, 9, 2))], schemas.SYNC_CURSORS
    )
    failed = [("a", D(2025, 8, d)) for d in (9, 10, 11, 11, 31)] + [("a", D(2025, 9, 1)), ("b", D(2025, 8, 1)), ("c", D(2025, 8, 20))]
    quarantined = spark.createDataFrame(failed, "subject_id string, date date")
    found = _rows(reports.cursor_lag_report(cursors, quarantined, D(2025, 8, 31)), "subject_id", "feed", "lag_days", "failed_days")
    assert found == {("a", "summary", 21, 2), ("a", "group", 0, 0), ("b", "summary", -2, 0)}


def test_gap_to_the_goal_of_the_day(spark):
    days = [("a", D(2025, 7, 23), 99.0), ("a", D(2025, 7, 24), 100.0), ("a", D(2025, 8, 23), 99.0), ("a", D(2025, 8, 24), None), ("b", D(2025, 8, 1), 70.0)]
    daily = spark.createDataFrame([(*d, None) for d in days], schemas.DAILY)
    base = spark.createDataFrame([("a", 100.0)], schemas.START_OVERRIDES)
    found = {r.date: (r.goal, r.gap, r.on_track) for r in reports.goal_gap_series(daily, base).collect()}
    after_30_days = 100 - 1.5 * 30 / 30.437
    assert found == {
        D(2025, 7, 24): (100.0, 0.0, True),
        D(2025, 8, 23): (pytest.approx(after_30_days), pytest.approx(99 - after_30_days), False),
    }


def test_outcome_compares_the_last_points_with_the_goal(spark):
    curve = "subject_id string, point_no int, value double"
    linear = spark.createDataFrame([("a", 0, 90.0), ("a", 1, 85.0), ("b", 0, 70.0), ("b", 1, 71.0)], curve)
    lowess = spark.createDataFrame([("a", 9, 88.0), ("a", 10, 82.0), ("b", 0, 70.0)], curve)
    targets = spark.createDataFrame([("a", 84.0)], "subject_id string, goal_weight double")
    found = {r[0]: tuple(r[1:]) for r in reports.projected_outcome(linear, lowess, targets).collect()}
    assert found == {"a": (85.0, 82.0, 84.0, 1.0, -2.0), "b": (71.0, 70.0, None, None, None)}


def test_backfill_loads_the_window_whatever_the_cursor(spark, tmp_path):
    ws = store.Workspace.fresh(spark, "backfill")
    docs = [("a", "2025-08-01_1", "2025-08-01", 80.0, None, "summary", None, None)]
    stored = tables.typed_readings(spark.createDataFrame(docs, schemas.STORED_READINGS), keep_text=True)
    store.write_store(stored, ws.readings)
    store.write_cursors(spark.createDataFrame([("a", "summary", D(2025, 12, 1))], schemas.SYNC_CURSORS), ws.cursors)
    store.write_daily(series.daily_mean(store.read_store(spark, ws.readings)), ws.daily)
    fetched = [("a", 1, D(2025, 7, 31), 82), ("a", 2, D(2025, 8, 1), 80), ("a", 3, D(2025, 8, 1), 81), ("a", 4, D(2025, 8, 2), 79), ("a", 5, D(2025, 8, 3), 78)]
    payloads = [(s, n, day, '{"totalAverage":{"weight":%d000}}' % kg, None) for s, n, day, kg in fetched]
    spark.createDataFrame(payloads, schemas.DAILY_SUMMARIES).write.parquet(f"{tmp_path}/daily_summaries.parquet")
    run = lambda: jobs.summary_backfill(spark, str(tmp_path), D(2025, 8, 1), D(2025, 8, 2), D(2025, 12, 31), workspace=ws)
    assert _rows(run(), "doc_id", "weight") == {("2025-08-01_2", 81.0), ("2025-08-02_1", 79.0)}
    assert run().count() == 0
    assert _rows(store.read_cursors(spark, ws.cursors), "last_date") == {(D(2025, 12, 1),)}
