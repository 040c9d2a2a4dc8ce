"""Reports on failed days and replaced documents, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.support import data_dir
from trendmark import jobs
from trendmark.operators import reports


def test_only_days_that_never_recover_are_listed(spark):
    day, good = dt.date(2025, 5, 1), '{"totalAverage":{}}'
    rows = [
        ("a", 1, day, None, "HTTP 500"), ("a", 2, day, good, None),  # recovered
        ("b", 3, day, good, None), ("b", 4, day, None, "404"), ("b", 4, day, None, "404"),
        ("c", 5, day, "{", None), ("c", 6, day, None, "timeout"),
    ]
    fetches = spark.createDataFrame(rows, "subject_id string, arrival_seq long, date date, payload string, error string")
    cursors = spark.createDataFrame([("b", "summary", dt.date(2025, 6, 1))], "subject_id string, feed string, last_date date")
    found = {tuple(r) for r in reports.unrecovered_failed_days(fetches, cursors).collect()}
    assert found == {("b", day, 1, "no_data", True, True), ("c", day, 2, "error", False, False)}


def test_overwrites_are_keys_in_use(spark):
    root = data_dir("odd")
    found = jobs.document_overwrites(spark, root).collect()
    stored = {(r.subject_id, r.doc_id) for r in jobs._t(spark, root, "stored_readings").collect()}
    new = {("summary", r.subject_id, r.doc_id) for r in jobs.summary_feed_sync(spark, root).collect()}
    new |= {("manual", r.subject_id, r.doc_id) for r in jobs.manual_entry_sync(spark, root).collect()}
    assert {tuple(r[:3]) for r in found} == {n for n in new if n[1:] in stored} and found
