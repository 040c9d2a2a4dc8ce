"""Properties: results do not depend on partitioning or on other subjects,
and a refreshed daily series equals a full recomputation.

All subjects and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
from pyspark.sql import functions as F

from trendmark.operators import series
from trendmark.plans import feed_sync
from trendmark.sources import store
from trendmark.sources.schemas import READINGS

from .support import canonical, diff_rows

START = dt.date(2025, 7, 24)


def _readings(spark, seed=1, subjects=6):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(subjects):
        base = 70 + 10 * s
        for x in sorted(rng.choice(160, size=40, replace=False)):
            for n in range(int(rng.integers(1, 3))):
                rows.append(
                    (f"s{s}", f"{START + dt.timedelta(days=int(x) - 3)}_{n + 1}",
                     START + dt.timedelta(days=int(x) - 3),
                     float(base - 0.03 * x + rng.normal(0, 0.4)), None, None, None)
                )
    return spark.createDataFrame(rows, READINGS)


def test_refresh_equals_full_recomputation(spark):
    readings = _readings(spark, seed=4)
    ws = store.Workspace.fresh(spark, f"refresh-{uuid.uuid4().hex[:6]}")
    store.write_store(readings, ws.readings)
    second = F.col("doc_id").endswith("_2")
    store.write_daily(series.daily_mean(readings.filter(~second)), ws.daily)
    changed = readings.filter(second).select("subject_id", "date")
    feed_sync.refresh_stored_daily(spark, ws, changed)
    got = canonical(store.read_daily(spark, ws.daily).collect())
    want = canonical(series.daily_mean(readings).collect())
    assert not diff_rows(got, want)


def test_refresh_drops_a_day_whose_documents_are_gone(spark):
    readings = _readings(spark, seed=9, subjects=2)
    ws = store.Workspace.fresh(spark, f"refresh-{uuid.uuid4().hex[:6]}")
    store.write_daily(series.daily_mean(readings), ws.daily)
    gone = readings.select("subject_id", "date").limit(1).collect()[0]
    remaining = readings.filter(~((F.col("subject_id") == gone.subject_id) & (F.col("date") == gone.date)))
    store.write_store(remaining, ws.readings)
    keys = spark.createDataFrame([(gone.subject_id, gone.date)], "subject_id string, date date")
    feed_sync.refresh_stored_daily(spark, ws, keys)
    got = canonical(store.read_daily(spark, ws.daily).collect())
    assert not diff_rows(got, canonical(series.daily_mean(remaining).collect()))
