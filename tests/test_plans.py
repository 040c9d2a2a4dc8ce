"""Plan checks: jobs stay in the JVM and never pair rows wholesale."""

from __future__ import annotations

import datetime as dt

import pytest

from trendmark import jobs
from trendmark.operators import series
from trendmark.plans import charts, feed_sync
from trendmark.sources import parts, store

from .support import data_dir

READ_ONLY_JOBS = [
    "scan_readings", "parse_daily_summaries", "parse_measure_groups", "clean_manual_entries",
    "quarantine_payloads", "drop_missing_weight", "union_feeds", "sync_windows",
    "expand_sync_days", "filter_since_cursor", "dedupe_new_readings", "assign_reading_ids",
    "last_write_wins", "advance_cursors", "filter_date_range", "filter_view", "window_extrema",
    "latest_reading", "nearest_baseline", "resolve_baselines", "goal_trajectory", "goal_target",
    "progress_stats", "goal_gap_series", "trend_input", "linear_fit", "linear_projection",
    "lowess_smooth", "lowess_projection", "projected_outcome", "goal_crossing_forecast",
    "series_table", "aligned_ranges", "subject_coverage", "pair_head_to_head",
    "cohort_progress_quantiles", "cursor_lag_report", "feed_freshness", "daily_reading_spread",
    "source_overlap_days", "daily_active_subjects", "feed_health", "weekly_progress",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_pairing(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["lowess_smooth", "progress_stats", "series_table"])
def test_windows_are_partitioned_by_subject(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    for line in optimized.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(subject_id" in line, line


def test_scans_prune_columns_and_push_filters(spark):
    plan = _plan(jobs.daily_active_subjects(spark, data_dir("sf0.001")))
    assert "ReadSchema" in plan and "scraped_at" not in plan
    plan = _plan(jobs.scan_readings(spark, data_dir("sf0.001"), subjects=["sub_000000001"]))
    assert "PushedFilters: [In(subject_id, [sub_000000001])]" in plan or "EqualTo(subject_id,sub_000000001)" in plan


def test_feed_runs_push_their_date_bounds_into_the_scans(spark):
    import datetime as dt

    from trendmark.plans import feed_sync
    from trendmark.sources import tables

    root = data_dir("sf0.001")
    cursors = tables.read_table(spark, root, "sync_cursors")
    as_of = dt.date(2026, 2, 28)
    summary = feed_sync.plan_summary_sync(
        tables.read_table(spark, root, "daily_summaries"),
        tables.typed_readings(tables.read_table(spark, root, "stored_readings"), keep_text=True),
        cursors,
        as_of,
        dt.datetime(2026, 2, 28, 12),
    )
    plan = _plan(summary.log)
    summary.release()
    assert "LessThanOrEqual(date,2026-02-28)" in plan
    group = feed_sync.plan_group_sync(tables.read_table(spark, root, "measure_groups"), cursors, as_of)
    assert "LessThan(measured_at," in _plan(group.documents)


def test_feed_runs_shuffle_neither_payloads_nor_raw_groups(spark):
    import datetime as dt

    from trendmark.plans import feed_sync
    from trendmark.sources import tables

    root = data_dir("sf0.001")
    raw = tables.read_table(spark, root, "daily_summaries")
    store = tables.typed_readings(tables.read_table(spark, root, "stored_readings"), keep_text=True)
    cursors = tables.read_table(spark, root, "sync_cursors")
    as_of, now = dt.date(2026, 2, 28), dt.datetime(2026, 2, 28, 12)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = feed_sync.plan_summary_sync(raw, store, cursors, as_of, now)
        run.release()
        summary = _plan(run.held[0].select("*"))
        backfill = feed_sync.plan_summary_sync(raw, store, cursors, as_of, now, (dt.date(2025, 8, 1), as_of))
        backfill.release()
        loaded = _plan(backfill.held[0].select("*"))
        group = _plan(feed_sync.plan_group_sync(tables.read_table(spark, root, "measure_groups"), cursors, as_of).documents)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above, decode = summary.split("Generate explode", 1)
    assert "SortMergeJoin" in above and "payload#" not in above
    assert "Exchange" not in decode[: decode.index("FileScan")]
    assert "Join" not in loaded and "Exchange" not in loaded
    reduced = group[group.index("partial_max_by") :]
    assert "SortMergeJoin" in group and "Exchange" not in reduced[: reduced.index("FileScan")]


def test_interpolation_sorts_its_rows_once(spark):
    curve = spark.createDataFrame([("a", dt.date(2025, 1, 1), 5.0)], "subject_id string, date date, value double")
    plan = _plan(series.interpolate_at(curve, curve.select("subject_id", "date")))
    assert plan.count("Sort [") == 1, plan


def test_chart_points_are_dealt_by_subject(spark):
    ranges = spark.createDataFrame(
        [("a", "b", 1.0, 2.0, 3.0, 4.0)],
        "lead_id string, follower_id string, lead_min double, lead_max double, follower_min double, follower_max double",
    )
    day = dt.date(2025, 8, 1)
    curves = spark.createDataFrame(
        [("a", "goal", 1, day, 1.5), ("b", "goal", 1, day, 3.5)],
        "subject_id string, series string, point_no int, date date, value double",
    )
    points = charts.pair_charts(ranges, curves, day, day)
    assert [r.height for r in points.collect()] == [0.5, 0.5]
    plan = _plan(points)
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan, plan


def test_refreshing_days_sorts_no_stored_rows_to_match_them(spark, monkeypatch):
    ws = store.Workspace.fresh(spark, "refresh-plan")
    rows = [("a", "2025-08-01_1", dt.date(2025, 8, 1), 80.0), ("a", "2025-08-02_1", dt.date(2025, 8, 2), 79.0)]
    docs = spark.createDataFrame(rows, "subject_id string, doc_id string, date date, weight double")
    docs = docs.selectExpr("*", "double(null) body_fat", "string(null) source", "timestamp(null) recorded_at")
    store.write_store(docs, ws.readings)
    store.write_daily(series.daily_mean(docs), ws.daily)
    plans, put = [], parts._put
    monkeypatch.setattr(parts, "_put", lambda rows, *rest: (plans.append(_plan(rows)), put(rows, *rest)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed_sync.refresh_stored_daily(spark, ws, docs.limit(1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0], plans
    assert store.read_daily(spark, ws.daily).count() == 2
