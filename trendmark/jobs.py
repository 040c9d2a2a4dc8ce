"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and ``root``, the folder holding the tables as
``{root}/{name}.parquet``, and returns a DataFrame.  Jobs that write (feed
syncs, stored series) do so in a fresh workspace under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.

Defaults follow the standard challenge (2025-07-24 to 2025-12-25) and take
the current day as today (see :func:`today`).
"""

from __future__ import annotations

import datetime as dt
import functools
import inspect
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.operators import calibration, competitions, duels, feed_audit, feeds, goals, reports, series, sync, trends
from trendmark.plans import charts, feed_sync, repair
from trendmark.plans.bootstrap import load_workspace
from trendmark.plans.nightly import run_nightly_refresh
from trendmark.sources import tables
from trendmark.sources.parts import buckets_for
from trendmark.sources.store import Workspace, read_daily, scratch_root, write_daily
from trendmark.streaming import jobs as streams

AS_OF_SETTING = "TRENDMARK_AS_OF"


def today() -> dt.date:
    """The current UTC day, or the day in TRENDMARK_AS_OF, set to rerun jobs as of a past day."""
    pinned = os.environ.get(AS_OF_SETTING)
    return dt.date.fromisoformat(pinned) if pinned else dt.datetime.now(dt.timezone.utc).date()


def _dated(job):
    """Give a job :func:`today` and the current time where ``as_of`` or ``run_ts`` is not given."""
    takes = inspect.signature(job).parameters

    @functools.wraps(job)
    def dated(*args, **kwargs):
        given = inspect.signature(job).bind(*args, **kwargs).arguments
        if "as_of" in takes and given.get("as_of") is None:
            given["as_of"] = today()
        if "run_ts" in takes and given.get("run_ts") is None:
            now = dt.datetime.now(dt.timezone.utc)
            noon = dt.datetime.combine(today(), dt.time(12), dt.timezone.utc)
            given["run_ts"] = noon if os.environ.get(AS_OF_SETTING) else now
        return job(**given)

    return dated


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def _daily(spark: SparkSession, root: str, shared: bool = False) -> DataFrame:
    """The daily series of the stored documents.

    ``shared`` materialises it once in the session's checkpoint folder, for
    jobs that read it more than once: every later use reads that copy (one
    row per subject-day) instead of rescanning and re-aggregating documents.
    """
    daily = series.daily_mean(tables.scan_readings(spark, root))
    if shared:
        scratch_root(spark)
        daily = daily.checkpoint(eager=True)
    return daily


def _baselines(spark: SparkSession, root: str, daily: DataFrame, ch: Challenge) -> DataFrame:
    return goals.resolve_baselines(daily, _t(spark, root, "start_overrides"), ch)


def _progress(spark: SparkSession, root: str, ch: Challenge) -> DataFrame:
    daily = _daily(spark, root)
    return goals.progress_from_daily(daily, _t(spark, root, "start_overrides"), ch)


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


# --- feeds --------------------------------------------------------------------


def scan_readings(spark: SparkSession, root: str, subjects=None) -> DataFrame:
    """Stored documents as typed readings."""
    return tables.scan_readings(spark, root, subjects)


def parse_daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Weight and body fat of every successfully fetched day summary."""
    return feeds.parse_daily_summaries(_t(spark, root, "daily_summaries"))


def parse_measure_groups(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Date, weight and body fat of every measure group."""
    return feeds.parse_measure_groups(_t(spark, root, "measure_groups"), tz)


def clean_manual_entries(spark: SparkSession, root: str) -> DataFrame:
    """Manual entries checked against the form limits and rounded."""
    return feeds.clean_manual_entries(_t(spark, root, "manual_entries"))


def quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Failed summary fetches with their reason."""
    return feeds.quarantine_payloads(_t(spark, root, "daily_summaries"))


def drop_missing_weight(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings that carry a weight."""
    return feeds.drop_missing_weight(tables.scan_readings(spark, root))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings of all three feeds in one table."""
    return feeds.union_feeds(
        parse_daily_summaries(spark, root),
        parse_measure_groups(spark, root),
        clean_manual_entries(spark, root),
    )


# --- sync building blocks -----------------------------------------------------


@_dated
def sync_windows(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Load window of every subject and feed."""
    return sync.sync_windows(
        _t(spark, root, "daily_summaries"),
        _t(spark, root, "measure_groups"),
        _t(spark, root, "sync_cursors"),
        as_of,
    )


@_dated
def expand_sync_days(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every subject-day the summary feed has to load."""
    windows = sync.summary_windows(
        _t(spark, root, "daily_summaries"), _t(spark, root, "sync_cursors"), as_of
    )
    return sync.expand_sync_days(windows)


@_dated
def filter_since_cursor(
    spark: SparkSession, root: str, as_of: dt.date | None = None, tz: str = "UTC"
) -> DataFrame:
    """Measure groups inside their subject's group-feed window."""
    groups = _t(spark, root, "measure_groups")
    windows = sync.group_windows(groups, _t(spark, root, "sync_cursors"), as_of)
    return sync.filter_since_cursor(groups, windows, tz)


def dedupe_new_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded summary weights not yet stored for their subject and day."""
    incoming = feeds.parse_daily_summaries(_t(spark, root, "daily_summaries")).filter(
        F.col("weight").isNotNull()
    )
    return sync.dedupe_new_readings(incoming, tables.scan_readings(spark, root))


def assign_reading_ids(spark: SparkSession, root: str) -> DataFrame:
    """Document ids for accepted manual entries, after the stored documents of their day."""
    accepted = clean_manual_entries(spark, root).filter(F.col("reject_reason").isNull())
    stored = _t(spark, root, "stored_readings").select(
        "subject_id", F.col("date").alias("date_text")
    )
    return sync.assign_reading_ids(
        accepted.select("subject_id", "arrival_seq", "date"), sync.stored_day_counts(stored)
    ).select("subject_id", "arrival_seq", "date", "doc_id")


def last_write_wins(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The last weighed measure group received per subject and day."""
    return sync.last_write_wins(parse_measure_groups(spark, root, tz))


@_dated
def advance_cursors(
    spark: SparkSession, root: str, as_of: dt.date | None = None, tz: str = "UTC"
) -> DataFrame:
    """Cursors moved to the latest day that brought a weight in each feed's window."""
    summaries = _t(spark, root, "daily_summaries")
    groups = _t(spark, root, "measure_groups")
    cursors = _t(spark, root, "sync_cursors")
    weighed = feeds.parse_daily_summaries(summaries).filter(F.col("weight").isNotNull())
    s_days = sync.since_cursor(
        weighed.select("subject_id", "date").distinct(), cursors, "summary", as_of, sync.SUMMARY_FIRST_DAY
    ).withColumn("feed", F.lit("summary"))
    g_days = sync.since_cursor(
        sync.last_write_wins(feeds.parse_measure_groups(groups, tz)).select("subject_id", "date"),
        cursors,
        "group",
        as_of,
        as_of - dt.timedelta(days=sync.GROUP_LOOKBACK_DAYS),
    ).withColumn("feed", F.lit("group"))
    return sync.advance_cursors(cursors, s_days.unionByName(g_days))


# --- feed runs ----------------------------------------------------------------


def _workspace(spark: SparkSession, root: str, name: str, given, with_daily: bool = False):
    """The given workspace, or a fresh one loaded from the exported store under ``root``."""
    if given is not None:
        return given if isinstance(given, Workspace) else Workspace(str(given))
    return load_workspace(spark, Workspace.fresh(spark, name), root, with_daily=with_daily)


@_dated
def summary_feed_sync(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    workspace: Workspace | str | None = None,
) -> DataFrame:
    """Run the summary feed over the landed summaries; the documents it wrote.

    ``workspace`` names a standing store to sync into; without one, the
    exported store under ``root`` is loaded into a fresh workspace first.
    """
    ws = _workspace(spark, root, "summary_feed_sync", workspace)
    raw = _t(spark, root, "daily_summaries")
    return feed_sync.run_summary_sync(spark, ws, raw, as_of, run_ts, _run_id())


@_dated
def summary_backfill(
    spark: SparkSession,
    root: str,
    lo: dt.date = DEFAULT_CHALLENGE.start,
    hi: dt.date = DEFAULT_CHALLENGE.end,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    workspace: Workspace | str | None = None,
) -> DataFrame:
    """Reload summary days in [lo, hi] whatever the cursors; the documents it wrote."""
    ws = _workspace(spark, root, "summary_backfill", workspace)
    raw = _t(spark, root, "daily_summaries")
    return feed_sync.run_summary_sync(
        spark, ws, raw, as_of, run_ts, _run_id(), window=(lo, hi)
    )


@_dated
def group_feed_sync(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    tz: str = "UTC",
    workspace: Workspace | str | None = None,
) -> DataFrame:
    """Run the group feed over the landed measure groups; the day documents it wrote."""
    ws = _workspace(spark, root, "group_feed_sync", workspace)
    raw = _t(spark, root, "measure_groups")
    return feed_sync.run_group_sync(spark, ws, raw, as_of, _run_id(), tz)


@_dated
def manual_entry_sync(
    spark: SparkSession,
    root: str,
    run_ts: dt.datetime | None = None,
    workspace: Workspace | str | None = None,
) -> DataFrame:
    """Validate and append the manual entries; the accepted documents.

    A standing ``workspace`` needs a stored daily series (it is refreshed).
    """
    ws = _workspace(spark, root, "manual_entry_sync", workspace, with_daily=True)
    raw = _t(spark, root, "manual_entries")
    return feed_sync.run_manual_sync(spark, ws, raw, run_ts, _run_id())


@_dated
def nightly_refresh(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    tz: str = "UTC",
    workspace: Workspace | str | None = None,
) -> DataFrame:
    """Run all three feeds since their last run; every subject's progress and its change.

    A rerun for the same day finishes a run that stopped, or returns what it published.
    """
    ws = _workspace(spark, root, "nightly_refresh", workspace, with_daily=True)
    landed = {name: _t(spark, root, name) for name in ("daily_summaries", "measure_groups", "manual_entries")}
    return run_nightly_refresh(spark, ws, landed, _t(spark, root, "start_overrides"), as_of, run_ts, f"nightly-{as_of}", tz)


# --- daily series -------------------------------------------------------------


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily series of all documents and read it back."""
    ws = Workspace.fresh(spark, "daily_mean")
    # Counting a table's rows reads its metadata only; the series has fewer.
    write_daily(_daily(spark, root), ws.daily, buckets_for(_t(spark, root, "stored_readings").count()))
    return read_daily(spark, ws.daily)


def filter_date_range(
    spark: SparkSession,
    root: str,
    lo: dt.date = DEFAULT_CHALLENGE.start,
    hi: dt.date = DEFAULT_CHALLENGE.end,
) -> DataFrame:
    """Daily rows in [lo, hi]."""
    return series.filter_date_range(_daily(spark, root), lo, hi)


@_dated
def filter_view(
    spark: SparkSession, root: str, preset: str = "30d", as_of: dt.date | None = None
) -> DataFrame:
    """Daily rows in a viewing range: '14d', '30d' or 'challenge'."""
    return series.filter_view(_daily(spark, root), preset, as_of)


def window_extrema(
    spark: SparkSession,
    root: str,
    lo: dt.date = DEFAULT_CHALLENGE.start,
    hi: dt.date = DEFAULT_CHALLENGE.end,
) -> DataFrame:
    """Lowest and highest daily weight per subject in [lo, hi]."""
    return series.window_extrema(_daily(spark, root), lo, hi)


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Last daily weight per subject over all history."""
    return series.latest_reading(_daily(spark, root))


# --- baselines and goals ------------------------------------------------------


def nearest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Daily weight nearest the challenge start per subject."""
    return goals.nearest_baseline(_daily(spark, root))


def resolve_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Starting weight per subject: override or nearest daily weight."""
    return _baselines(spark, root, _daily(spark, root), DEFAULT_CHALLENGE)


def goal_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Goal weight per subject for every challenge day."""
    return goals.goal_trajectory(resolve_baselines(spark, root))


def goal_target(spark: SparkSession, root: str) -> DataFrame:
    """Goal weight per subject on the challenge's last day."""
    return goals.goal_target(resolve_baselines(spark, root))


def progress_stats(spark: SparkSession, root: str) -> DataFrame:
    """Start, latest and goal weight, loss and percent of planned loss per subject."""
    return _progress(spark, root, DEFAULT_CHALLENGE)


def goal_gap_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily weight against that day's goal, per observed challenge day."""
    daily = _daily(spark, root, shared=True)
    return reports.goal_gap_series(daily, _baselines(spark, root, daily, DEFAULT_CHALLENGE))


# --- trends -------------------------------------------------------------------


def trend_input(spark: SparkSession, root: str) -> DataFrame:
    """Trend points: finite daily weights in the challenge, three or more per subject."""
    return trends.trend_input(_daily(spark, root))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line per subject."""
    return trends.linear_fit(trend_input(spark, root))


def linear_projection(spark: SparkSession, root: str) -> DataFrame:
    """The linear trend at the first observed day and the challenge end."""
    return trends.linear_projection(linear_fit(spark, root))


def lowess_smooth(spark: SparkSession, root: str) -> DataFrame:
    """LOWESS smooth of each subject's trend points."""
    return trends.lowess_smooth(trend_input(spark, root))


def lowess_projection(spark: SparkSession, root: str) -> DataFrame:
    """LOWESS smooth extended to the challenge end."""
    return trends.lowess_projection(lowess_smooth(spark, root))


def projected_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Where each trend ends against the goal weight."""
    daily = _daily(spark, root, shared=True)
    pts = trends.trend_input(daily)
    lin = trends.linear_projection(trends.linear_fit(pts))
    low = trends.lowess_projection(trends.lowess_smooth(pts))
    targets = goals.goal_target(_baselines(spark, root, daily, DEFAULT_CHALLENGE))
    return reports.projected_outcome(lin, low, targets)


def goal_crossing_forecast(spark: SparkSession, root: str) -> DataFrame:
    """First day the LOWESS projection reaches the goal line."""
    daily = _daily(spark, root, shared=True)
    low = trends.lowess_projection(trends.lowess_smooth(trends.trend_input(daily)))
    return reports.goal_crossing_forecast(
        low, _baselines(spark, root, daily, DEFAULT_CHALLENGE)
    )


# --- reports ------------------------------------------------------------------


def series_table(
    spark: SparkSession, root: str, trend_type: str = "lowess", show_trend: bool = True
) -> DataFrame:
    """All chart series of every subject, one row per point."""
    daily = _daily(spark, root, shared=True)
    pts = trends.trend_input(daily)
    if trend_type == "linear":
        curve = trends.linear_projection(trends.linear_fit(pts))
    else:
        curve = trends.lowess_projection(trends.lowess_smooth(pts))
    return reports.series_table(
        daily, _baselines(spark, root, daily, DEFAULT_CHALLENGE), curve, show_trend
    )


@_dated
def aligned_ranges(
    spark: SparkSession,
    root: str,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Value ranges that align each pair's goal lines; default range is the '30d' view."""
    d_lo, d_hi = series.view_range("30d", as_of)
    daily = _daily(spark, root, shared=True)
    return reports.aligned_ranges(
        _t(spark, root, "subject_pairs"),
        daily,
        _baselines(spark, root, daily, DEFAULT_CHALLENGE),
        lo or d_lo,
        hi or d_hi,
    )


def subject_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Data and baseline status per enrolled subject, plus an overall row."""
    daily = _daily(spark, root, shared=True)
    base = goals.resolve_baselines(
        daily, _t(spark, root, "start_overrides")
    ).join(daily.select("subject_id").distinct(), "subject_id", "left_semi")
    return reports.subject_coverage(_t(spark, root, "subjects"), daily, base)


def weekly_progress(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean weight, goal at week end and change per subject inside the challenge."""
    daily = _daily(spark, root, shared=True)
    return reports.weekly_progress(daily, _baselines(spark, root, daily, DEFAULT_CHALLENGE))


def challenge_standings(spark: SparkSession, root: str) -> DataFrame:
    """Subjects ranked by percent of planned loss."""
    return reports.challenge_standings(progress_stats(spark, root))


def competition_results(spark: SparkSession, root: str) -> DataFrame:
    """Every member's result and place in every challenge."""
    members, challenges = _t(spark, root, "challenge_members"), _t(spark, root, "challenges")
    return competitions.competition_results(challenges, members, _daily(spark, root))


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each trend would have predicted later weights, at five cutoffs."""
    return trends.trend_backtest(trend_input(spark, root))


def implausible_entries(spark: SparkSession, root: str) -> DataFrame:
    """Manual entries that pass the form limits but do not fit the subject's other weights."""
    return reports.implausible_entries(clean_manual_entries(spark, root), _daily(spark, root))


def repair_stored_dates(spark: SparkSession, root: str, workspace: Workspace | str | None = None) -> DataFrame:
    """Restore hand-edited dates in the store; the documents concerned, with their old and new dates."""
    return repair.repair_stored_dates(spark, _workspace(spark, root, "repair_stored_dates", workspace, with_daily=True))


def pair_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Both subjects' progress per competing pair and who is ahead."""
    return reports.pair_head_to_head(
        _t(spark, root, "subject_pairs"), progress_stats(spark, root)
    )


def duel_history(spark: SparkSession, root: str) -> DataFrame:
    """For how many days each subject of a pair was ahead, and how often the lead changed hands."""
    daily = _daily(spark, root, shared=True)
    return duels.duel_history(_t(spark, root, "subject_pairs"), daily, _baselines(spark, root, daily, DEFAULT_CHALLENGE))


def win_chances(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 10, 31)) -> DataFrame:
    """How likely the lead of each pair is to win, by what was known on ``cutoff``."""
    overrides = _t(spark, root, "start_overrides")
    return duels.win_chances(_t(spark, root, "subject_pairs"), _daily(spark, root, shared=True), overrides, cutoff)


def next_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Subjects without an opponent, matched with the one of the nearest progress."""
    return duels.next_pairs(_t(spark, root, "subject_pairs"), progress_stats(spark, root))


def pair_charts(
    spark: SparkSession, root: str, lo: dt.date = DEFAULT_CHALLENGE.start, hi: dt.date = DEFAULT_CHALLENGE.end
) -> DataFrame:
    """Store the chart of every pair, both subjects on axes that align their goals, and read them back."""
    daily = _daily(spark, root, shared=True)
    pairs, base = _t(spark, root, "subject_pairs"), _baselines(spark, root, daily, DEFAULT_CHALLENGE)
    curve = trends.lowess_projection(trends.lowess_smooth(trends.trend_input(daily)))
    points = charts.pair_charts(reports.aligned_ranges(pairs, daily, base, lo, hi), reports.series_table(daily, base, curve), lo, hi)
    path = f"{scratch_root(spark)}/pair_charts-{_run_id()}"
    charts.write_pair_charts(points, path, pairs.count())
    return charts.read_pair_charts(spark, path)


def body_composition_change(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's weight change over the challenge, split into fat and lean mass."""
    return calibration.body_composition_change(_daily(spark, root))


def calibrated_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """The daily weights without constant differences between a subject's scales."""
    return calibration.calibrated_daily_series(tables.scan_readings(spark, root))


def cohort_progress_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of percent of planned loss over all subjects."""
    return reports.cohort_progress_quantiles(progress_stats(spark, root))


@_dated
def cursor_lag_report(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Cursor lag and failed summary days since each cursor."""
    return reports.cursor_lag_report(
        _t(spark, root, "sync_cursors"), quarantine_payloads(spark, root), as_of
    )


def unrecovered_failed_days(spark: SparkSession, root: str) -> DataFrame:
    """Summary days whose fetch failed and never succeeded later."""
    return reports.unrecovered_failed_days(_t(spark, root, "daily_summaries"), _t(spark, root, "sync_cursors"))


@_dated
def document_overwrites(
    spark: SparkSession, root: str, as_of: dt.date | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Stored documents that the next summary and manual documents would replace; nothing is written."""
    stored = _t(spark, root, "stored_readings")
    store = tables.typed_readings(stored, keep_text=True)
    scratch_root(spark)
    summary = feed_sync.plan_summary_sync(_t(spark, root, "daily_summaries"), store, _t(spark, root, "sync_cursors"), as_of, run_ts)
    manual = feed_sync.plan_manual_sync(_t(spark, root, "manual_entries"), store, None, run_ts)
    named = lambda plan, feed: plan.documents.select(F.lit(feed).alias("feed"), "subject_id", "doc_id", "weight")
    return reports.document_overwrites(named(summary, "summary").unionByName(named(manual, "manual")), stored)


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, weighed, failed and rejected per subject and feed."""
    return reports.feed_health(
        _t(spark, root, "daily_summaries"),
        _t(spark, root, "measure_groups"),
        _t(spark, root, "manual_entries"),
    )


def sync_lookback(spark: SparkSession, root: str) -> DataFrame:
    """How many late readings each feed misses, by the days it rereads before its cursor."""
    return feed_audit.sync_lookback(_t(spark, root, "daily_summaries"), _t(spark, root, "measure_groups"))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the summary payloads carry, month by month."""
    return feed_audit.payload_drift(_t(spark, root, "daily_summaries"))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Documents and reading dates per subject and feed of origin."""
    return reports.feed_freshness(tables.scan_readings(spark, root))


def daily_reading_spread(spark: SparkSession, root: str) -> DataFrame:
    """Subject-days with several weighed documents and their spread."""
    return reports.daily_reading_spread(tables.scan_readings(spark, root))


def source_overlap_days(spark: SparkSession, root: str) -> DataFrame:
    """Subject-days mixing documents of several feeds."""
    return reports.source_overlap_days(tables.scan_readings(spark, root))


def daily_active_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subjects and weighed documents per day."""
    return reports.daily_active_subjects(tables.scan_readings(spark, root))


# --- streams ------------------------------------------------------------------


def daily_series_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored documents into the daily series; the series when caught up."""
    ws = Workspace.fresh(spark, "daily_series_stream")
    docs = streams.landed_table(spark, root, "stored_readings")
    streams.stream_daily_series(spark, docs, ws)
    return read_daily(spark, ws.daily)


def progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored documents into per-subject progress; progress when caught up."""
    ws = Workspace.fresh(spark, "progress_stream")
    overrides = _t(spark, root, "start_overrides")
    docs = streams.landed_table(spark, root, "stored_readings")
    streams.stream_daily_series(spark, docs, ws, progress_overrides=overrides)
    return streams.read_progress(spark, ws, overrides)


@_dated
def summary_feed_stream(
    spark: SparkSession,
    root: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Ingest the landed day summaries as a stream; every document written."""
    ws = load_workspace(spark, Workspace.fresh(spark, "summary_feed_stream"), root)
    src = streams.landed_table(spark, root, "daily_summaries")
    streams.stream_summary_feed(spark, src, ws, as_of, run_ts)
    return streams.written_documents(spark, ws, "summary")


@_dated
def group_feed_stream(
    spark: SparkSession, root: str, as_of: dt.date | None = None, tz: str = "UTC"
) -> DataFrame:
    """Ingest the landed measure groups as a stream; every day document written."""
    ws = load_workspace(spark, Workspace.fresh(spark, "group_feed_stream"), root)
    src = streams.landed_table(spark, root, "measure_groups")
    streams.stream_group_feed(spark, src, ws, as_of, tz)
    return streams.written_documents(spark, ws, "group")
