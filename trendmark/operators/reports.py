"""Reports on subjects, pairs, feeds and the cohort."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.functions import day_number, goal_value, is_finite
from trendmark.operators.feeds import (
    clean_manual_entries,
    decode_summaries,
    parse_daily_summaries,
    parse_measure_groups,
    quarantine_payloads,
)
from trendmark.operators.goals import goal_target, goal_trajectory
from trendmark.operators.ranking import competition_rank
from trendmark.operators.series import filter_date_range, window_extrema
from trendmark.operators.sync import SUMMARY_FIRST_DAY
from trendmark.sources.store import scratch_root

COHORT_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Doubles are compared at this many decimals when ranking or picking a leader.
COMPARE_DECIMALS = 6

# A weight is usual within this share of the median over so many days before and after.
USUAL_DAYS = 30
USUAL_SHARE = 0.1
KG_PER_POUND = 0.45359237

_BARE_DATE_ID = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBERED_ID = r"_[0-9]+$"


def subject_coverage(
    subjects: DataFrame, daily: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Per enrolled subject: ``no_data``, ``no_baseline`` or ``ok``, and the earliest date.

    An override counts as a baseline only for a subject with data.  One more
    row with a NULL subject covers everyone: the earliest date of all, and
    ``ok`` if any subject is ok.
    """
    first = daily.groupBy("subject_id").agg(F.min("date").alias("first_date"))
    has_base = baselines.select("subject_id", F.lit(True).alias("_base"))
    per = (
        subjects.select("subject_id")
        .join(first, "subject_id", "left")
        .join(has_base, "subject_id", "left")
        .select(
            "subject_id",
            F.when(F.col("first_date").isNull(), "no_data")
            .when(F.col("_base").isNull(), "no_baseline")
            .otherwise("ok")
            .alias("status"),
            "first_date",
        )
    )
    overall = per.agg(
        F.lit(None).cast("string").alias("subject_id"),
        F.when(F.max(F.col("status") == "ok"), "ok").otherwise("no_data").alias("status"),
        F.min("first_date").alias("first_date"),
    )
    return per.unionByName(overall)


def aligned_ranges(
    pairs: DataFrame,
    daily: DataFrame,
    baselines: DataFrame,
    lo: dt.date,
    hi: dt.date,
    ch: Challenge = DEFAULT_CHALLENGE,
) -> DataFrame:
    """Value ranges per (lead, follower) on which their goal lines coincide over [lo, hi].

    The lead's range covers its goal at both ends (dates clamped into the
    challenge) or, with data in the range, its lowest weight or end goal up
    to its highest weight, with a margin of 1.  The follower's range is the
    lead's scaled by the ratio of their starting weights.
    """
    def clamp_x(d: dt.date) -> int:
        return min(max((d - ch.start).days, 0), ch.days)

    base = baselines.select("subject_id", "start_weight")
    lead = base.select(F.col("subject_id").alias("lead_id"), F.col("start_weight").alias("bl"))
    fol = base.select(
        F.col("subject_id").alias("follower_id"), F.col("start_weight").alias("bf")
    )
    ext = window_extrema(daily, lo, hi).select(
        F.col("subject_id").alias("lead_id"), "min_weight", "max_weight"
    )
    bl = F.col("bl")
    gs = goal_value(bl, F.lit(clamp_x(lo)), ch)
    ge = goal_value(bl, F.lit(clamp_x(hi)), ch)
    has = F.col("min_weight").isNotNull()
    lead_min = F.when(has, F.least(F.col("min_weight"), ge) - 1).otherwise(F.least(gs, ge) - 1)
    lead_max = F.when(has, F.col("max_weight") + 1).otherwise(F.greatest(gs, ge) + 1)
    ratio = F.try_divide(F.col("bf"), bl)
    return (
        pairs.select("lead_id", "follower_id")
        .distinct()
        .join(lead, "lead_id")
        .join(fol, "follower_id")
        .join(ext, "lead_id", "left")
        .select(
            "lead_id",
            "follower_id",
            lead_min.alias("lead_min"),
            lead_max.alias("lead_max"),
            (lead_min * ratio).alias("follower_min"),
            (lead_max * ratio).alias("follower_max"),
        )
    )


def series_table(
    daily: DataFrame,
    baselines: DataFrame,
    trend: DataFrame,
    show_trend: bool = True,
    ch: Challenge = DEFAULT_CHALLENGE,
) -> DataFrame:
    """Stack each subject's chart series, one row per point.

    ``observed`` are the daily weights (point_no by date), ``goal`` the goal
    line, ``trend`` the given trend curve (only when shown) and ``goal_level``
    the final goal repeated at every trend point, for subjects with a baseline,
    even when the trend is hidden.
    """
    order = Window.partitionBy("subject_id").orderBy("date")
    observed = daily.select(
        "subject_id",
        F.lit("observed").alias("series"),
        (F.row_number().over(order) - 1).cast("int").alias("point_no"),
        "date",
        F.col("weight").alias("value"),
    )
    goal = goal_trajectory(baselines, ch).select(
        "subject_id", F.lit("goal").alias("series"), "point_no", "date", "value"
    )
    target = goal_target(baselines, ch).select("subject_id", "goal_weight")
    # One pass over the trend curve: each point yields its trend row (when
    # shown) and its goal-level row (when the subject has a goal).
    point = trend.select("subject_id", "point_no", "date", "value").join(
        target, "subject_id", "left"
    )
    tagged = [
        F.when(
            F.col("goal_weight").isNotNull(),
            F.struct(F.lit("goal_level").alias("series"), F.col("goal_weight").alias("value")),
        )
    ]
    if show_trend:
        tagged.append(F.struct(F.lit("trend").alias("series"), F.col("value").alias("value")))
    curve_rows = point.select(
        "subject_id",
        "point_no",
        "date",
        F.explode(F.filter(F.array(*tagged), lambda t: t.isNotNull())).alias("t"),
    ).select("subject_id", "t.series", "point_no", "date", "t.value")
    out = observed.unionByName(goal).unionByName(curve_rows)
    return out.select("subject_id", "series", "point_no", "date", "value")


def goal_gap_series(
    daily: DataFrame, baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Per observed challenge day, the daily weight minus that day's goal."""
    goal = goal_value(F.col("start_weight"), day_number(F.col("date"), ch.start), ch)
    gap = F.col("weight") - F.col("goal")
    return (
        filter_date_range(daily, ch.start, ch.end)
        .filter(F.col("weight").isNotNull())
        .join(baselines.select("subject_id", "start_weight"), "subject_id")
        .withColumn("goal", goal)
        .select("subject_id", "date", "weight", "goal", gap.alias("gap"), (gap <= 0).alias("on_track"))
    )


def challenge_standings(progress: DataFrame) -> DataFrame:
    """Rank subjects by percent of planned loss; ties (at 6 decimals) share a rank."""
    scored = progress.filter(F.col("pct_of_goal").isNotNull()).select(
        "subject_id",
        "pct_of_goal",
        F.round("pct_of_goal", COMPARE_DECIMALS).alias("_key"),
    )
    # Ranking reads the scores twice; stored, they are computed once.
    scratch_root(progress.sparkSession)
    return competition_rank(scored.checkpoint(), "_key").select("subject_id", "pct_of_goal", "rank")


def pair_head_to_head(pairs: DataFrame, progress: DataFrame) -> DataFrame:
    """Both subjects' percent of planned loss per pair, and who is ahead."""
    pct = progress.select("subject_id", "pct_of_goal")
    lp = F.round("lead_pct", COMPARE_DECIMALS)
    fp = F.round("follower_pct", COMPARE_DECIMALS)
    return (
        pairs.select("lead_id", "follower_id")
        .distinct()
        .join(pct.toDF("lead_id", "lead_pct"), "lead_id", "left")
        .join(pct.toDF("follower_id", "follower_pct"), "follower_id", "left")
        .select(
            "lead_id",
            "follower_id",
            "lead_pct",
            "follower_pct",
            F.when(lp > fp, "lead").when(lp < fp, "follower").when(lp == fp, "tie").alias("leader"),
        )
    )


def projected_outcome(
    linear: DataFrame, lowess: DataFrame, targets: DataFrame
) -> DataFrame:
    """Per trend subject, where each trend ends against the goal weight.

    ``linear`` and ``lowess`` are projection curves; a positive shortfall
    means the goal would be missed.
    """
    lin = linear.filter(F.col("point_no") == 1).select(
        "subject_id", F.col("value").alias("linear_end")
    )
    low = lowess.groupBy("subject_id").agg(
        F.max_by("value", "point_no").alias("lowess_end")
    )
    goal = F.col("goal_weight")
    return (
        lin.join(low, "subject_id")
        .join(targets.select("subject_id", "goal_weight"), "subject_id", "left")
        .select(
            "subject_id",
            "linear_end",
            "lowess_end",
            "goal_weight",
            (F.col("linear_end") - goal).alias("linear_short"),
            (F.col("lowess_end") - goal).alias("lowess_short"),
        )
    )


def goal_crossing_forecast(
    lowess: DataFrame, baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Per subject with a trend and a goal, the first projected point at or below the goal."""
    goal = goal_value(F.col("start_weight"), day_number(F.col("date"), ch.start), ch)
    pts = lowess.join(baselines.select("subject_id", "start_weight"), "subject_id")
    crossed = F.when(F.col("value") <= goal, F.struct("date", "value"))
    return (
        pts.groupBy("subject_id")
        .agg(F.min_by(crossed, F.when(crossed.isNotNull(), F.col("point_no"))).alias("c"))
        .select(
            "subject_id",
            F.col("c.date").alias("crossing_date"),
            F.col("c.value").alias("value"),
        )
    )


def cohort_progress_quantiles(
    progress: DataFrame, qs: Sequence[float] = COHORT_QUANTILES
) -> DataFrame:
    """Approximate percentiles of percent-of-goal over all subjects.

    A mergeable quantile sketch is built per task and combined, so no task
    sees more than its share of subjects.
    """
    vals = progress.filter(F.col("pct_of_goal").isNotNull())
    agg = vals.agg(
        F.percentile_approx("pct_of_goal", list(qs), QUANTILE_ACCURACY).alias("v"),
        F.count("*").alias("n_values"),
    )
    return agg.select(
        F.posexplode("v").alias("i", "value"), "n_values"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "value",
        "n_values",
    )


def cursor_lag_report(
    cursors: DataFrame, quarantined: DataFrame, as_of: dt.date
) -> DataFrame:
    """Days each cursor lags ``as_of``, and failed summary days since it."""
    failed_days = quarantined.select("subject_id", "date").distinct()
    cur = cursors.select("subject_id", "feed", "last_date")
    summary = cur.filter(F.col("feed") == "summary")
    failed = (
        summary.join(failed_days, "subject_id")
        .filter((F.col("date") > F.col("last_date")) & (F.col("date") <= F.lit(as_of)))
        .groupBy("subject_id", "feed")
        .agg(F.count("*").alias("failed_days"))
    )
    return cur.join(failed, ["subject_id", "feed"], "left").select(
        "subject_id",
        "feed",
        "last_date",
        F.datediff(F.lit(as_of), F.col("last_date")).alias("lag_days"),
        F.coalesce(F.col("failed_days"), F.lit(0)).cast("long").alias("failed_days"),
    )


def unrecovered_failed_days(summaries: DataFrame, cursors: DataFrame) -> DataFrame:
    """Subject-days whose latest summary fetch failed, for a backfill to load.

    ``behind_cursor`` marks days that the feed itself never fetches again.  Copies
    of a fetch (same ``arrival_seq``) count once.
    """
    failed = quarantine_payloads(summaries).groupBy("subject_id", "date").agg(
        F.count_distinct("arrival_seq").alias("failed_fetches"), F.max(F.struct("arrival_seq", "reason")).alias("last")
    )
    recovered = parse_daily_summaries(summaries).groupBy("subject_id", "date").agg(
        F.min("arrival_seq").alias("first_success"), F.max("arrival_seq").alias("last_success")
    )
    cursor = cursors.filter("feed = 'summary'").select("subject_id", "last_date")
    return (
        failed.join(recovered, ["subject_id", "date"], "left")
        .filter(F.col("last_success").isNull() | (F.col("last_success") < F.col("last.arrival_seq")))
        .join(cursor, "subject_id", "left")
        .select(
            "subject_id",
            "date",
            "failed_fetches",
            F.col("last.reason").alias("reason"),
            F.col("first_success").isNotNull().alias("fetched_before"),
            (F.col("date") < F.coalesce("last_date", F.lit(SUMMARY_FIRST_DAY))).alias("behind_cursor"),
        )
    )


def document_overwrites(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored documents whose key a new numbered document would take.

    ``new`` has feed, subject_id, doc_id, weight; ``stored`` is the exported store, whose
    date text and weight are shown as they stand.
    """
    old = stored.select("subject_id", "doc_id", F.col("date").alias("old_date"), F.col("weight").alias("old_weight"))
    return new.withColumnRenamed("weight", "new_weight").join(old, ["subject_id", "doc_id"]).select(
        "feed", "subject_id", "doc_id", "old_date", "old_weight", "new_weight"
    )


def document_origin():
    """Which feed wrote a stored document, told from its source tag and id shape."""
    doc_id, source = F.col("doc_id"), F.col("source")
    return (
        F.when(source == "summary", "summary")
        .when(source.isNull() & doc_id.rlike(_NUMBERED_ID), "manual")
        .when(doc_id.rlike(_BARE_DATE_ID), "group")
    )


def feed_freshness(readings: DataFrame) -> DataFrame:
    """Per subject and origin: documents, and first and last weighed reading dates."""
    weighed = F.when(
        F.col("date").isNotNull() & F.col("weight").isNotNull() & ~F.isnan("weight"),
        F.col("date"),
    )
    return (
        readings.withColumn("origin", document_origin())
        .groupBy("subject_id", "origin")
        .agg(
            F.count("*").alias("docs"),
            F.min(weighed).alias("first_date"),
            F.max(weighed).alias("last_date"),
        )
    )


def _weighed_days(readings: DataFrame) -> DataFrame:
    w = F.col("weight")
    return readings.filter(F.col("date").isNotNull() & w.isNotNull() & ~F.isnan(w))


def daily_reading_spread(readings: DataFrame) -> DataFrame:
    """Subject-days with two or more weighed documents: count, extremes and spread."""
    return (
        _weighed_days(readings)
        .groupBy("subject_id", "date")
        .agg(
            F.count("*").alias("docs"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
        )
        .filter(F.col("docs") >= 2)
        .withColumn("spread", F.col("max_weight") - F.col("min_weight"))
    )


def source_overlap_days(readings: DataFrame) -> DataFrame:
    """Subject-days whose documents come from at least two origins."""
    return (
        readings.filter(F.col("date").isNotNull())
        .withColumn("origin", document_origin())
        .groupBy("subject_id", "date")
        .agg(
            F.array_sort(F.collect_set("origin")).alias("origins"),
            F.count("*").alias("docs"),
        )
        .filter(F.size("origins") >= 2)
    )


def daily_active_subjects(readings: DataFrame) -> DataFrame:
    """Per day: subjects that recorded a weight and the number of weighed documents."""
    per_subject = (
        _weighed_days(readings).groupBy("date", "subject_id").agg(F.count("*").alias("n"))
    )
    return per_subject.groupBy("date").agg(
        F.count("*").alias("subjects"), F.sum("n").alias("readings")
    )



def feed_health(summaries: DataFrame, groups: DataFrame, manual: DataFrame) -> DataFrame:
    """Per subject and feed: rows landed, rows that brought a weight, and failures.

    ``failed_no_data`` and ``failed_error`` count failed summary fetches by
    reason; ``rejected`` counts manual entries outside the form limits.
    ``first_date`` and ``last_date`` span the dates of the landed rows (the
    calendar date in UTC for measure groups).  Replayed rows count each time.
    """
    err = F.col("error")
    failed = err.isNotNull() | ~F.col("parsed")
    no_data = err.contains("No data") | err.contains("404")
    s = decode_summaries(summaries).select(
        "subject_id",
        F.lit("summary").alias("feed"),
        "date",
        (~failed & F.col("weight").isNotNull()).alias("weighed"),
        (failed & F.coalesce(no_data, F.lit(False))).alias("no_data"),
        (failed & ~F.coalesce(no_data, F.lit(False))).alias("error"),
        F.lit(False).alias("rejected"),
    )
    g = parse_measure_groups(groups).select(
        "subject_id",
        F.lit("group").alias("feed"),
        "date",
        F.col("weight").isNotNull().alias("weighed"),
        F.lit(False).alias("no_data"),
        F.lit(False).alias("error"),
        F.lit(False).alias("rejected"),
    )
    reason = F.col("reject_reason")
    m = clean_manual_entries(manual).select(
        "subject_id",
        F.lit("manual").alias("feed"),
        "date",
        reason.isNull().alias("weighed"),
        F.lit(False).alias("no_data"),
        F.lit(False).alias("error"),
        reason.isNotNull().alias("rejected"),
    )

    def n(flag: str):
        return F.sum(F.col(flag).cast("long"))

    return (
        s.unionByName(g)
        .unionByName(m)
        .groupBy("subject_id", "feed")
        .agg(
            F.count("*").alias("rows"),
            n("weighed").alias("weighed"),
            n("no_data").alias("failed_no_data"),
            n("error").alias("failed_error"),
            n("rejected").alias("rejected"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def weekly_progress(
    daily: DataFrame, baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Per subject and ISO week (Monday start) inside the challenge, the week's weigh-ins.

    ``days`` counts daily weights (finite) in the week, ``mean_weight`` is
    their mean, ``goal_weight`` the goal on the week's last day (clamped to
    the challenge, NULL without a baseline) and ``change`` the difference
    from the mean of the calendar week before, NULL when that week has none.
    The week-over-week step is a window per subject over at most one row per
    week of the challenge.
    """
    w = F.col("weight")
    weeks = (
        filter_date_range(daily, ch.start, ch.end)
        .filter(w.isNotNull() & ~F.isnan(w))
        .withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
        .groupBy("subject_id", "week_start")
        .agg(F.count("*").alias("days"), F.avg("weight").alias("mean_weight"))
    )
    order = Window.partitionBy("subject_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(order)
    prev_mean = F.lag("mean_weight").over(order)
    last_day = F.least(
        F.greatest(day_number(F.date_add(F.col("week_start"), 6), ch.start), F.lit(0)),
        F.lit(ch.days),
    )
    return (
        weeks.join(baselines.select("subject_id", "start_weight"), "subject_id", "left")
        .select(
            "subject_id",
            "week_start",
            "days",
            "mean_weight",
            goal_value(F.col("start_weight"), last_day, ch).alias("goal_weight"),
            F.when(
                prev_week == F.date_sub(F.col("week_start"), 7), F.col("mean_weight") - prev_mean
            ).alias("change"),
        )
    )


def implausible_entries(entries: DataFrame, daily: DataFrame) -> DataFrame:
    """Accepted manual entries more than 10% off the subject's usual weight, and whether pounds explain it.

    The usual weight is the median of the daily weights up to 30 days before and after the entry's date;
    entries without any are left out.  ``entries`` are cleaned manual entries.  Days and the distinct dates
    of entries pass once through a moving range of days, so entries are never paired with days.
    """
    entries = entries.filter(F.col("reject_reason").isNull()).select("subject_id", "arrival_seq", "date", "weight")
    days = daily.filter(is_finite(F.col("weight"))).select("subject_id", "date", F.col("weight").alias("day"))
    asked = entries.select("subject_id", "date").distinct().withColumn("asked", F.lit(True))
    near = (
        Window.partitionBy("subject_id")
        .orderBy(F.datediff("date", F.lit(DEFAULT_CHALLENGE.start)))
        .rangeBetween(-USUAL_DAYS, USUAL_DAYS)
    )
    around = F.sort_array(F.collect_list("day").over(near))
    n = F.size("around")
    usual = (
        days.unionByName(asked, allowMissingColumns=True)
        .withColumn("around", around)
        .filter(F.col("asked") & (n > 0))
        .select("subject_id", "date", ((F.get("around", F.floor((n - 1) / 2).cast("int")) + F.get("around", F.floor(n / 2).cast("int"))) / 2).alias("usual_weight"))
    )
    off = lambda weight: F.abs(weight - F.col("usual_weight")) > F.col("usual_weight") * USUAL_SHARE
    return (
        entries.join(usual, ["subject_id", "date"])
        .filter(off(F.col("weight")))
        .select("subject_id", "arrival_seq", "date", "weight", "usual_weight", (~off(F.col("weight") * KG_PER_POUND)).alias("in_pounds"))
    )
