"""Baselines, goal lines and progress towards the goal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.functions import day_number, goal_value, one_decimal_label
from trendmark.operators.series import latest_reading


def nearest_baseline(daily: DataFrame, ch: Challenge = DEFAULT_CHALLENGE) -> DataFrame:
    """Per subject, the daily weight on the date nearest the challenge start.

    Looks both ways over all history with no distance limit; of two equally
    near dates the earlier wins.  Days without a weight are skipped.
    """
    distance = F.abs(day_number(F.col("date"), ch.start))
    return (
        daily.filter(F.col("weight").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.min_by(F.struct("date", "weight"), F.struct(distance, F.col("date"))).alias("r")
        )
        .select(
            "subject_id",
            F.col("r.date").alias("baseline_date"),
            F.col("r.weight").alias("start_weight"),
        )
    )


def resolve_baselines(
    daily: DataFrame, overrides: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Starting weight per subject: the configured override, else the nearest daily weight.

    Overrides of subjects without data are kept.
    """
    near = nearest_baseline(daily, ch).select(
        "subject_id", F.col("start_weight").alias("_near")
    )
    conf = overrides.select("subject_id", F.col("start_weight").alias("_conf"))
    return conf.join(near, "subject_id", "full").select(
        "subject_id",
        F.coalesce("_conf", "_near").alias("start_weight"),
        F.col("_conf").isNotNull().alias("from_override"),
    )


def goal_trajectory(baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE) -> DataFrame:
    """The goal weight for every challenge day: ``days + 1`` rows per subject.

    ``point_no`` is the day number; the curve is generated per subject from a
    literal day range, so it costs no shuffle.
    """
    x = F.col("point_no")
    return (
        baselines.select(
            "subject_id",
            "start_weight",
            F.explode(F.sequence(F.lit(0), F.lit(ch.days))).alias("point_no"),
        )
        .select(
            "subject_id",
            x.cast("int").alias("point_no"),
            F.date_add(F.lit(ch.start), x).alias("date"),
            goal_value(F.col("start_weight"), x, ch).alias("value"),
        )
    )


def goal_target(baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE) -> DataFrame:
    """The goal weight on the challenge's last day."""
    return baselines.select(
        "subject_id",
        "start_weight",
        goal_value(F.col("start_weight"), F.lit(ch.days), ch).alias("goal_weight"),
    )


def percent_of_goal(start: Column, weight: Column, ch: Challenge = DEFAULT_CHALLENGE) -> Column:
    """The loss from ``start`` to ``weight`` in percent of the planned loss; NULL where none is planned."""
    return F.try_divide(F.lit(100.0) * (start - weight), start - goal_value(start, F.lit(ch.days), ch))


def _with_progress(df: DataFrame, ch: Challenge) -> DataFrame:
    """From start_weight and latest_weight, the goal, loss, percent and label columns."""
    b = F.col("start_weight")
    goal = goal_value(b, F.lit(ch.days), ch)
    loss = b - F.col("latest_weight")
    pct = percent_of_goal(b, F.col("latest_weight"), ch)
    label = F.concat(one_decimal_label(loss), F.lit(" kg ("), one_decimal_label(pct), F.lit("% of goal)"))
    return df.select(
        "subject_id",
        "start_weight",
        "latest_weight",
        goal.alias("goal_weight"),
        loss.alias("loss"),
        pct.alias("pct_of_goal"),
        label.alias("loss_label"),
    )


def progress_stats(
    daily: DataFrame, baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Starting, latest and goal weight, loss and percent of the planned loss.

    Percent of goal is not clamped and is NULL when the planned loss is 0.
    The label prints both numbers with one decimal; it is NULL unless there are both.
    """
    latest = latest_reading(daily).select(
        "subject_id", F.col("weight").alias("latest_weight")
    )
    base = baselines.select("subject_id", "start_weight")
    return _with_progress(base.join(latest, "subject_id", "left"), ch)


def subject_anchors(daily: DataFrame, ch: Challenge = DEFAULT_CHALLENGE) -> DataFrame:
    """Per subject, the nearest-to-start and the latest daily weight, in one aggregate.

    The same picks as :func:`nearest_baseline` and
    :func:`~trendmark.operators.series.latest_reading`, computed together so
    the daily series is shuffled by subject once.
    """
    w = F.col("weight")
    weighed = w.isNotNull()
    finite_day = weighed & ~F.isnan(w)
    distance = F.abs(day_number(F.col("date"), ch.start))
    pick = F.struct("date", "weight")
    return daily.groupBy("subject_id").agg(
        F.min_by(F.when(weighed, pick), F.when(weighed, F.struct(distance, F.col("date")))).alias(
            "near"
        ),
        F.max_by(F.when(finite_day, pick), F.when(finite_day, F.col("date"))).alias("last"),
    )


def progress_from_daily(
    daily: DataFrame, overrides: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """:func:`progress_stats` with baselines resolved from ``overrides`` and ``daily``.

    One shuffle of the daily series (by subject) gives both the nearest
    baseline and the latest weight; the overrides are joined to that.
    """
    anchors = subject_anchors(daily, ch).select(
        "subject_id",
        F.col("near.weight").alias("_near"),
        F.col("last.weight").alias("latest_weight"),
    )
    conf = overrides.select("subject_id", F.col("start_weight").alias("_conf"))
    joined = conf.join(anchors, "subject_id", "full").select(
        "subject_id",
        F.coalesce("_conf", "_near").alias("start_weight"),
        "latest_weight",
    )
    return _with_progress(joined.filter(F.col("start_weight").isNotNull()), ch)
