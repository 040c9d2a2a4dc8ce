"""Competing pairs: who led on which day, who is likely to win, and whom to match next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.functions import day_number, is_finite, normal_cdf
from trendmark.operators.goals import percent_of_goal, resolve_baselines
from trendmark.operators.ranking import number_within
from trendmark.operators.series import filter_date_range

# Percentages are compared at this many decimals.
COMPARE_DECIMALS = 6


def _both_sides(pairs: DataFrame, per_subject: DataFrame) -> DataFrame:
    """The distinct pairs with the ``figures`` of both subjects, NULL for a subject without."""
    side = lambda name: per_subject.select(F.col("subject_id").alias(f"{name}_id"), F.col("figures").alias(name))
    return (
        pairs.select("lead_id", "follower_id")
        .distinct()
        .join(side("lead"), "lead_id", "left")
        .join(side("follower"), "follower_id", "left")
    )


def duel_history(
    pairs: DataFrame, daily: DataFrame, baselines: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Per distinct pair, the challenge days on which each subject was ahead, and the changes of the lead.

    A subject stands at its percent of the planned loss by the last daily weight up to that day,
    weights before the challenge included.  Days on which one of the two has no standing don't count;
    tied days count as tied and change no lead.  A pair without a counting day has zeros.

    Standings change on days with a weight only, so each pair is followed from one such day to the next
    and never spread over all days.
    """
    x = F.greatest(day_number(F.col("date"), ch.start), F.lit(0))
    standing = F.round(percent_of_goal(F.col("start_weight"), F.col("weight"), ch), COMPARE_DECIMALS)
    steps = (
        daily.filter(F.col("weight").isNotNull() & ~F.isnan("weight") & (F.col("date") <= F.lit(ch.end)))
        .groupBy("subject_id", x.alias("x"))
        .agg(F.max_by("weight", "date").alias("weight"))
        .join(baselines.select("subject_id", "start_weight"), "subject_id")
        .withColumn("pct", standing)
        .filter(F.col("pct").isNotNull())
        .groupBy("subject_id")
        .agg(F.collect_list(F.struct("x", "pct")).alias("figures"))
    )
    none = F.lit(None).cast("double")
    of_lead = F.transform("lead", lambda s: F.struct(s["x"].alias("x"), s["pct"].alias("lead"), none.alias("follower")))
    of_follower = F.transform("follower", lambda s: F.struct(s["x"].alias("x"), none.alias("lead"), s["pct"].alias("follower")))
    no_steps = F.array().cast("array<struct<x:int,lead:double,follower:double>>")
    changes = F.concat(F.coalesce(of_lead, no_steps), F.coalesce(of_follower, no_steps))
    by_day = Window.partitionBy("lead_id", "follower_id").orderBy("x")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    held = lambda side: F.last(f"step.{side}", ignorenulls=True).over(so_far)
    ahead = F.col("ahead")
    followed = (
        _both_sides(pairs, steps)
        .select("lead_id", "follower_id", F.explode_outer(changes).alias("step"))
        .withColumn("x", F.col("step.x"))
        # Of two steps on one day the first lasts no day, so only the second counts.
        .withColumn("days", F.coalesce(F.lead("x").over(by_day), F.lit(ch.days + 1)) - F.col("x"))
        .withColumn("gap", held("lead") - held("follower"))
        .withColumn("ahead", F.when(F.col("days") > 0, F.signum("gap")))
        .withColumn("last_ahead", F.last(F.when(ahead != 0, ahead), ignorenulls=True).over(earlier))
        .withColumn("changed", (ahead != 0) & (ahead != F.col("last_ahead")))
    )
    total = lambda sign: F.coalesce(F.sum(F.when(ahead == sign, F.col("days"))), F.lit(0)).cast("int")
    return followed.groupBy("lead_id", "follower_id").agg(
        total(1).alias("lead_days"),
        total(-1).alias("follower_days"),
        total(0).alias("tied_days"),
        F.count_if("changed").cast("int").alias("lead_changes"),
        F.max(F.when(F.col("changed"), F.date_add(F.lit(ch.start), F.col("x")))).alias("last_change"),
    )


def win_chances(
    pairs: DataFrame, daily: DataFrame, overrides: DataFrame, cutoff: dt.date, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Per distinct pair, both expected percentages of the planned loss and the lead's chance to win.

    Each subject's weights up to ``cutoff``, as shares of its baseline, give a least-squares line. Its value
    on the last day is the mean of the final share, and the line's prediction variance its variance; the
    subject with the lower share wins. A subject without a baseline or with fewer than three weights in the
    challenge has no percentage, and its pairs no chance. Weights after ``cutoff`` are ignored.
    """
    known = daily.filter(F.col("date") <= F.lit(cutoff))
    start = F.col("start_weight")
    base = resolve_baselines(known, overrides, ch).filter(start != 0).select("subject_id", "start_weight")
    x, y = day_number(F.col("date"), ch.start).cast("double"), F.col("weight") / start
    n, sxx, sxy, syy = F.count("*"), F.regr_sxx(y, x), F.regr_sxy(y, x), F.regr_syy(y, x)
    ahead = F.lit(float(ch.days)) - F.avg(x)
    mean = F.avg(y) + sxy / sxx * ahead
    scatter = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)) / (n - 2)
    figures = F.struct(mean.alias("mean"), (scatter * (1 + 1 / n + ahead * ahead / sxx)).alias("variance"))
    lines = (
        filter_date_range(known, ch.start, ch.end)
        .filter(is_finite(F.col("weight")))
        .join(base, "subject_id")
        .groupBy("subject_id")
        .agg(F.when(n >= 3, figures).alias("figures"))
    )
    planned = 1 - ch.goal_factor(ch.days)
    gap, spread = F.col("follower.mean") - F.col("lead.mean"), F.sqrt(F.col("lead.variance") + F.col("follower.variance"))
    certain = (F.signum(gap) + 1) / 2  # two exact lines leave no doubt
    return _both_sides(pairs, lines).select(
        "lead_id",
        "follower_id",
        (100 * (1 - F.col("lead.mean")) / planned).alias("lead_pct"),
        (100 * (1 - F.col("follower.mean")) / planned).alias("follower_pct"),
        F.when(spread > 0, normal_cdf(F.try_divide(gap, spread))).otherwise(certain).alias("lead_chance"),
    )


def next_pairs(pairs: DataFrame, progress: DataFrame) -> DataFrame:
    """Match the subjects without an opponent into pairs of neighbours by percent of the planned loss.

    The best two make a pair, the next two another, and so on; equal percentages go by subject_id.  Of an
    odd number the last stays alone; subjects without a percentage are left out.
    """
    taken = pairs.select(F.explode(F.array("lead_id", "follower_id")).alias("subject_id"))
    free = progress.filter(F.col("pct_of_goal").isNotNull()).join(taken, "subject_id", "left_anti")
    place = F.struct(-F.round("pct_of_goal", COMPARE_DECIMALS), "subject_id")
    numbered = number_within(free.select("subject_id", "pct_of_goal", place.alias("place")), [], "place")
    first, second = (lambda c: F.min_by(c, "n")), (lambda c: F.max_by(c, "n"))
    return (
        numbered.groupBy(F.floor((F.col("n") - 1) / 2).alias("pair"))
        .agg(
            first("subject_id").alias("lead_id"),
            second("subject_id").alias("follower_id"),
            first("pct_of_goal").alias("lead_pct"),
            second("pct_of_goal").alias("follower_pct"),
            F.count("*").alias("members"),
        )
        .filter("members = 2")
        .drop("pair", "members")
    )
