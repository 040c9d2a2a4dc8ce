"""Results of many challenges, each with its own dates, rate and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE
from trendmark.operators.ranking import competition_rank
from trendmark.sources.store import scratch_root

COMPARE_DECIMALS = 6


def _weights_around(daily: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` (subject_id, date, and more) with the daily weights at or ``before`` and ``after`` their date.

    Each subject's days and probes are sorted once and passed once in each direction, so a
    subject with many probes does not multiply its days.
    """
    own = [c for c in probes.columns if c not in ("subject_id", "date")]
    days = daily.filter(F.col("weight").isNotNull()).select(
        "subject_id", "date", F.lit(0).alias("kind"), F.struct("date", "weight").alias("day")
    )
    both = days.unionByName(
        probes.select("subject_id", "date", F.lit(1).alias("kind"), F.struct(*own).alias("probe")), allowMissingColumns=True
    )
    passed = lambda *order: F.last("day", ignorenulls=True).over(
        Window.partitionBy("subject_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.select("*", passed("date", "kind").alias("before"), passed(F.desc("date"), F.desc("kind")).alias("after"))
        .filter("kind = 1")
        .select("subject_id", "date", "probe.*", "before", "after")
    )


def competition_results(challenges: DataFrame, members: DataFrame, daily: DataFrame) -> DataFrame:
    """Each member's result and place in each challenge.

    A member starts from the agreed weight, else from the daily weight nearest the first day (the
    earlier of two equally near), and ends with the last daily weight inside the challenge.  ``place``
    counts the members of the challenge with a larger percentage of the planned loss, compared
    at 6 decimals; without a percentage there is no place.  Members listed twice count once,
    with the larger agreed weight; challenges that end before they start have no results.
    """
    entered = (
        members.groupBy("challenge_id", "subject_id")
        .agg(F.max("start_weight").alias("agreed"))
        .join(challenges.filter("start_date <= end_date"), "challenge_id")
        .select("challenge_id", "subject_id", "agreed", "start_date", "end_date", "monthly_rate")
    )
    probes = entered.withColumn("date", F.explode(F.array_distinct(F.array("start_date", "end_date"))))
    found = _weights_around(daily, probes)
    later = F.datediff("after.date", "date") < F.coalesce(F.datediff("date", "before.date"), F.lit(1 << 30))
    nearest = F.when(later, F.col("after.weight")).otherwise(F.col("before.weight"))
    last = F.when(F.col("before.date") >= F.col("start_date"), F.col("before.weight"))
    weights = found.groupBy("challenge_id", "subject_id", "start_date", "end_date", "monthly_rate").agg(
        F.coalesce(F.max("agreed"), F.max(F.when(F.col("date") == F.col("start_date"), nearest))).alias("start_weight"),
        F.max(F.when(F.col("date") == F.col("end_date"), last)).alias("final_weight"),
    )
    months = F.datediff("end_date", "start_date") / F.lit(DEFAULT_CHALLENGE.month_days)
    start = F.col("start_weight")
    scored = (
        weights.withColumn("goal_weight", start * (1 - F.col("monthly_rate") * months))
        .withColumn("pct_of_goal", F.try_divide(100 * (start - F.col("final_weight")), start - F.col("goal_weight")))
        .select("challenge_id", "subject_id", "start_weight", "final_weight", "goal_weight", "pct_of_goal")
    )
    return _placed(scored)


def _placed(scored: DataFrame) -> DataFrame:
    """Add ``place`` within each challenge; a large challenge is ranked by many tasks.

    All scores are ranked together, by challenge first; a challenge's places start at its first rank.
    """
    scratch_root(scored.sparkSession)
    score = F.struct("challenge_id", F.round("pct_of_goal", COMPARE_DECIMALS).alias("pct"))
    keyed = scored.withColumn("_key", F.when(F.col("pct_of_goal").isNotNull(), score)).checkpoint()
    ranked = competition_rank(keyed, "_key")
    first = ranked.groupBy("challenge_id").agg(F.min("rank").alias("_first"))
    place = (F.col("rank") - F.col("_first") + 1).cast("int").alias("place")
    return ranked.join(first, "challenge_id").select(*scored.columns, place)
