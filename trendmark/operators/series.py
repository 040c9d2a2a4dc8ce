"""The daily series and lookups on it.

``daily_mean`` reduces any number of documents to one row per subject and day,
with partial aggregation before the shuffle.  Everything downstream works on
that series, whose size per subject is bounded by the number of calendar days,
not by how many documents a subject (or a shared account) writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.functions import nan_to_null

# Viewing ranges around today: (days before, days after).
VIEW_PRESETS = {"14d": (14, 7), "30d": (30, 10)}


def daily_mean(readings: DataFrame) -> DataFrame:
    """One row per subject and readable date: mean weight and mean body fat.

    Each mean skips NULL and NaN; a day whose documents all lack a weight keeps
    its row with a NULL weight.  Every document counts, revisions included.
    """
    return (
        readings.filter(F.col("date").isNotNull())
        .groupBy("subject_id", "date")
        .agg(
            F.avg(nan_to_null(F.col("weight"))).alias("weight"),
            F.avg(nan_to_null(F.col("body_fat"))).alias("body_fat"),
        )
    )


def filter_date_range(daily: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows with ``lo <= date <= hi``."""
    return daily.filter(F.col("date").between(F.lit(lo), F.lit(hi)))


def view_range(
    preset: str, as_of: dt.date, ch: Challenge = DEFAULT_CHALLENGE
) -> tuple[dt.date, dt.date]:
    """The date range of a viewing preset: '14d', '30d' or 'challenge'."""
    if preset == "challenge":
        return ch.start, ch.end
    before, after = VIEW_PRESETS[preset]
    return as_of - dt.timedelta(days=before), as_of + dt.timedelta(days=after)


def filter_view(
    daily: DataFrame, preset: str, as_of: dt.date, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Rows inside one of the viewing ranges around ``as_of`` or the challenge."""
    return filter_date_range(daily, *view_range(preset, as_of, ch))


def window_extrema(daily: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Lowest and highest daily weight per subject in a range, with the day count."""
    return (
        filter_date_range(daily, lo, hi)
        .filter(F.col("weight").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
            F.count("*").alias("days"),
        )
    )


def latest_reading(daily: DataFrame) -> DataFrame:
    """Per subject, the last non-missing daily weight over all history."""
    w = F.col("weight")
    return (
        daily.filter(w.isNotNull() & ~F.isnan(w))
        .groupBy("subject_id")
        .agg(F.max_by(F.struct("date", "weight"), F.col("date")).alias("r"))
        .select("subject_id", "r.date", "r.weight")
    )


def interpolate_at(curve: DataFrame, probes: DataFrame) -> DataFrame:
    """Value of each subject's curve at probe dates.

    ``curve`` has subject_id, date, value with one point per date; ``probes``
    has subject_id, date.  Between curve points the value is linear in days;
    before the first point it is the first value and after the last the last.
    Curve points and probes are merged and sorted once per subject: the neighbour before is the running
    ``last`` point and the one after the next point, both ignoring the probes between.
    """
    pts = curve.select("subject_id", "date", F.struct(F.col("date").alias("d"), F.col("value").alias("v")).alias("_pt"))
    asked = probes.select("subject_id", "date", F.lit(None).alias("_pt"))
    # On a date with both, the curve point comes first.
    order = Window.partitionBy("subject_id").orderBy("date", F.col("_pt").isNull())
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = pts.unionByName(asked).select(
        "subject_id",
        "date",
        "_pt",
        F.last("_pt", ignorenulls=True).over(before).alias("lo"),
        F.expr("lead(_pt) ignore nulls over (partition by subject_id order by date, _pt is null)").alias("hi"),
    )
    lo, hi = F.col("lo"), F.col("hi")
    span = F.datediff(hi["d"], lo["d"])
    frac = F.datediff(F.col("date"), lo["d"]) / span
    value = (
        F.when(lo.isNull(), hi["v"])
        .when(hi.isNull() | (span == 0), lo["v"])
        .otherwise(lo["v"] + (hi["v"] - lo["v"]) * frac)
    )
    return both.filter(F.col("_pt").isNull()).select("subject_id", "date", value.alias("value"))
