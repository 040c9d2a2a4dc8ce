"""What changes with the instrument: offsets between scales, and fat against lean mass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.functions import is_finite
from trendmark.operators.reports import document_origin
from trendmark.operators.series import filter_date_range

# Dates with weights of both origins that an offset needs.
MIN_COMMON_DAYS = 3


def calibrated_daily_series(readings: DataFrame) -> DataFrame:
    """One row per subject and date with the mean weight, as read and without offsets between origins.

    A subject's main origin has weights on the most dates (the first alphabetically of several).  The offset
    of another origin is its mean difference from the main one over the dates that have both; with fewer than
    :data:`MIN_COMMON_DAYS` such dates it is 0.  Documents without a readable date or a finite weight are ignored.

    Documents are first reduced to one row per subject, date and origin.  These are shuffled by subject once,
    and all later steps keep that partitioning.
    """
    per_origin = (
        readings.filter(F.col("date").isNotNull() & is_finite(F.col("weight")))
        .groupBy("subject_id", "date", F.coalesce(document_origin(), F.lit("")).alias("origin"))
        .agg(F.sum("weight").alias("total"), F.count("*").alias("docs"))
        .repartition("subject_id")
    )
    subject, day, scale = Window.partitionBy("subject_id"), Window.partitionBy("subject_id", "date"), Window.partitionBy("subject_id", "origin")
    is_main = F.col("origin") == F.col("main.origin")
    mean = F.col("total") / F.col("docs")
    offset = F.when(~is_main & (F.count("apart").over(scale) >= MIN_COMMON_DAYS), F.avg("apart").over(scale)).otherwise(0.0)
    return (
        per_origin.withColumn("dates", F.count("*").over(scale))
        .withColumn("main", F.min(F.struct(-F.col("dates"), "origin")).over(subject))
        .withColumn("apart", mean - F.max(F.when(is_main, mean)).over(day))
        .withColumn("offset", offset)
        .groupBy("subject_id", "date")
        .agg(
            (F.sum("total") / F.sum("docs")).alias("raw_weight"),
            ((F.sum("total") - F.sum(F.col("offset") * F.col("docs"))) / F.sum("docs")).alias("weight"),
        )
    )


def body_composition_change(daily: DataFrame, ch: Challenge = DEFAULT_CHALLENGE) -> DataFrame:
    """Per subject, the change of weight, fat mass and lean mass from the first to the last day of the challenge.

    Only days with both a finite weight and a finite body fat are taken; subjects with fewer than two are left out.
    """
    weight, share = F.col("weight"), F.col("body_fat")
    fat = weight * share / 100
    masses = F.struct(weight.alias("weight"), fat.alias("fat"), (weight - fat).alias("lean"))
    change = lambda mass: (F.col(f"last.{mass}") - F.col(f"first.{mass}")).alias(f"{mass}_change")
    return (
        filter_date_range(daily, ch.start, ch.end)
        .filter(is_finite(weight) & is_finite(share))
        .groupBy("subject_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min_by(masses, "date").alias("first"),
            F.max_by(masses, "date").alias("last"),
        )
        .filter("first_date < last_date")
        .select("subject_id", "first_date", "last_date", change("weight"), change("fat"), change("lean"))
    )
