"""Stored charts of competing pairs, laid out so that one pair's chart is read alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.sources.parts import buckets_for, read_note, write_note

PAIR_CHARTS = (
    "lead_id string, follower_id string, side string, series string, point_no int, date date, value double, height double"
)
# About the points of both subjects in a chart: weights, goals, trend and final goal of every day.
_POINTS_PER_PAIR = 1200


def pair_charts(ranges: DataFrame, curves: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Both subjects' chart points per pair, with their height on the axis of their side.

    ``ranges`` are aligned value ranges and ``curves`` chart series of subjects. A height is 0 at the
    bottom of the axis and 1 at its top, so both goal lines have the same heights; it is NULL on an axis
    without extent. Points without a value are left out.
    """
    axis = lambda side: F.struct(
        F.lit(side).alias("side"), F.col(f"{side}_id").alias("subject_id"), F.col(f"{side}_min").alias("low"), F.col(f"{side}_max").alias("high")
    )
    axes = ranges.select("lead_id", "follower_id", F.inline(F.array(axis("lead"), axis("follower"))))
    shown = curves.filter(F.col("date").between(F.lit(lo), F.lit(hi)) & F.col("value").isNotNull())
    height = F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")).alias("height")
    # Both sides are dealt by subject.  Were the axes broadcast late, the points would be read as their writers
    # left them, and most come from a few large writers.
    return axes.hint("shuffle_hash").join(shown, "subject_id").select("lead_id", "follower_id", "side", "series", "point_no", "date", "value", height)


def _bucket(lead: Column, follower: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(lead, follower), F.lit(buckets)).cast("int")


def write_pair_charts(charts: DataFrame, path: str, pairs: int) -> None:
    """Write charts to a new folder, a pair's points side by side in one bucket. ``pairs`` is about their number."""
    buckets = buckets_for(pairs * _POINTS_PER_PAIR, slices=1)
    (
        charts.withColumn("bucket", _bucket(F.col("lead_id"), F.col("follower_id"), buckets))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "lead_id", "follower_id", "side", "series", "point_no")
        .write.partitionBy("bucket")
        .parquet(f"{path}/charts")
    )
    write_note(charts.sparkSession, f"{path}/layout.json", {"buckets": buckets})


def read_pair_charts(spark: SparkSession, path: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """All stored charts, or that of one (lead, follower), which reads only its bucket and its row groups."""
    charts = spark.read.schema(f"{PAIR_CHARTS}, bucket int").parquet(f"{path}/charts")
    if pair is not None:
        lead, follower = map(F.lit, pair)
        place = _bucket(lead, follower, read_note(spark, f"{path}/layout.json")["buckets"])
        charts = charts.filter((F.col("bucket") == place) & (F.col("lead_id") == lead) & (F.col("follower_id") == follower))
    return charts.drop("bucket")
