"""Audits of the landed feeds: how late readings arrive, and which fields the payloads carry."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmark.operators.feeds import decode_summaries, parse_daily_summaries, parse_measure_groups

# Weights of one subject and day are the same reading if they agree at this many decimals.
COMPARE_DECIMALS = 6


def sync_lookback(summaries: DataFrame, groups: DataFrame) -> DataFrame:
    """Per feed and number of days before the cursor, the readings that a run rereading so far would miss.

    A reading's lag is how many days the subject's cursor has passed it by the time it arrives, if the feed
    runs after every arrival.  Repeats of a weight on the same day bring nothing new and don't count.
    Each feed has a row for every number of days from 0 to its largest lag.
    """
    columns = ["subject_id", "arrival_seq", "date", "weight"]
    both = (
        parse_daily_summaries(summaries).select(F.lit("summary").alias("feed"), *columns)
        .unionByName(parse_measure_groups(groups).select(F.lit("group").alias("feed"), *columns))
    )
    new = (
        both.filter(F.col("weight").isNotNull())
        .groupBy("subject_id", "feed", "date", F.round("weight", COMPARE_DECIMALS))
        .agg(F.min("arrival_seq").alias("arrival_seq"))
    )
    before = Window.partitionBy("subject_id", "feed").orderBy("arrival_seq").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.greatest(F.datediff(F.max("date").over(before), "date"), F.lit(0))
    lags = new.select("feed", passed.alias("lookback_days")).groupBy("feed", "lookback_days").agg(F.count("*").alias("n"))
    # From here on there is at most one row for each feed and day.
    every_day = lags.groupBy("feed").agg(F.max("lookback_days").alias("most"), F.sum("n").alias("readings")).select(
        "feed", "readings", F.explode(F.sequence(F.lit(0), F.col("most"))).alias("lookback_days")
    )
    caught = F.sum("n").over(Window.partitionBy("feed").orderBy("lookback_days"))
    return (
        every_day.join(lags, ["feed", "lookback_days"], "left")
        .withColumn("missed", F.col("readings") - F.coalesce(caught, F.lit(0)))
        .select("feed", "lookback_days", "missed", (F.col("missed") / F.col("readings")).alias("missed_share"))
    )


def json_fields(text: str) -> set[str]:
    """Every distinct ``type path`` in a JSON text; unreadable text has none.

    A path is the key names from the top joined by '.', with '[]' for the elements of an array.
    """
    try:
        top = json.loads(text, object_pairs_hook=tuple)  # objects become tuples of pairs, so repeated keys stay
    except (ValueError, RecursionError):
        return set()
    found, inside = set(), [(None, top)]
    while inside:
        path, value = inside.pop()
        if isinstance(value, tuple):
            kind = "object"
            inside += [(key if path is None else f"{path}.{key}", v) for key, v in value]
        elif isinstance(value, list):
            kind = "array"
            inside += [(f"{path or ''}[]", v) for v in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        if path is not None:
            found.add(f"{kind} {path}")
    return found


def payload_drift(summaries: DataFrame) -> DataFrame:
    """Per month and field of the summary payloads, how many payloads carry it with which type.

    Fields seen in any month have a row in every month with payloads, so one that vanished shows as 0.
    Only payloads that decode count, and copies of a row (same ``arrival_seq``) count once.
    """

    @F.pandas_udf("array<string>")
    def fields(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda text: list(json_fields(text)))

    decoded = decode_summaries(summaries).filter(F.col("error").isNull() & F.col("parsed"))
    month = F.trunc("date", "month").alias("month")
    payloads = decoded.select("arrival_seq", month, "payload").dropDuplicates(["arrival_seq"])
    # The whole document counts as a field without a name, which gives each month's number of payloads.
    named = F.explode(F.concat(F.array(F.lit("")), fields("payload"))).alias("field")
    counts = payloads.select("month", named).groupBy("field", "month").agg(F.count("*").alias("n"))
    by_field = counts.groupBy("field").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("found"))
    by_field = by_field.select("*", F.split("field", " ", 2).alias("parts"))
    months = counts.filter("field = ''").agg(F.collect_list(F.struct("month", F.col("n").alias("all"))).alias("months"))
    return (
        by_field.filter("field != ''")
        .crossJoin(F.broadcast(months))  # a single row
        .select("found", "parts", F.inline("months"))
        .select(
            "month",
            F.col("parts")[1].alias("path"),
            F.col("parts")[0].alias("type"),
            F.coalesce(F.try_element_at("found", "month"), F.lit(0)).cast("long").alias("payloads"),
            "all",
        )
        .select("month", "path", "type", "payloads", (F.col("payloads") / F.col("all")).alias("share"))
    )
