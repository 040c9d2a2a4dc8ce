"""Incremental loading: load windows, deduplication, numbering and cursors.

A sync cursor is a per-subject, day-level watermark: each feed reloads from
the cursor day (included) to today.  Spark's ``withWatermark`` is one value
for all keys, so the cursor is a table joined on ``subject_id`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmark.functions import iso_date, local_date
from trendmark.operators.ranking import number_within

# Where a feed starts when a subject has no cursor yet.
SUMMARY_FIRST_DAY = dt.date(2025, 1, 1)
GROUP_LOOKBACK_DAYS = 300


def _subjects(feed_rows: DataFrame) -> DataFrame:
    # Aggregates map-side first, so a subject with a third of all rows is cheap.
    return feed_rows.select("subject_id").distinct()


def feed_windows(
    subjects: DataFrame, cursors: DataFrame, feed: str, as_of: dt.date, default_start: dt.date
) -> DataFrame:
    """One load window per subject: its ``feed`` cursor (or ``default_start``) to ``as_of``.

    A start after the end is kept as it is; consumers treat it as empty.
    """
    own = cursors.filter(F.col("feed") == feed).select("subject_id", "last_date")
    return subjects.join(own, "subject_id", "left").select(
        "subject_id",
        F.lit(feed).alias("feed"),
        F.coalesce(F.col("last_date"), F.lit(default_start)).alias("start"),
        F.lit(as_of).alias("end"),
    )


def summary_windows(summaries: DataFrame, cursors: DataFrame, as_of: dt.date) -> DataFrame:
    """Load windows of the summary feed for subjects that have fetched summaries."""
    return feed_windows(_subjects(summaries), cursors, "summary", as_of, SUMMARY_FIRST_DAY)


def group_windows(groups: DataFrame, cursors: DataFrame, as_of: dt.date) -> DataFrame:
    """Load windows of the group feed for subjects that have measure groups."""
    start = as_of - dt.timedelta(days=GROUP_LOOKBACK_DAYS)
    return feed_windows(_subjects(groups), cursors, "group", as_of, start)


def sync_windows(
    summaries: DataFrame, groups: DataFrame, cursors: DataFrame, as_of: dt.date
) -> DataFrame:
    """Load windows of both feeds."""
    return summary_windows(summaries, cursors, as_of).unionByName(
        group_windows(groups, cursors, as_of)
    )


def expand_sync_days(windows: DataFrame) -> DataFrame:
    """One row per subject and day to load, both ends included; none for an empty window."""
    return windows.filter(F.col("start") <= F.col("end")).select(
        "subject_id", F.explode(F.sequence("start", "end")).alias("date")
    )


def within_windows(rows: DataFrame, windows: DataFrame, day) -> DataFrame:
    """Rows whose day (a column of ``rows``) lies in their subject's window."""
    w = windows.select("subject_id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    return (
        rows.join(w, "subject_id")
        .filter(day.between(F.col("_start"), F.col("_end")))
        .drop("_start", "_end")
    )


def since_cursor(
    rows: DataFrame, cursors: DataFrame, feed: str, as_of: dt.date, default_start: dt.date
) -> DataFrame:
    """Rows dated from their subject's ``feed`` cursor (or ``default_start``) to ``as_of``.

    The same rows as :func:`within_windows` keeps, without a scan for the
    subjects of the feed: cursors have one row per subject.  Rows without a
    subject are left out; of repeated cursors the earliest counts.
    """
    start = F.coalesce(F.col("last_date"), F.lit(default_start))
    own = cursors.filter(F.col("feed") == feed).groupBy("subject_id").agg(F.min(start).alias("_start"))
    return (
        rows.filter(F.col("subject_id").isNotNull())
        .join(own, "subject_id", "left")
        .filter(F.col("date").between(F.coalesce("_start", F.lit(default_start)), F.lit(as_of)))
        .drop("_start")
    )


def not_after(rows: DataFrame, day_col: str, last: dt.date) -> DataFrame:
    """Rows whose date column is at most ``last``: a literal bound the Parquet scan can use."""
    return rows.filter(F.col(day_col) <= F.lit(last))


def taken_before_end_of(groups: DataFrame, last: dt.date) -> DataFrame:
    """Measure groups taken before local midnight after ``last`` in any time zone.

    A loose literal bound on ``measured_at`` (two UTC days after ``last``)
    that the Parquet scan can use; the exact test is the local date.
    """
    bound = (last + dt.timedelta(days=2)).isoformat() + "T00:00:00Z"
    return groups.filter(F.col("measured_at") < F.lit(bound).cast("timestamp"))


def filter_since_cursor(groups: DataFrame, windows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Measure groups taken from midnight of the window start to the end of its last day.

    Both bounds are midnights in ``tz``, so this is the group's local date lying
    in the window; the cursor day itself is read again.
    """
    return within_windows(groups, windows, local_date(F.col("measured_at"), tz))


def dedupe_new_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming readings whose weight is new for their subject and day.

    Per ``(subject_id, date, weight)`` only the earliest arrival can survive,
    and only if no stored document of that subject and date has that exact
    weight.  Body fat plays no part.  ``stored`` needs subject_id, date, weight.
    """
    first = (
        incoming.groupBy("subject_id", "date", "weight")
        .agg(F.min_by(F.struct("arrival_seq", "body_fat"), F.col("arrival_seq")).alias("r"))
        .select("subject_id", "r.arrival_seq", "date", "weight", "r.body_fat")
    )
    known = stored.filter(F.col("date").isNotNull() & F.col("weight").isNotNull()).select(
        "subject_id", "date", "weight"
    )
    return first.join(known, ["subject_id", "date", "weight"], "left_anti").select(
        "subject_id", "arrival_seq", "date", "weight", "body_fat"
    )


def stored_day_counts(stored_docs: DataFrame) -> DataFrame:
    """Stored documents per subject and date text, as a store query by date text counts them.

    ``stored_docs`` holds the store's raw ``date`` text in ``date_text``.
    """
    return stored_docs.groupBy("subject_id", "date_text").agg(F.count("*").alias("stored"))


def assign_reading_ids(incoming: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Number new readings ``{date}_{n}`` per subject and day.

    ``n`` continues after every stored document of that day (gaps are not
    filled): stored count plus the reading's rank by ``arrival_seq`` among the
    incoming readings of the subject and day.  The rank is computed with
    :func:`number_within`, so a shared account's busy day is not one task.
    """
    text = iso_date(F.col("date"))
    ranked = number_within(incoming, ["subject_id", "date"], "arrival_seq", "_rank")
    rank = F.col("_rank")
    return (
        ranked.withColumn("date_text", text)
        .join(day_counts, ["subject_id", "date_text"], "left")
        .withColumn(
            "doc_id",
            F.concat_ws(
                "_",
                F.col("date_text"),
                (F.coalesce(F.col("stored"), F.lit(0)) + rank).cast("string"),
            ),
        )
        .drop("date_text", "stored", "_rank")
    )


def last_write_wins(groups: DataFrame) -> DataFrame:
    """One weighed group per subject and day: the last received, not the latest measured.

    Written as an aggregate, so each task pre-reduces its rows before the shuffle.
    """
    return (
        groups.filter(F.col("weight").isNotNull())
        .groupBy("subject_id", "date")
        .agg(
            F.max_by(
                F.struct("arrival_seq", "weight", "body_fat"), F.col("arrival_seq")
            ).alias("r")
        )
        .select("subject_id", "date", "r.arrival_seq", "r.weight", "r.body_fat")
    )


def advance_cursors(cursors: DataFrame, taken: DataFrame) -> DataFrame:
    """Move each cursor to the latest taken date, never backwards.

    ``taken`` has subject_id, feed and date of every reading that was taken.
    A subject and feed with neither a cursor nor a taken date gets no row.
    """
    latest = taken.groupBy("subject_id", "feed").agg(F.max("date").alias("taken"))
    return cursors.select("subject_id", "feed", "last_date").join(
        latest, ["subject_id", "feed"], "full"
    ).select(
        "subject_id",
        "feed",
        F.greatest(F.col("last_date"), F.col("taken")).alias("last_date"),
    )
