"""End-to-end feed jobs: summary feed, group feed, manual entries and backfill.

Each job first states its batch as DataFrames (``plan_*``), then writes it in
a fixed order: logs of failed or rejected input, the document batch, the
store merge, and cursors last.  If a job stops part-way, the rerun plans the
same batch against the store as it was left: documents already written are
recognised (same weight on the day, or same key) and are not written twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.functions import iso_date
from trendmark.operators.feeds import (
    clean_manual_entries,
    decode_summaries,
    parse_measure_groups,
)
from trendmark.operators.series import daily_mean
from trendmark.operators.sync import (
    GROUP_LOOKBACK_DAYS,
    SUMMARY_FIRST_DAY,
    advance_cursors,
    assign_reading_ids,
    dedupe_new_readings,
    last_write_wins,
    not_after,
    since_cursor,
    stored_day_counts,
    taken_before_end_of,
)
from trendmark.sources.store import (
    Workspace,
    merge_documents,
    overwrite_daily_keys,
    path_exists,
    read_cursors,
    read_store,
    replace_feed_cursors,
    write_run_partition,
)

_LOG = (
    "subject_id string, arrival_seq long, doc_id string, date date, weight double, body_fat double, "
    "source string, recorded_at timestamp, run_id string"
)
DOC_COLUMNS = ["subject_id", "doc_id", "date", "weight", "body_fat", "source"]


@dataclass(frozen=True)
class SyncPlan:
    """What one feed run will write, and frames it keeps persisted until released."""

    documents: DataFrame
    cursors: DataFrame | None = None
    log: DataFrame | None = None
    held: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.held:
            df.unpersist()


def _instant(run_ts: dt.datetime):
    """A run time as a literal; a time without a zone is UTC, whatever zone Python runs in."""
    return F.lit(run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def plan_summary_sync(
    raw: DataFrame,
    store: DataFrame,
    cursors: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    window: tuple[dt.date, dt.date] | None = None,
) -> SyncPlan:
    """New summary documents, failed days and moved cursors for one run.

    ``store`` is the store with ``date_text``.  Rows inside each subject's
    window (cursor to ``as_of``, or the fixed ``window`` of a backfill) are
    decoded once; failed days go to the log.  Per subject and day, a weight
    already stored or already taken earlier in arrival order is skipped; the
    rest are numbered after the day's stored documents.  The cursor moves to
    the latest day that brought a weight, never back.
    """
    if window is None:
        raw = not_after(raw, "date", as_of)
    else:
        raw = raw.filter(F.col("subject_id").isNotNull() & F.col("date").between(*map(F.lit, window)))
    # Decoded before the join with the cursors, so that no payload text is shuffled.
    decoded = decode_summaries(raw).select(
        "subject_id", "arrival_seq", "date", "weight", "body_fat", "error", "parsed"
    )
    if window is None:
        decoded = since_cursor(decoded, cursors, "summary", as_of, SUMMARY_FIRST_DAY)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    err = F.col("error")
    failed = (
        decoded.filter(err.isNotNull() | ~F.col("parsed"))
        .dropDuplicates(["arrival_seq"])
        .select(
            "subject_id",
            "arrival_seq",
            "date",
            F.when(err.contains("No data") | err.contains("404"), "no_data")
            .otherwise("error")
            .alias("reason"),
            err.alias("message"),
        )
    )
    weighed = decoded.filter(
        err.isNull() & F.col("parsed") & F.col("weight").isNotNull()
    ).select("subject_id", "arrival_seq", "date", "weight", "body_fat")
    # A date's stored documents are those that a store query for the ISO date finds, as in the numbering.
    fresh = dedupe_new_readings(weighed, store.filter(F.col("date_text") == iso_date(F.col("date"))))
    counts = stored_day_counts(store)
    docs = assign_reading_ids(fresh, counts).select(
        "subject_id",
        "doc_id",
        "date",
        "weight",
        "body_fat",
        F.lit("summary").alias("source"),
        _instant(run_ts).alias("recorded_at"),
    )
    taken = weighed.select("subject_id", F.lit("summary").alias("feed"), "date")
    moved = advance_cursors(cursors.filter(F.col("feed") == "summary"), taken)
    return SyncPlan(docs, moved, failed, (decoded,))


def plan_group_sync(
    raw: DataFrame,
    cursors: DataFrame,
    as_of: dt.date,
    tz: str = "UTC",
) -> SyncPlan:
    """Day documents and moved cursors of the group feed for one run.

    Groups taken from midnight of the cursor day to the end of ``as_of`` (in
    ``tz``) are pivoted; the last weighed group received per subject and day
    becomes the document ``{date}``.  Subjects without a weighed group get no
    cursor.
    """
    # Windows are whole days, so they can be applied to the winners: one row per subject
    # and day meets the cursors, however many groups a shared account sends.
    winners = last_write_wins(parse_measure_groups(taken_before_end_of(raw, as_of), tz))
    first_day = as_of - dt.timedelta(days=GROUP_LOOKBACK_DAYS)
    winners = since_cursor(winners, cursors, "group", as_of, first_day)
    docs = winners.select(
        "subject_id",
        iso_date(F.col("date")).alias("doc_id"),
        "date",
        "weight",
        "body_fat",
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("timestamp").alias("recorded_at"),
    )
    taken = winners.select("subject_id", F.lit("group").alias("feed"), "date")
    moved = advance_cursors(cursors.filter(F.col("feed") == "group"), taken)
    return SyncPlan(docs, moved)


def plan_manual_sync(
    entries: DataFrame, store: DataFrame, processed: DataFrame | None, run_ts: dt.datetime
) -> SyncPlan:
    """Accepted and rejected manual entries of one run.

    Entries already processed (by ``arrival_seq``) are skipped, so a replayed
    batch adds nothing.  Accepted entries are numbered after the stored
    documents of their day, in ``arrival_seq`` order; there is no dedupe.
    """
    if processed is not None:
        entries = entries.join(processed.select("arrival_seq"), "arrival_seq", "left_anti")
    cleaned = clean_manual_entries(entries)
    rejected = cleaned.filter(F.col("reject_reason").isNotNull())
    accepted = cleaned.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    docs = assign_reading_ids(accepted, stored_day_counts(store)).select(
        "subject_id",
        "arrival_seq",
        "doc_id",
        "date",
        "weight",
        "body_fat",
        F.lit(None).cast("string").alias("source"),
        _instant(run_ts).alias("recorded_at"),
    )
    return SyncPlan(docs, None, rejected)


def _log_path(ws: Workspace, feed: str) -> str:
    return f"{ws.written}/{feed}"


def _committed_batch(spark: SparkSession, ws: Workspace, feed: str, run_id: str):
    """The run's logged documents if an earlier attempt committed them, else None."""
    path = _log_path(ws, feed)
    if not path_exists(spark, f"{path}/run_id={run_id}"):
        return None
    return read_log(spark, path).filter(F.col("run_id") == run_id).drop("run_id")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A feed's logged documents of all runs; the fixed schema also reads a log without any."""
    return spark.read.schema(_LOG).parquet(path)


def _write_batch(
    spark: SparkSession, ws: Workspace, feed: str, docs: DataFrame, run_id: str
) -> DataFrame:
    """Write the run's documents to its own log partition, then read them back.

    The log fixes the batch before the store changes under it, and is what the
    run returns.  A partition appears only when its write commits.
    """
    path = _log_path(ws, feed)
    write_run_partition(docs, path, run_id)
    return read_log(spark, path).filter(F.col("run_id") == run_id).drop("run_id")


def append_readings(spark: SparkSession, store_path: str, batch: DataFrame) -> int:
    """Store numbered documents; a document with a stored key replaces it.

    Only the parts that the batch touches are rewritten.  Appending the same
    batch twice gives the same store.
    """
    return merge_documents(spark, store_path, batch)


def upsert_daily_readings(spark: SparkSession, store_path: str, docs: DataFrame) -> int:
    """Merge day documents (``doc_id`` = ISO date) into the store.

    Each replaces the whole stored document of its key, body fat included;
    numbered documents of the same date are other keys and stay.
    """
    return merge_documents(spark, store_path, docs)


def run_summary_sync(
    spark: SparkSession,
    ws: Workspace,
    raw: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    run_id: str,
    window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Run the summary feed once; returns the documents it wrote.

    Rerunning the same ``run_id`` after a stop reuses its committed document
    log, so documents are written once even if the store was already merged.
    """
    store = read_store(spark, ws.readings, with_text=True)
    cursors = read_cursors(spark, ws.cursors)
    plan = plan_summary_sync(raw, store, cursors, as_of, run_ts, window)
    written = _committed_batch(spark, ws, "summary", run_id)
    if written is None:
        write_run_partition(plan.log, ws.quarantine, run_id)
        written = _write_batch(spark, ws, "summary", plan.documents, run_id)
    append_readings(spark, ws.readings, written)
    replace_feed_cursors(spark, ws.cursors, plan.cursors, "summary")
    plan.release()
    return written.select(*DOC_COLUMNS)


def run_group_sync(
    spark: SparkSession,
    ws: Workspace,
    raw: DataFrame,
    as_of: dt.date,
    run_id: str,
    tz: str = "UTC",
) -> DataFrame:
    """Run the group feed once; returns the day documents it wrote.

    A rerun of the same ``run_id`` reuses its committed document log.
    """
    cursors = read_cursors(spark, ws.cursors)
    plan = plan_group_sync(raw, cursors, as_of, tz)
    written = _committed_batch(spark, ws, "group", run_id)
    if written is None:
        written = _write_batch(spark, ws, "group", plan.documents, run_id)
    upsert_daily_readings(spark, ws.readings, written)
    replace_feed_cursors(spark, ws.cursors, plan.cursors, "group")
    return written.select(*DOC_COLUMNS)


def refresh_stored_daily(spark: SparkSession, ws: Workspace, changed: DataFrame) -> None:
    """Recompute the stored daily series for changed (subject_id, date) keys only.

    Only the buckets of their subjects are read.  The changed calendar dates (a few hundred at
    most) become a literal filter on the store's date column, so the scan skips row groups
    of other dates before the keys are matched.
    """
    keys = changed.select("subject_id", "date").distinct().checkpoint(eager=True)
    dates = [r.date for r in keys.select("date").distinct().collect()]
    if not dates:
        return
    store = read_store(spark, ws.readings, subjects=keys).filter(F.col("date").isin(dates))
    # The keys are hashed, so that the documents need no sort.
    fresh = daily_mean(store.join(keys.hint("shuffle_hash"), ["subject_id", "date"], "left_semi"))
    overwrite_daily_keys(spark, ws.daily, fresh, keys)


def _finish_manual_runs(spark: SparkSession, ws: Workspace, run_id: str) -> None:
    """Store the logged documents of stopped runs and record their entries as processed."""
    path = _log_path(ws, "manual")
    if not path_exists(spark, path):
        return
    logged = read_log(spark, path).filter(F.col("run_id") != run_id)
    if path_exists(spark, ws.processed):
        done = spark.read.schema("arrival_seq long, run_id string").parquet(ws.processed)
        logged = logged.join(done.select("run_id").distinct(), "run_id", "left_anti")
    for stopped in [r.run_id for r in logged.select("run_id").distinct().collect()]:
        batch = read_log(spark, path).filter(F.col("run_id") == stopped).drop("run_id")
        append_readings(spark, ws.readings, batch.drop("arrival_seq"))
        write_run_partition(batch.select("arrival_seq"), ws.processed, stopped)
        refresh_stored_daily(spark, ws, batch)


def run_manual_sync(
    spark: SparkSession,
    ws: Workspace,
    entries: DataFrame,
    run_ts: dt.datetime,
    run_id: str,
) -> DataFrame:
    """Validate and append manual entries once; returns the accepted documents.

    Rejected entries are logged with their reason, accepted ones appended as
    numbered documents, all of them recorded as processed, and the stored daily
    series refreshed for the touched days.  Documents that an earlier run logged
    but did not finish storing are stored first.
    """
    _finish_manual_runs(spark, ws, run_id)
    store = read_store(spark, ws.readings, with_text=True)
    processed = None
    if path_exists(spark, ws.processed):
        processed = spark.read.schema("arrival_seq long, run_id string").parquet(ws.processed)
    plan = plan_manual_sync(entries, store, processed, run_ts)
    written = _committed_batch(spark, ws, "manual", run_id)
    if written is None:
        write_run_partition(plan.log, ws.rejected, run_id)
        written = _write_batch(spark, ws, "manual", plan.documents, run_id)
    append_readings(spark, ws.readings, written.drop("arrival_seq"))
    rejected = spark.read.schema("arrival_seq long, run_id string").parquet(ws.rejected).filter(F.col("run_id") == run_id)
    write_run_partition(written.select("arrival_seq").unionByName(rejected.select("arrival_seq")), ws.processed, run_id)
    refresh_stored_daily(spark, ws, written)
    return written.select("subject_id", "arrival_seq", "doc_id", "date", "weight", "body_fat")
