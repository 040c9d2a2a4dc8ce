"""Structured Streaming jobs over landed files.

* :func:`stream_daily_series` merges each micro-batch of documents into the store, where a
  document replaces the one with its key, and recomputes the stored daily series for the days of
  both.  A late document for an old day updates it; there is no watermark.  Given start
  overrides it also recomputes the progress of the subjects in the batch.
* :func:`incremental_ingest` (with :func:`stream_summary_feed`,
  :func:`stream_group_feed` and :func:`stream_manual_entries`) runs a feed's
  batch job on each micro-batch with ``foreachBatch``, using the store and
  cursors left by earlier batches.  Each batch id is its run id, so a
  replayed batch writes nothing twice.

All streams resume from their checkpoint folder after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.operators.goals import goal_target, progress_from_daily
from trendmark.plans.feed_sync import (
    read_log,
    refresh_stored_daily,
    run_group_sync,
    run_manual_sync,
    run_summary_sync,
)
from trendmark.plans.nightly import started_from, touched_days
from trendmark.sources.parts import buckets_for, create_empty, is_folder, no_rows, path_exists, version
from trendmark.sources.schemas import TABLES
from trendmark.sources.store import (
    Workspace,
    merge_documents,
    overwrite_progress,
    read_daily,
    read_progress_table,
)
from trendmark.sources.tables import typed_readings

DOCUMENTS = (
    "subject_id string, doc_id string, date date, weight double, body_fat double, source string"
)
DOCUMENTS_COLUMNS = ["subject_id", "doc_id", "date", "weight", "body_fat", "source"]

def landed(
    spark: SparkSession,
    folder: str,
    schema: str,
    pattern: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A stream of Parquet files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def landed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream of landed table ``name``, which is a single Parquet file or a folder of them."""
    path = f"{root}/{name}.parquet"
    if is_folder(spark, path):
        return landed(spark, path, TABLES[name])
    return landed(spark, root, TABLES[name], f"{name}.parquet")


def _run(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def _query_id(spark: SparkSession) -> str:
    """Id of the running stream; it lasts as long as its checkpoint, and a new checkpoint counts batches from 0 again."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _last_landed(batch: DataFrame) -> DataFrame:
    """One row per document of a micro-batch: the last that landed, then the last written."""
    order = F.struct("landed_at", F.coalesce("scraped_at", "entryTime"))
    fields = F.struct(*(c for c in batch.columns if c != "landed_at"))
    return batch.groupBy("subject_id", "doc_id").agg(F.max_by(fields, order).alias("d")).select("d.*")


def stream_daily_series(
    spark: SparkSession,
    docs: DataFrame,
    ws: Workspace,
    progress_overrides: DataFrame | None = None,
    ch: Challenge = DEFAULT_CHALLENGE,
    once: bool = True,
):
    """Keep ``ws.readings`` and ``ws.daily`` (and, with overrides given, ``ws.progress``) current.

    ``docs`` is a stream of files of exported documents (``STORED_READINGS`` shape).  The first
    micro-batch decides how many subject buckets the tables have.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = typed_readings(_last_landed(batch), keep_text=True).persist()
        if version(spark, ws.readings) is None:
            create_empty(spark, ws.readings, buckets_for(rows.count()))
        buckets = version(spark, ws.readings).buckets
        if version(spark, ws.daily) is None:
            create_empty(spark, ws.daily, buckets)
        start = started_from(spark, ws, f"{_query_id(spark)}-{batch_id}")
        merge_documents(spark, ws.readings, rows)
        refresh_stored_daily(spark, ws, touched_days(spark, ws, rows, start["readings"]))
        if progress_overrides is not None:
            subjects = rows.select("subject_id").distinct()
            daily = read_daily(spark, ws.daily, subjects).join(subjects, "subject_id", "left_semi")
            overrides = progress_overrides.join(subjects, "subject_id", "left_semi")
            overwrite_progress(spark, ws.progress, progress_from_daily(daily, overrides, ch), subjects, buckets)
        rows.unpersist()

    writer = (
        docs.select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", ws.checkpoint("daily"))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), once)


def read_progress(
    spark: SparkSession, ws: Workspace, overrides: DataFrame, ch: Challenge = DEFAULT_CHALLENGE
) -> DataFrame:
    """Stored progress rows plus configured subjects that have no documents yet."""
    stored = read_progress_table(spark, ws.progress)
    waiting = goal_target(overrides.join(stored.select("subject_id"), "subject_id", "left_anti"), ch)
    return stored.unionByName(waiting, allowMissingColumns=True)


def incremental_ingest(
    spark: SparkSession,
    source: DataFrame,
    feed: str,
    ws: Workspace,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    tz: str = "UTC",
    once: bool = True,
):
    """Run one feed end to end on every micro-batch of ``source``.

    ``feed`` is ``summary`` (day summaries), ``group`` (measure groups) or
    ``manual`` (form entries).  Each micro-batch runs the feed's batch job
    against the store and cursors left by earlier batches, with the stream's
    id and the batch id as run id: a replayed batch reuses its committed document log (device
    feeds) or finds its entries already processed (manual feed), so nothing
    is written twice.  The stream resumes from ``ws``'s checkpoint folder.

    Without ``as_of`` or ``run_ts``, each micro-batch takes the current UTC
    day and time, as a long-running ingest should.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        day = as_of or now.date()
        stamp = run_ts or now
        run_id = f"{_query_id(spark)}-{batch_id}"
        if feed == "summary":
            run_summary_sync(spark, ws, batch, day, stamp, run_id)
        elif feed == "group":
            run_group_sync(spark, ws, batch, day, run_id, tz)
        else:
            run_manual_sync(spark, ws, batch, stamp, run_id)

    if feed not in ("summary", "group", "manual"):
        raise ValueError(f"unknown feed {feed!r}")
    writer = source.writeStream.foreachBatch(apply).option(
        "checkpointLocation", ws.checkpoint(feed)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), once)


def stream_summary_feed(
    spark: SparkSession,
    summaries: DataFrame,
    ws: Workspace,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    once: bool = True,
):
    """Run the summary feed on every micro-batch of landed day summaries."""
    return incremental_ingest(spark, summaries, "summary", ws, as_of, run_ts, once=once)


def stream_group_feed(
    spark: SparkSession,
    groups: DataFrame,
    ws: Workspace,
    as_of: dt.date | None = None,
    tz: str = "UTC",
    once: bool = True,
):
    """Run the group feed on every micro-batch of landed measure groups."""
    return incremental_ingest(spark, groups, "group", ws, as_of, tz=tz, once=once)


def stream_manual_entries(
    spark: SparkSession,
    entries: DataFrame,
    ws: Workspace,
    run_ts: dt.datetime | None = None,
    once: bool = True,
):
    """Validate and append manual entries from every micro-batch of landed form rows.

    ``ws`` needs a stored daily series (it is refreshed for touched days).
    """
    return incremental_ingest(spark, entries, "manual", ws, run_ts=run_ts, once=once)


def written_documents(spark: SparkSession, ws: Workspace, feed: str) -> DataFrame:
    """Every document a feed wrote in this workspace, over all runs and batches."""
    path = f"{ws.written}/{feed}"
    if not path_exists(spark, path):
        return no_rows(spark, DOCUMENTS)
    return read_log(spark, path).select(*DOCUMENTS_COLUMNS)

