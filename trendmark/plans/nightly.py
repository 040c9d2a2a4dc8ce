"""The nightly run: all three feeds, then the daily series and everyone's progress.

Each step can be repeated without effect: a feed run reuses the documents it logged under the
run's id, and replacing days or progress by the same rows changes nothing.  The state before
the run is not copied.  A note of the store's and the series' versions, written first, is
enough to read it again at any time, after a stop too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE, Challenge
from trendmark.operators.goals import progress_from_daily
from trendmark.plans.feed_sync import refresh_stored_daily, run_group_sync, run_manual_sync, run_summary_sync
from trendmark.sources.parts import path_exists, read_note, version, write_note
from trendmark.sources.store import Workspace, read_daily, read_store, write_run_partition

PUBLISHED = (
    "subject_id string, start_weight double, latest_weight double, goal_weight double, loss double, "
    "pct_of_goal double, loss_before double, documents bigint"
)


def started_from(spark: SparkSession, ws: Workspace, run_id: str) -> dict[str, int]:
    """Versions of the store and the daily series that a run found at its first attempt."""
    if not path_exists(spark, ws.run(run_id)):
        found = {"readings": version(spark, ws.readings).number, "daily": version(spark, ws.daily).number}
        write_note(spark, ws.run(run_id), found)
    return read_note(spark, ws.run(run_id))


def touched_days(spark: SparkSession, ws: Workspace, docs: DataFrame, before: int) -> DataFrame:
    """Subject-days whose documents a run changed: those of ``docs`` and of the documents they replaced.

    ``before`` is the store's version at the start of the run.
    """
    key = ["subject_id", "doc_id"]
    replaced = read_store(spark, ws.readings, subjects=docs, number=before).join(docs.select(key), key, "left_semi")
    days = docs.select("subject_id", "date").unionByName(replaced.select("subject_id", "date"))
    return days.filter(F.col("date").isNotNull()).distinct()


def run_nightly_refresh(
    spark: SparkSession,
    ws: Workspace,
    landed: dict[str, DataFrame],
    overrides: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    run_id: str,
    tz: str = "UTC",
    ch: Challenge = DEFAULT_CHALLENGE,
) -> DataFrame:
    """Run the summary, group and manual feeds in this order and publish every subject's progress.

    ``landed`` holds ``daily_summaries``, ``measure_groups`` and ``manual_entries``.  Returns one row per
    subject with a baseline: its progress, the loss before the run and the number of documents
    that the run wrote.  After a stop, the same ``run_id`` finishes the run.
    """
    start = started_from(spark, ws, run_id)
    written = [
        run_summary_sync(spark, ws, landed["daily_summaries"], as_of, run_ts, run_id),
        run_group_sync(spark, ws, landed["measure_groups"], as_of, run_id, tz),
        run_manual_sync(spark, ws, landed["manual_entries"], run_ts, run_id),
    ]
    docs = reduce(DataFrame.unionByName, (w.select("subject_id", "doc_id", "date") for w in written))
    refresh_stored_daily(spark, ws, touched_days(spark, ws, docs, start["readings"]))
    after = progress_from_daily(read_daily(spark, ws.daily), overrides, ch).drop("loss_label")
    before = progress_from_daily(read_daily(spark, ws.daily, number=start["daily"]), overrides, ch)
    progress = (
        after.join(before.select("subject_id", F.col("loss").alias("loss_before")), "subject_id", "left")
        .join(docs.groupBy("subject_id").agg(F.count("*").alias("documents")), "subject_id", "left")
        .fillna(0, ["documents"])
    )
    path = f"{ws.root}/published"
    write_run_partition(progress, path, run_id)
    return spark.read.schema(f"{PUBLISHED}, run_id string").parquet(path).filter(F.col("run_id") == run_id).drop("run_id")
