"""The readings store, sync cursors, the stored daily series and progress, as Parquet tables.

All are kept in parts (see :mod:`trendmark.sources.parts`), so a write reads and writes only
what it touches and takes effect at once:

* documents are sliced by the first seven characters of ``doc_id`` (``{date}_{n}`` or
  ``{date}``), their month, so a document keeps its part when it is replaced, whatever its date text says;
* the daily series is sliced by the month of its date, cursors by feed.

All tables live in a workspace folder under the session's ``spark.checkpoint.dir``, which on a
cluster is shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.functions import iso_date
from trendmark.sources import parts
from trendmark.sources.parts import path_exists
from trendmark.sources.schemas import DAILY, PROGRESS, READINGS, SYNC_CURSORS

_STORE = READINGS + ", date_text string"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh temporary folder, which is then also used for checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="trendmark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Folder holding one deployment's store, cursors, logs and daily series."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Workspace:
        return cls(f"{scratch_root(spark)}/trendmark/{name}-{uuid.uuid4().hex[:12]}")

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def cursors(self) -> str:
        return f"{self.root}/cursors"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed_entries"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def written(self) -> str:
        return f"{self.root}/written"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def run(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}.json"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"


def _doc_month():
    return F.substring("doc_id", 1, 7)


def _day_month():
    return F.date_format("date", "yyyy-MM")


def _readings_columns(df: DataFrame) -> DataFrame:
    # Documents keep the date text they were written with: numbering counts
    # stored documents whose text equals the ISO date, as a store query would.
    text = F.col("date_text") if "date_text" in df.columns else iso_date(F.col("date"))
    return df.select(
        "subject_id",
        "doc_id",
        F.col("date").cast("date"),
        F.col("weight").cast("double"),
        F.col("body_fat").cast("double"),
        F.col("source").cast("string"),
        F.col("recorded_at").cast("timestamp"),
        text.cast("string").alias("date_text"),
    )


def write_store(readings: DataFrame, path: str, buckets: int | None = None) -> None:
    """Create (or replace) a store from typed readings; the number of subject buckets follows from their count."""
    rows = _readings_columns(readings)
    parts.create(rows, path, _doc_month(), buckets or parts.buckets_for(readings.count()))


def read_store(
    spark: SparkSession, path: str, with_text: bool = False, subjects: DataFrame | None = None, number: int | None = None
) -> DataFrame:
    """Typed readings of the store, one row per document.

    ``with_text`` also returns ``date_text``, the date as the document holds it.  ``subjects`` and ``number``
    limit the read to some buckets or take an earlier version (see :func:`trendmark.sources.parts.read`).
    """
    df = parts.read(spark, path, _STORE, subjects, number)
    return df if with_text else df.drop("date_text")


def merge_documents(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Write documents into the store; a document replaces the one with its key.

    The key is ``(subject_id, doc_id)``.  Writing the same batch twice leaves the same store.
    Returns the number of parts rewritten.
    """
    batch = _readings_columns(batch)
    return parts.replace(spark, path, _STORE, batch, batch, ["subject_id", "doc_id"], _doc_month())


def write_cursors(cursors: DataFrame, path: str) -> None:
    """Create (or replace) the cursor table."""
    parts.create(cursors.select("subject_id", "feed", "last_date"), path, F.col("feed"), 1)


def read_cursors(spark: SparkSession, path: str) -> DataFrame:
    return parts.read(spark, path, SYNC_CURSORS)


def replace_feed_cursors(spark: SparkSession, path: str, cursors: DataFrame, feed: str) -> None:
    """Replace the cursors of one feed; other feeds' cursors are not touched."""
    parts.replace_slice(spark, path, cursors.filter(F.col("feed") == feed).select("subject_id", "feed", "last_date"), feed)


def write_daily(daily: DataFrame, path: str, buckets: int = 1) -> None:
    """Create (or replace) the stored daily series, in as many subject buckets as given."""
    parts.create(daily.select("subject_id", "date", "weight", "body_fat"), path, _day_month(), buckets)


def read_daily(spark: SparkSession, path: str, subjects: DataFrame | None = None, number: int | None = None) -> DataFrame:
    """The stored daily series; ``subjects`` and ``number`` as in :func:`read_store`."""
    return parts.read(spark, path, DAILY, subjects, number)


def overwrite_daily_keys(spark: SparkSession, path: str, fresh: DataFrame, changed: DataFrame) -> None:
    """Replace the daily rows of ``changed`` (subject_id, date) keys by ``fresh``; keys without a new row disappear."""
    fresh = fresh.select("subject_id", "date", "weight", "body_fat")
    parts.replace(spark, path, DAILY, fresh, changed.select("subject_id", "date"), ["subject_id", "date"], _day_month())


def overwrite_progress(spark: SparkSession, path: str, fresh: DataFrame, subjects: DataFrame, buckets: int) -> None:
    """Replace the progress rows of ``subjects`` by ``fresh``; the first call makes the table."""
    if parts.version(spark, path) is None:
        parts.create_empty(spark, path, buckets)
    parts.replace(spark, path, PROGRESS, fresh, subjects.select("subject_id"), ["subject_id"], F.lit("all"))


def read_progress_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored progress rows; none before the first write."""
    return parts.read(spark, path, PROGRESS) if parts.version(spark, path) else parts.no_rows(spark, PROGRESS)


def write_run_partition(df: DataFrame, path: str, run_id: str) -> None:
    """Write a run's log rows under ``run_id``; a rerun replaces its own rows only."""
    (
        df.withColumn("run_id", F.lit(run_id))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
