"""Restoring the dates of stored documents that were edited by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.functions import iso_date, parse_iso_date
from trendmark.plans.feed_sync import refresh_stored_daily
from trendmark.sources.store import Workspace, merge_documents, read_store

_ID_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:_[0-9]+)?$"


def repair_stored_dates(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Write dates that are not plain ISO text anew, and refresh the daily series for their days.

    The new date is the one that can be read from the text, else the one in ``doc_id``.  Returns one row per
    document with such a text: ``subject_id``, ``doc_id``, ``old_date`` (the text) and ``new_date``, NULL where
    neither has a date; those documents stay as they are.  The result reads the store as it was before.
    """
    store = read_store(spark, ws.readings, with_text=True)
    broken = store.filter(~F.col("date_text").eqNullSafe(iso_date(F.col("date"))) | F.col("date").isNull())
    named = parse_iso_date(F.regexp_extract("doc_id", _ID_DATE, 1))
    found = broken.withColumn("new_date", F.coalesce("date", named))
    fixed = found.filter(F.col("new_date").isNotNull()).withColumn("date", F.col("new_date")).withColumn("date_text", iso_date(F.col("date")))
    merge_documents(spark, ws.readings, fixed)
    refresh_stored_daily(spark, ws, fixed)
    return found.select("subject_id", "doc_id", F.col("date_text").alias("old_date"), "new_date")
