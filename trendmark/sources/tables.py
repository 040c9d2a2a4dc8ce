"""Readers for the landed tables and the exported document store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.functions import parse_iso_date, utc_timestamp_from_naive
from trendmark.sources.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``{root}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root}/{name}.parquet")


def typed_readings(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type exported documents: parse the date, rename body fat, merge audit times.

    ``date`` is year-month-day text with 1 or 2 digit month and day; any other
    text gives NULL and the row stays.  ``recorded_at`` is the summary feed's
    scrape time, else the manual feed's entry time, both read as UTC.
    ``keep_text`` adds ``date_text``, the date text as stored.
    """
    extra = [F.col("date").alias("date_text")] if keep_text else []
    return docs.select(
        "subject_id",
        "doc_id",
        parse_iso_date(F.col("date")).alias("date"),
        F.col("weight"),
        F.col("bodyFat").alias("body_fat"),
        F.col("source"),
        F.coalesce(
            utc_timestamp_from_naive(F.col("scraped_at")),
            utc_timestamp_from_naive(F.col("entryTime")),
        ).alias("recorded_at"),
        *extra,
    )


def scan_readings(
    spark: SparkSession, root: str, subjects: Iterable[str] | None = None
) -> DataFrame:
    """Load stored reading documents of mixed shape into one typed table.

    ``subjects`` limits the scan to those exact ids; the filter is pushed into
    the Parquet reader.
    """
    docs = read_table(spark, root, "stored_readings")
    if subjects is not None:
        docs = docs.filter(F.col("subject_id").isin(list(subjects)))
    return typed_readings(docs)
