"""Helpers shared by the text operators: reading, word splitting, shingles and stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendmark.sources.store import scratch_root

# A side with at most this many narrow rows is small enough to send to every executor.
BROADCAST_ROWS = 200_000
BROADCAST_ENTRIES = 400_000  # of all their arrays together

_made: list[str] = []  # folders written by this process

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    Cuts the lineage, and gives later joins plain scans whose skewed partitions
    adaptive execution can split.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, what :func:`stored` wrote in it.

    For blocks that write their result; a DataFrame that still reads intermediates fails afterwards.
    """
    before = len(_made)
    try:
        yield
    finally:
        for path in _made[before:]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del _made[before:]


def small(df: DataFrame, rows: int = BROADCAST_ROWS, entries: int = BROADCAST_ENTRIES) -> DataFrame:
    """Mark a stored, narrow table for broadcast if its rows and the entries of its arrays stay within the bounds."""
    arrays = [F.greatest(F.size(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, ArrayType)]
    counted = df.agg(F.count("*"), F.coalesce(F.sum(sum(arrays, F.lit(0))), F.lit(0))).first()
    return F.broadcast(df) if counted[0] <= rows and counted[1] <= entries else df


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def shingles(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of each run of n words, in order; fewer words give none.

    Pass a stored column, not an expression: it is read once per shingle.
    """
    return F.when(
        F.size(words) >= n,
        F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.slice(words, i, n))),
    ).otherwise(F.array().cast("array<bigint>"))
