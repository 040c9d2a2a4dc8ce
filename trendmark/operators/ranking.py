"""Ranking and numbering rows without funnelling them into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task, and a window over a very large group does the same for that group.
Both helpers here range-partition the rows instead, rank or number them
inside each partition, and add per-partition offsets computed from one count
per partition (and group).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmark.sources.store import scratch_root


def competition_rank(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Attach ``rank`` = 1 + number of rows with a strictly larger ``key``.

    Equal keys share a rank and the next rank is skipped.  Rows with a NULL key
    get a NULL rank.
    """
    spark: SparkSession = df.sparkSession
    scratch_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_c"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Range partitioning samples its input first; the persisted counts are
    # computed once for both the sample and the shuffle.
    ranged = (
        counts.repartitionByRange(n_parts, F.col(key).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts.unpersist()
    # One row per partition: the offsets list is as long as the partition count.
    totals = dict(
        (r["_part"], r["_t"])
        for r in ranged.groupBy("_part").agg(F.sum("_c").alias("_t")).collect()
    )
    ordered_parts = sorted(totals)
    starts = [0, *accumulate(totals[p] for p in ordered_parts)][:-1]
    offsets = spark.createDataFrame(
        list(zip(ordered_parts, starts, strict=True)), "_part int, _off long"
    )
    inside = Window.partitionBy("_part").orderBy(F.col(key).desc())
    ranks = (
        ranged.withColumn(
            "_before",
            F.coalesce(
                F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .join(F.broadcast(offsets), "_part")
        .select(key, (F.col("_off") + F.col("_before") + 1).cast("int").alias("rank"))
    )
    return df.join(ranks, key, "left")


def number_within(
    df: DataFrame,
    keys: list[str],
    order: str,
    out: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Attach ``out`` = 1, 2, ... per group of ``keys`` in ``order`` (a unique column per group).

    Works like ``row_number()`` over ``partitionBy(keys).orderBy(order)``
    without putting a whole group into one task: rows are range-partitioned
    by ``(keys, order)``, so a group holding a large share of all rows spans
    several partitions.  Each partition numbers its part of a group, and a
    group's offset in a partition is the count of its rows in earlier
    partitions.  That count table has one row per partition and group part.
    """
    spark: SparkSession = df.sparkSession
    scratch_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input first; persisting it computes the
    # upstream plan once for both the sample and the shuffle.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        src.repartitionByRange(n_parts, *keys, order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    src.unpersist()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *keys).orderBy(order))
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part", *keys)
        .agg(F.count("*").alias("_c"))
        .select("_part", *keys, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    )
    return (
        local.join(offsets, ["_part", *keys])
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_off")
    )
