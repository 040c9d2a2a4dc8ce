"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that the jobs rely on or that keep them fast at scale.
RECOMMENDED_CONF = {
    # Calendar days and naive audit times are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Joins are planned at run time: a side is broadcast only once its measured
    # size is under the threshold, and skewed partitions are split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Reliable checkpoints cut lineage before store rewrites; remove their
    # files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per subject-day sums) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(app_name: str = "trendmark") -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied.

    ``spark.checkpoint.dir`` must be set to shared storage on a cluster; the
    feed runs, stores and streams keep their tables there.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b
