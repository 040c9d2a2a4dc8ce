"""Loading an exported document store and cursors into a workspace."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trendmark.operators.series import daily_mean
from trendmark.sources.parts import version
from trendmark.sources.store import (
    Workspace,
    read_store,
    write_cursors,
    write_daily,
    write_store,
)
from trendmark.sources.tables import read_table, typed_readings


def load_workspace(
    spark: SparkSession, ws: Workspace, root: str, with_daily: bool = False
) -> Workspace:
    """Fill ``ws`` from the exported ``stored_readings`` and ``sync_cursors`` under ``root``.

    Documents keep their original date text.  ``with_daily`` also stores the
    daily series of the loaded documents.
    """
    docs = typed_readings(read_table(spark, root, "stored_readings"), keep_text=True)
    write_store(docs, ws.readings)
    write_cursors(read_table(spark, root, "sync_cursors"), ws.cursors)
    if with_daily:
        write_daily(daily_mean(read_store(spark, ws.readings)), ws.daily, version(spark, ws.readings).buckets)
    return ws
