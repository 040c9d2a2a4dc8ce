"""The command-line runner."""

from __future__ import annotations

import datetime as dt
import tempfile

from trendmark.__main__ import _job_names, _value, main

from .support import data_dir


def test_option_values_and_job_list():
    assert _value("2026-02-28") == dt.date(2026, 2, 28)
    assert _value("7") == 7 and _value("0.5") == 0.5
    assert _value("false") is False and _value("linear") == "linear"
    assert {"progress_stats", "summary_feed_sync", "lowess_projection"} <= set(_job_names())


def test_runs_a_job_and_writes_parquet(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    out = tempfile.mkdtemp(prefix="trendmark-cli-") + "/goal"
    try:
        main(["window_extrema", data_dir("sf0.001"), out, "--opt", "lo=2025-08-01"])
    finally:
        if before is None:
            spark.conf.unset(provider)
        else:
            spark.conf.set(provider, before)
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.min_weight <= r.max_weight for r in rows)
