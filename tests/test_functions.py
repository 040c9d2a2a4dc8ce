"""Column expressions: exact decimal rounding, dates and local days."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from trendmark.functions import local_date, parse_iso_date, round_decimal, utc_timestamp_from_naive


def test_round_decimal_matches_python_round_on_gram_values(spark):
    rng = np.random.default_rng(2)
    grams = sorted({int(g) for g in rng.integers(30_000, 200_001, size=20_000)} | {78125, 78165, 77900, 100005})
    df = spark.createDataFrame([(g,) for g in grams], "g long").select(
        "g", round_decimal(F.col("g") / F.lit(1000.0), 2).alias("kg")
    )
    got = {r.g: r.kg for r in df.collect()}
    assert got[78125] == 78.12 and got[78165] == 78.17
    bad = [g for g in grams if got[g] != round(g / 1000, 2)]
    assert not bad, bad[:10]


def test_round_decimal_one_place_and_non_finite(spark):
    vals = [28.04, 0.04, 0.05, 0.25, 0.35, 99.95, 100.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in vals], "v double").select(
        "v", round_decimal(F.col("v"), 1).alias("r")
    )
    for r in df.collect():
        if r.v is None:
            assert r.r is None
        elif r.v != r.v:
            assert r.r != r.r
        elif r.v == float("inf"):
            assert r.r == float("inf")
        else:
            assert r.r == round(r.v, 1), r


def test_parse_iso_date_forms(spark):
    texts = ["2025-7-4", " 2025-07-04", "2025-07-04 ", "04/07/2025", "", None, "2025-02-30", "2025-07-4x"]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_iso_date(F.col("t")).alias("d")).collect()]
    d = dt.date(2025, 7, 4)
    assert got == [d, d, d, None, None, None, None, None]


def test_times_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame(
        [("2025-01-02T00:39:00.943204", dt.datetime(2025, 1, 7, 3, 30))], "s string, ts timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                F.unix_micros(utc_timestamp_from_naive(F.col("s"))).alias("us"),
                local_date(F.col("ts"), "UTC").alias("utc_day"),
                local_date(F.col("ts"), "America/Los_Angeles").alias("la_day"),
            ).first()
            out.append(tuple(r))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(out)) == 1
    assert out[0][1:] == (dt.date(2025, 1, 7), dt.date(2025, 1, 6))
