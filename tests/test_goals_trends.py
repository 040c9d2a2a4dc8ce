"""Baselines, goals, trends and reports on hand-built daily series.

All subjects and weights here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmark.challenge import DEFAULT_CHALLENGE as CH
from trendmark.operators import goals, ranking, reports, series


D = dt.date
DAILY = "subject_id string, date date, weight double, body_fat double"
START = CH.start
XS = [0, 1, 2, 4, 5, 7, 8, 9, 12, 13, 15, 16, 18, 20]
YS = [78.0, 77.8, 78.1, 77.6, 77.5, 77.7, 77.2, 77.3, 76.9, 77.0, 76.6, 76.8, 76.4, 76.3]
SMOOTH = [
    77.925219, 77.960263, 78.1, 77.655049, 77.573398, 77.7, 77.392315,
    77.228137, 76.9, 76.889903, 76.746796, 76.653204, 76.461606, 76.279286,
]


def day(x: int) -> dt.date:
    return START + dt.timedelta(days=x)


@pytest.fixture
def lead_daily(spark):
    return spark.createDataFrame([("lead", day(x), y, None) for x, y in zip(XS, YS)], DAILY)


@pytest.fixture
def overrides(spark):
    return spark.createDataFrame(
        [("lead", 78.0), ("fixed", 78.0), ("fol", 100.0)], "subject_id string, start_weight double"
    )


def test_baselines_and_coverage(spark, overrides):
    daily = spark.createDataFrame(
        [
            ("tie", D(2025, 7, 23), 101.0, None),
            ("tie", D(2025, 7, 25), 99.0, None),
            ("far", D(2025, 1, 10), 90.0, None),
            ("fixed", D(2025, 7, 24), 80.0, None),
            ("fixed", D(2025, 12, 31), 75.0, None),
            ("gap", D(2025, 7, 24), None, None),
            ("gap", D(2025, 7, 26), 70.0, None),
            ("gap", D(2025, 7, 27), None, None),
            ("blank", D(2025, 7, 24), None, None),
        ],
        DAILY,
    )
    base = {r.subject_id: r.start_weight for r in goals.resolve_baselines(daily, overrides).collect()}
    assert base == {"tie": 101.0, "far": 90.0, "fixed": 78.0, "gap": 70.0, "lead": 78.0, "fol": 100.0}
    latest = {r.subject_id: r.weight for r in series.latest_reading(daily).collect()}
    assert latest == {"tie": 99.0, "far": 90.0, "fixed": 75.0, "gap": 70.0}
    subjects = spark.createDataFrame(
        [(s,) for s in ["tie", "far", "fixed", "gap", "blank", "empty"]], "subject_id string"
    )
    with_data = goals.resolve_baselines(daily, overrides).join(
        daily.select("subject_id").distinct(), "subject_id", "left_semi"
    )
    cov = {r.subject_id: (r.status, r.first_date) for r in reports.subject_coverage(subjects, daily, with_data).collect()}
    assert cov["blank"] == ("no_baseline", D(2025, 7, 24))
    assert cov["empty"] == ("no_data", None)
    assert cov["tie"][0] == cov["far"][0] == cov["fixed"][0] == cov["gap"][0] == "ok"
    assert cov[None] == ("ok", D(2025, 1, 10))


def test_goal_line_and_progress(spark, lead_daily, overrides):
    base = overrides.filter("subject_id = 'lead'")
    goal = {r.point_no: r.value for r in goals.goal_trajectory(base).collect()}
    assert len(goal) == 155
    assert goal[0] == 78.0
    assert goal[1] == pytest.approx(77.961560, abs=1e-6)
    assert goal[154] == pytest.approx(72.080231, abs=1e-6)
    p = goals.progress_stats(lead_daily, base).first()
    assert p.loss == pytest.approx(1.7)
    assert p.pct_of_goal == pytest.approx(28.717338, abs=1e-6)
    assert p.loss_label == "1.7 kg (28.7% of goal)"


def _brute_lowess(x, y, frac=0.3):
    n = len(x)
    k = min(n, max(2, math.floor(frac * n + 1e-10)))
    out = []
    for i in range(n):
        d = x - x[i]
        h = np.sort(np.abs(d))[k - 1]
        u = np.abs(d) / h
        w = np.where(u < 1, (1 - u**3) ** 3, 0.0)
        if (w > 1e-12).sum() < 2:
            out.append(y[i])
            continue
        s0, s1, s2 = w.sum(), (w * d).sum(), (w * d * d).sum()
        t0, t1 = (w * y).sum(), (w * d * y).sum()
        out.append((s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1))
    return out


def test_interpolation_and_aligned_ranges(spark, lead_daily, overrides):
    base = overrides.filter("subject_id in ('lead', 'fol')")
    curve = goals.goal_trajectory(base).select("subject_id", "date", "value")
    probes = spark.createDataFrame(
        [("lead", D(2025, 7, 1)), ("lead", D(2025, 8, 13)), ("lead", D(2026, 1, 5))],
        "subject_id string, date date",
    )
    got = {r.date: r.value for r in series.interpolate_at(curve, probes).collect()}
    assert got[D(2025, 7, 1)] == 78.0
    assert got[D(2025, 8, 13)] == pytest.approx(77.231199, abs=1e-6)
    assert got[D(2026, 1, 5)] == pytest.approx(72.080231, abs=1e-6)
    observed = lead_daily.select("subject_id", "date", F.col("weight").alias("value"))
    mid = series.interpolate_at(observed, spark.createDataFrame([("lead", day(3))], "subject_id string, date date"))
    assert mid.first().value == pytest.approx(77.85)
    pairs = spark.createDataFrame([("lead", "fol"), ("lead", "fol")], "lead_id string, follower_id string")
    r = reports.aligned_ranges(pairs, lead_daily, base, D(2025, 7, 24), D(2025, 8, 13)).collect()
    assert len(r) == 1
    assert (r[0].lead_min, r[0].lead_max) == (pytest.approx(75.3), pytest.approx(79.1))
    assert r[0].follower_min == pytest.approx(96.538462, abs=1e-6)
    assert r[0].follower_max == pytest.approx(101.410256, abs=1e-6)
    after = reports.aligned_ranges(pairs, lead_daily, base, D(2026, 1, 1), D(2026, 2, 1)).first()
    assert (after.lead_min, after.lead_max) == (pytest.approx(71.080231, abs=1e-6), pytest.approx(73.080231, abs=1e-6))
    assert (after.follower_min, after.follower_max) == (
        pytest.approx(91.128502, abs=1e-6), pytest.approx(93.692604, abs=1e-6)
    )


def test_competition_rank_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, size=400)] + [None, None]
    df = spark.createDataFrame([(f"s{i}", v) for i, v in enumerate(vals)], "subject_id string, v double")
    got = {r.subject_id: r.rank for r in ranking.competition_rank(df, "v", partitions=7).collect()}
    for i, v in enumerate(vals):
        want = None if v is None else 1 + sum(1 for w in vals if w is not None and w > v)
        assert got[f"s{i}"] == want


def test_standings_and_head_to_head(spark):
    progress = spark.createDataFrame(
        [("a", 50.0), ("b", 50.0000001), ("c", 20.0), ("d", None)],
        "subject_id string, pct_of_goal double",
    )
    ranks = {r.subject_id: r.rank for r in reports.challenge_standings(progress).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}
    pairs = spark.createDataFrame(
        [("a", "b"), ("a", "c"), ("c", "a"), ("a", "d"), ("a", "zz"), ("a", "c")],
        "lead_id string, follower_id string",
    )
    got = {(r.lead_id, r.follower_id): r.leader for r in reports.pair_head_to_head(pairs, progress).collect()}
    assert got == {("a", "b"): "tie", ("a", "c"): "lead", ("c", "a"): "follower", ("a", "d"): None, ("a", "zz"): None}


def test_cohort_quantiles_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = sorted(float(v) for v in rng.normal(40, 25, size=3000))
    progress = spark.createDataFrame([(f"s{i}", v) for i, v in enumerate(vals)], "subject_id string, pct_of_goal double")
    n = len(vals)
    for r in reports.cohort_progress_quantiles(progress).collect():
        assert r.n_values == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_number_within_matches_row_number_on_a_hot_group(spark):
    from pyspark.sql import Window

    rng = np.random.default_rng(5)
    # One group holds most rows, so it spans several range partitions.
    rows = [("hot", D(2025, 7, 24), int(s)) for s in rng.permutation(3000)]
    rows += [(f"s{i % 7}", D(2025, 7, 24 + i % 3), 10_000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, "subject_id string, date date, arrival_seq long")
    got = ranking.number_within(df, ["subject_id", "date"], "arrival_seq", "n", partitions=9)
    want = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("subject_id", "date").orderBy("arrival_seq"))
    )
    assert sorted(map(tuple, got.select("arrival_seq", "n").collect())) == sorted(
        map(tuple, want.select("arrival_seq", "n").collect())
    )


def test_progress_from_daily_equals_progress_stats(spark, overrides):
    from .support import canonical, diff_rows

    rng = np.random.default_rng(8)
    rows = []
    for s in range(12):
        for x in sorted(rng.choice(400, size=25, replace=False)):
            w = None if rng.random() < 0.1 else float(80 + s - 0.02 * x + rng.normal(0, 0.5))
            rows.append((f"s{s}", D(2025, 5, 1) + dt.timedelta(days=int(x)), w, None))
    rows.append(("nan", D(2025, 7, 24), math.nan, None))
    rows.append(("nan", D(2025, 7, 20), 90.0, None))
    daily = spark.createDataFrame(rows, DAILY)
    ovr = overrides.unionByName(spark.createDataFrame([("s3", 85.0)], "subject_id string, start_weight double"))
    want = goals.progress_stats(daily, goals.resolve_baselines(daily, ovr))
    got = goals.progress_from_daily(daily, ovr)
    assert not diff_rows(canonical(got.collect()), canonical(want.collect()))


def test_weekly_progress(spark, overrides):
    rows = [
        ("lead", D(2025, 7, 21), 79.0, None),  # before the start: left out
        ("lead", D(2025, 7, 24), 78.0, None),  # Thursday of the week of 07-21
        ("lead", D(2025, 7, 26), 77.6, None),
        ("lead", D(2025, 7, 28), 77.5, None),  # Monday
        ("lead", D(2025, 7, 30), None, None),
        ("lead", D(2025, 8, 12), 77.0, None),  # a week later with a gap week between
        ("solo", D(2025, 7, 25), 60.0, None),
    ]
    daily = spark.createDataFrame(rows, DAILY)
    base = overrides.filter("subject_id = 'lead'")
    got = {(r.subject_id, r.week_start): r for r in reports.weekly_progress(daily, base).collect()}
    first = got[("lead", D(2025, 7, 21))]
    assert (first.days, first.mean_weight, first.change) == (2, pytest.approx(77.8), None)
    assert first.goal_weight == pytest.approx(78 * (1 - 0.015 * 3 / 30.437))
    second = got[("lead", D(2025, 7, 28))]
    assert (second.days, second.change) == (1, pytest.approx(77.5 - 77.8))
    assert got[("lead", D(2025, 8, 11))].change is None
    assert got[("solo", D(2025, 7, 21))].goal_weight is None
    assert len(got) == 4
