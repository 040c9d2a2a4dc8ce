"""Worked results for competing pairs.  All subjects and weights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from trendmark.challenge import DEFAULT_CHALLENGE
from trendmark.functions import normal_cdf
from trendmark.operators import duels, goals, reports
from trendmark.plans import charts
from trendmark.sources import schemas

START = DEFAULT_CHALLENGE.start
PAIRS = "lead_id string, follower_id string"


def _day(x):
    return START + dt.timedelta(days=x)


def _daily(spark, rows):
    return spark.createDataFrame([(s, _day(x), w, None) for s, x, w in rows], schemas.DAILY)


def _overrides(spark, **weights):
    return spark.createDataFrame(list(weights.items()), schemas.START_OVERRIDES)


def test_the_lead_changes_hands(spark):
    daily = _daily(spark, [
        ("a", -9, 99.0), ("a", 10, 98.0), ("a", 30, 97.0), ("a", 40, 96.0), ("a", 155, 50.0),
        ("b", 5, 99.5), ("b", 10, 97.0), ("b", 50, 90.0), ("zero", 1, 80.0),
    ])
    base = goals.resolve_baselines(daily, _overrides(spark, a=100.0, b=100.0, zero=0.0, unseen=90.0))
    pairs = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a"), ("a", "zero"), ("unseen", "nobody"), ("a", "a")], PAIRS)
    found = {(r.lead_id, r.follower_id): tuple(r[2:]) for r in duels.duel_history(pairs, daily, base).collect()}
    # Days 5 to 9 a, 10 to 29 b, 30 to 39 tied, 40 to 49 a, then b to day 154.
    assert found == {
        ("a", "b"): (15, 125, 10, 3, _day(50)),
        ("b", "a"): (125, 15, 10, 3, _day(50)),
        ("a", "zero"): (0, 0, 0, 0, None),
        ("unseen", "nobody"): (0, 0, 0, 0, None),
        ("a", "a"): (0, 0, 155, 0, None),
    }


def test_chances_follow_from_both_lines(spark):
    rng, cutoff, weights = random.Random(4), _day(99), {}
    for name, slope in (("a", -0.02), ("b", -0.018), ("c", 0.01)):
        weights[name] = [(x, 90 + slope * x + rng.gauss(0, 0.8)) for x in range(0, 100, 3)]
    rows = [(s, x, w) for s, points in weights.items() for x, w in points]
    late = [("a", 100, 10.0), ("few", 1, 80.0), ("few", 2, 80.0), ("few", 120, 80.0)]
    bases = {"a": 91.0, "b": 90.0, "c": 90.0}
    pairs = [("a", "b"), ("b", "a"), ("a", "c"), ("a", "few"), ("a", "nobody"), ("a", "b")]
    found = duels.win_chances(
        spark.createDataFrame(pairs, PAIRS), _daily(spark, rows + late), _overrides(spark, **bases), cutoff
    ).collect()
    assert len(found) == 5

    def final(name):
        xs, ys = zip(*((x, w / bases[name]) for x, w in weights[name]))
        slope, intercept = statistics.linear_regression(xs, ys)
        n, mid = len(xs), statistics.fmean(xs)
        s2 = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys)) / (n - 2)
        return intercept + slope * 154, s2 * (1 + 1 / n + (154 - mid) ** 2 / sum((x - mid) ** 2 for x in xs))

    for r in found:
        if r.follower_id in bases:
            (m, v), (m2, v2) = final(r.lead_id), final(r.follower_id)
            assert r.lead_pct == pytest.approx(100 * (1 - m) / (0.015 * 154 / 30.437))
            assert r.lead_chance == pytest.approx(statistics.NormalDist(m, math.sqrt(v + v2)).cdf(m2), abs=1e-6)
        else:
            assert r.follower_pct is None and r.lead_chance is None and r.lead_pct is not None
    both_ways = {(r.lead_id, r.follower_id): r.lead_chance for r in found}
    assert both_ways["a", "b"] + both_ways["b", "a"] == pytest.approx(1)


def test_normal_probabilities(spark):
    zs = [-9.0, -3.0, -0.5, 0.0, 1e-9, 0.7, 2.5, 40.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    for r in df.select("z", normal_cdf(df.z).alias("p")).collect():
        assert r.p == pytest.approx(statistics.NormalDist().cdf(r.z), abs=1e-7)


def test_neighbours_by_progress_meet_next(spark):
    progress = [(f"s{i:03}", float(i // 3)) for i in range(101)] + [("busy", 500.0), ("rival", 400.0), ("none", None)]
    pairs = spark.createDataFrame([("busy", "rival")], PAIRS)
    found = duels.next_pairs(pairs, spark.createDataFrame(progress, "subject_id string, pct_of_goal double")).collect()
    order = sorted((p for p in progress[:101]), key=lambda p: (-p[1], p[0]))
    assert {tuple(r) for r in found} == {(a, b, p, q) for (a, p), (b, q) in zip(order[::2], order[1::2])}
    assert duels.next_pairs(pairs, spark.createDataFrame(progress[:1], "subject_id string, pct_of_goal double")).count() == 0


def test_goals_of_a_pair_have_equal_heights(spark, tmp_path):
    daily = _daily(spark, [("a", 0, 100.0), ("a", 9, 99.0), ("b", 3, 60.0), ("c", 3, 70.0)])
    base = goals.resolve_baselines(daily, _overrides(spark))
    pairs = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c"), ("a", "nobody")], PAIRS)
    lo, hi = _day(0), _day(20)
    no_trend = spark.createDataFrame([], "subject_id string, point_no int, date date, value double")
    ranges = reports.aligned_ranges(pairs, daily, base, lo, hi)
    points = charts.pair_charts(ranges, reports.series_table(daily, base, no_trend), lo, hi)
    charts.write_pair_charts(points, str(tmp_path / "charts"), 10_000_000)  # many buckets
    one = charts.read_pair_charts(spark, str(tmp_path / "charts"), ("a", "b"))
    assert len(one.inputFiles()) > 0 and "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().toString()
    rows = one.collect()
    heights = {side: {r.date: r.height for r in rows if r.side == side and r.series == "goal"} for side in ("lead", "follower")}
    assert len(heights["lead"]) == 21 and heights["lead"] == pytest.approx(heights["follower"])
    seen = {(r.side, r.point_no, r.value) for r in rows if r.series == "observed"}
    assert seen == {("lead", 0, 100.0), ("lead", 1, 99.0), ("follower", 0, 60.0)}
    assert charts.read_pair_charts(spark, str(tmp_path / "charts")).count() == 2 * len(rows)
