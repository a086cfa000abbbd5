from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import obs, union
from macrolens.functions.numeric import compensated_mean, round_even, slope_p_value
from macrolens.operators import summary

VALUES_14 = [200 + 2 * i for i in range(14)]


def _summary(spark, df, years):
    return {r["series_id"]: r for r in summary.summary_stats(df, years).collect()}


def test_summary_monthly_five_years(spark):
    s = _summary(spark, obs(spark, "M", date(2020, 1, 1), VALUES_14), 5)["M"]
    assert s["current"] == 226 and s["current_label"] == "Feb 2021"
    assert s["prev_month"] == 224 and s["mom_change"] == 2
    assert s["prev_year"] == 202 and s["yoy_change"] == 24
    assert s["period_min"] == 200 and s["period_max"] == 226 and s["period_mean"] == 213
    assert s["trend_direction"] == "up" and s["trend_slope"] == 2 and s["trend_r_squared"] == 1
    assert s["trend_pct_change"] == 4.63


def test_summary_one_year_window(spark):
    s = _summary(spark, obs(spark, "M", date(2020, 1, 1), VALUES_14), 1)["M"]
    assert s["prev_year"] == 202 and s["yoy_change"] == 24
    assert s["period_min"] == 202 and s["period_mean"] == 214


def test_summary_quarterly_one_year(spark):
    s = _summary(spark, obs(spark, "Q", date(2018, 1, 1), VALUES_14, months=3), 1)["Q"]
    assert s["current_label"] == "Apr 2021"
    assert s["prev_year"] is None and s["yoy_change"] is None
    assert s["period_min"] == 218 and s["period_mean"] == 222
    assert s["trend_direction"] == "up" and s["trend_slope"] == 2


TREND_CASES = [
    ([1, 2, 3, 4, 5, 6], "up", 1.0, 1.0, 0.0, 500.0),
    ([6, 5, 4, 3, 2, 1], "down", -1.0, 1.0, 0.0, -83.33),
    ([1, 3, 2, 4, 3, 5], "up", 0.6286, 0.691, 0.0402, 400.0),
    ([1, 3, 2, 5, 2, 5], "flat", 0.5714, 0.408, 0.1721, 400.0),
    ([1, 2, 4], "flat", 1.5, 0.964, 0.1210, 300.0),
    ([-6, -5, -4, -3, -2, -1], "up", 1.0, 1.0, 0.0, 83.33),
    ([0, 1, 2, 3, 4, 5], "up", 1.0, 1.0, 0.0, None),
    ([5, 5, 5], "flat", 0.0, 0.0, 1.0, 0.0),
]


@pytest.mark.parametrize("values,direction,slope,r2,p,pct", TREND_CASES)
def test_trend_cases(spark, values, direction, slope, r2, p, pct):
    df = obs(spark, "S", date(2020, 1, 1), values)
    t = summary.detect_trend(df).collect()[0]
    fit = summary.trend_fit(df).collect()[0]
    assert t["direction"] == direction
    assert t["slope"] == slope and t["r_squared"] == r2
    assert t["pct_change"] == pct
    assert fit["p_value"] == pytest.approx(p, abs=6e-5)


def test_too_short_and_all_missing(spark):
    df = union(obs(spark, "S", date(2020, 1, 1), [1, 9]), obs(spark, "N", date(2020, 1, 1), [None, None]))
    fit = {r["series_id"]: r for r in summary.trend_fit(df).collect()}
    assert fit["S"]["n_points"] == 2 and fit["S"]["slope"] is None and fit["S"]["p_value"] is None
    assert fit["N"]["n_points"] == 0
    t = {r["series_id"]: r for r in summary.detect_trend(df).collect()}
    assert t["S"]["direction"] == "flat" and (t["S"]["slope"], t["S"]["r_squared"], t["S"]["pct_change"]) == (0, 0, 0)


def test_trend_uses_newest_points_only(spark):
    df = obs(spark, "S", date(2020, 1, 1), [100, 50, 1, 2, 3, 4, 5, 6])
    t = summary.detect_trend(df).collect()[0]
    assert t["direction"] == "up" and t["slope"] == 1


def test_negation_swaps_direction(spark):
    vals = [1, 3, 2, 4, 3, 5, 7]
    up = summary.detect_trend(obs(spark, "S", date(2020, 1, 1), vals)).collect()[0]
    down = summary.detect_trend(obs(spark, "S", date(2020, 1, 1), [-v for v in vals])).collect()[0]
    assert (up["direction"], down["direction"]) == ("up", "down")
    assert up["slope"] == -down["slope"] and up["r_squared"] == down["r_squared"]


def _t_pvalue(n: int, r2: float) -> float:
    """Two-sided p of the slope by numerical integration of Student's t density."""
    nu = n - 2
    if r2 >= 1:
        return 0.0
    t = math.sqrt(r2 * nu / (1 - r2))
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    steps = 20000
    hi = t
    h = hi / steps
    area = sum((1 + ((i + 0.5) * h) ** 2 / nu) ** (-(nu + 1) / 2) for i in range(steps)) * h * c
    return 1 - 2 * area


@pytest.mark.parametrize("n", [3, 4, 5, 6, 7, 10, 11, 20])
@pytest.mark.parametrize("r2", [0.05, 0.3, 0.6, 0.9, 0.99])
def test_p_value_series_matches_integration(spark, n, r2):
    got = spark.range(1).select(slope_p_value(F.lit(n), F.lit(r2)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(_t_pvalue(n, r2), abs=1e-6)


@pytest.mark.parametrize("n,threshold", [(3, 0.975528258), (4, 0.81), (5, 0.648642802), (6, 0.531877433), (10, 0.301792929), (11, 0.271862512)])
def test_significance_thresholds(spark, n, threshold):
    got = spark.range(1).select(slope_p_value(F.lit(n), F.lit(threshold)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(0.10, abs=1e-8)


def test_round_even_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (-1e-9,), (None,)], "x double")
    got = [r["r"] for r in df.select(round_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 1.0, 2.68, 0.0, None]
    assert math.copysign(1.0, got[3]) == 1.0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)), min_size=1, max_size=40))
def test_compensated_mean_is_correctly_rounded(spark, xs):
    got = spark.createDataFrame([(xs,)], "xs array<double>").select(compensated_mean(F.col("xs")).alias("m")).collect()[0]["m"]
    exact = float(sum(Fraction(x) for x in xs) / len(xs))
    assert got == exact


def test_latest_value_and_coverage_skip_nulls(spark):
    df = obs(spark, "S", date(2020, 1, 1), [1, 2, None])
    lv = summary.latest_value(df).collect()[0]
    assert (lv["latest_value"], lv["latest_date"]) == (2.0, date(2020, 2, 1))
    cov = summary.series_coverage(df).collect()[0]
    assert (cov["n_rows"], cov["n_values"], cov["last_date"]) == (3, 2, date(2020, 3, 1))


def test_rolling_trend_history_early_rows_flat(spark):
    df = obs(spark, "S", date(2020, 1, 1), [1, 2, 3, 4, 5, 6, 7])
    rows = {r["date"]: r for r in summary.rolling_trend_history(df).collect()}
    assert rows[date(2020, 2, 1)]["direction"] == "flat" and rows[date(2020, 2, 1)]["slope"] == 0
    assert rows[date(2020, 7, 1)]["direction"] == "up"
