"""Forecasts, their backtest, leading indicators and alerts (made-up series)."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from builders import OBS_SCHEMA, T0, catalog, daily, landing, obs, raw, union
from macrolens.operators.alerts import RULE_SCHEMA, threshold_alerts
from macrolens.operators.forecast import forecast_backtest, forecast_series
from macrolens.operators.leads import leading_indicators


def test_forecast_beats_naive_on_held_out_trend(spark):
    rnd = random.Random(3)
    values = [100 + 2.5 * i + rnd.gauss(0, 1.0) for i in range(30)]
    train, test = values[:24], values[24:]
    df = obs(spark, "S", date(2020, 1, 1), train)
    fc = forecast_series(df, horizon=6, method="trend").orderBy("step").collect()
    assert [r["date"] for r in fc][:2] == [date(2022, 1, 1), date(2022, 2, 1)]
    err = sum(abs(r["forecast"] - y) for r, y in zip(fc, test)) / 6
    naive = sum(abs(train[-1] - y) for y in test) / 6
    assert err < naive / 2
    assert all(r["lower"] < r["forecast"] < r["upper"] for r in fc)


def test_forecast_dates_follow_the_series(spark):
    workdays = [date(2024, 1, 1) + timedelta(days=k) for k in range(19) if k % 7 < 5]  # ends on a Friday
    rows = [("D", d, float(k), None, "D") for k, d in enumerate(workdays)]
    df = union(
        obs(spark, "Q", date(2019, 1, 1), [1, 2, 3, 4, 5], months=3), obs(spark, "SHORT", date(2020, 1, 1), [1, 2]),
        spark.createDataFrame(rows, OBS_SCHEMA), daily(spark, "ALL", date(2024, 1, 1), list(range(20))),
    )
    fc = forecast_series(df, horizon=6).orderBy("step").collect()
    dates = {s: [r["date"] for r in fc if r["series_id"] == s] for s in {r["series_id"] for r in fc}}
    assert set(dates) == {"Q", "D", "ALL"}
    assert dates["Q"][:2] == [date(2020, 4, 1), date(2020, 7, 1)]
    assert dates["D"] == [date(2024, 1, d) for d in (22, 23, 24, 25, 26, 29)]
    assert dates["ALL"][:2] == [date(2024, 1, 21), date(2024, 1, 22)]
    assert [r["forecast"] for r in fc if r["series_id"] == "Q"] == pytest.approx([6, 7, 8, 9, 10, 11])


@pytest.mark.parametrize("method", ["trend", "drift"])
@pytest.mark.parametrize("window", [6, 24])
def test_intervals_hold_values_as_often_as_they_say(spark, method, window):
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(300, 84))
    values = 50 + np.arange(84) + noise if method == "trend" else 50 + np.cumsum(noise + 0.1, axis=1)
    rows = [(f"S{s}", date(2000 + k // 12, k % 12 + 1, 1), float(v), None, "") for s, series in enumerate(values) for k, v in enumerate(series)]
    found = forecast_backtest(spark.createDataFrame(rows, OBS_SCHEMA), window=window, level=0.9, method=method).collect()
    assert all(r.n_folds == 5 for r in found)
    assert np.mean([r.coverage for r in found]) == pytest.approx(0.9, abs=0.02)


def test_backtest_equals_forecasts_of_cut_series(spark):
    rng = np.random.default_rng(9)
    values = {"LONG": rng.normal(10, 3, 100), "SHORT": rng.normal(0, 1, 40), "FLAT": np.full(30, 2.0), "TINY": rng.normal(0, 1, 23)}
    series = {s: obs(spark, s, date(2000, 1, 1), list(v)) for s, v in values.items()}
    found = {r.series_id: r for r in forecast_backtest(union(*series.values())).collect()}
    assert {s: r.n_folds for s, r in found.items()} == {"LONG": 5, "SHORT": 2, "FLAT": 1}
    assert found["FLAT"].mae == pytest.approx(0) and found["FLAT"].coverage == 1
    errors, naive, inside = [], [], []
    for fold in (1, 2):
        v, cut = values["SHORT"], 40 - 12 * fold
        older = obs(spark, "SHORT", date(2000, 1, 1), list(v[:cut]))  # later values do not even exist
        for r in forecast_series(older, horizon=12, level=0.95).collect():
            actual = v[cut + r.step - 1]
            errors.append(abs(r.forecast - actual))
            naive.append(abs(v[cut + r.step - 13] - actual))
            inside.append(r.lower <= actual <= r.upper)
    row = found["SHORT"]
    assert (row.mae, row.naive_mae, row.coverage) == pytest.approx((np.mean(errors), np.mean(naive), np.mean(inside)))


def test_leads_equal_brute_force(spark):
    rng = np.random.default_rng(10)
    months = [date(2010 + k // 12, k % 12 + 1, 1) for k in range(60)]
    target = np.cumsum(rng.normal(size=60))
    changes = {"T": target, "AHEAD": np.roll(target, -4), "CONSTANT": np.full(60, 3.0), "NOISE": rng.normal(size=60), "t": target, "EMPTY": np.full(60, np.nan), "ONE": np.r_[1.0, np.full(59, np.nan)]}
    changes = {s: np.where(rng.random(60) < (0.15 if s not in ("ONE", "EMPTY") else 0), np.nan, v) for s, v in changes.items()}
    rows = [(s, d, 1.0, None if np.isnan(v) else float(v), s) for s, vs in changes.items() for d, v in zip(months, vs)]
    listed = catalog(spark, [(s, s, s, None, None, None, None, k) for k, s in enumerate(["NO DATA", "T", "AHEAD"])])
    found = {(r.series_id, r.lead): (r.n_months, r.r) for r in leading_indicators(spark.createDataFrame(rows, OBS_SCHEMA), listed, max_lead=6).collect()}
    assert len(found) == 6 * 7
    for (series, lead), (n, r) in found.items():
        x, y = changes[series][: 60 - lead], changes["T"][lead:]
        both = ~np.isnan(x) & ~np.isnan(y)
        assert n == both.sum()
        if n < 2 or series == "CONSTANT":
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], abs=6e-4)
    assert max(range(7), key=lambda lead: found["AHEAD", lead][1]) == 4


def test_alerts_equal_brute_force(spark):
    listed = catalog(spark, [(s, "n", s, "%", "c", None, None, i) for i, s in enumerate("ABCD")])
    later = T0 + timedelta(days=1)
    moves = {"A": (4.0, 6.0), "B": (8.0, 2.0), "E": (5.0, 5.0)}
    rows = [x for s, (old, new) in moves.items() for x in landing(s, [("2020-01-01", str(old))], T0) + landing(s, [("2020-01-01", "0"), ("2020-02-01", str(new))], later)]
    rows += landing("C", [("2020-01-01", "3")], T0) + landing("D", [("2020-01-01", "3")], T0) + landing("D", [("2020-01-01", "x")], later)
    directions = ["above", "below", "Above", "BELOW", None, "sideways"]
    rules = [(s, limit, d) for s in ["A", "B", "C", "D", "E", "NOWHERE"] + ["A"] * 30 for limit in (None, 2.0, 4.0, 5.0, 6.0, 8.0) for d in directions]
    table = spark.createDataFrame([(k, "ann", *r) for k, r in enumerate(rules)], RULE_SCHEMA)
    expected = {}
    for k, (s, limit, direction) in enumerate(rules):
        if s in moves and limit is not None:
            old, new = moves[s]
            if old <= limit < new and (direction or "above").lower() == "above":
                expected[k] = "above"
            if old >= limit > new and (direction or "below").lower() == "below":
                expected[k] = "below"
    assert {r.rule_id: r.crossed for r in threshold_alerts(raw(spark, rows), listed, table).collect()} == expected
