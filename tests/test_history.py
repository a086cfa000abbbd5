"""Turning points, trend breaks and seasonal adjustment against exhaustive search and planted parts (made-up series)."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from builders import obs, union
from macrolens.operators.breaks import cut_series, trend_breaks
from macrolens.operators.cycles import find_turning_points, turning_points
from macrolens.operators.seasonal import decompose, seasonal_adjustment, smoother


def _all_turns(months, values, phase, cycle):
    """The best valid set among all sets of places, peaks and troughs in turn."""
    n, found = len(values), []
    for size in range(n):
        for places in combinations(range(n), size):
            for first_is_peak in (False, True) if size else (False,):
                kinds = [first_is_peak ^ (k % 2 == 1) for k in range(size)]
                stops = [0, *places, n - 1]
                apart = all(months[b] - months[a] >= phase for a, b in zip(stops, stops[1:])) if size else True
                apart = apart and all(months[c] - months[a] >= cycle for a, c in zip(places, places[2:]))
                if apart and all(values[j] == (max if p else min)(values[a : b + 1]) for j, p, a, b in zip(places, kinds, stops, stops[2:])):
                    way = sum(abs(values[b] - values[a]) for a, b in zip(stops, stops[1:]))
                    found.append((way, -size, places, tuple(kinds)))
    _, _, places, kinds = max(found)
    return list(zip(places, kinds))


def test_turning_points_equal_exhaustive_search():
    rng = np.random.default_rng(1)
    for trial in range(150):
        n = int(rng.integers(1, 12))
        months = np.cumsum(rng.integers(1, 3, n))
        values = rng.integers(0, 6, n).astype(float)
        phase, cycle = int(rng.integers(1, 4)), int(rng.integers(1, 8))
        found = find_turning_points(months, values, phase, cycle)
        assert found == _all_turns(months.tolist(), values.tolist(), phase, cycle), (months, values, phase, cycle)
        assert find_turning_points(months, -values, phase, cycle) == [(j, not peak) for j, peak in found]


def test_planted_cycles_are_dated_and_blips_are_not(spark):
    values = [10 * np.cos(2 * np.pi * k / 48) for k in range(145)]
    values[60] += 30  # one wild month cannot start a phase of its own
    values[61] -= 30
    table = union(obs(spark, "CYCLE", date(2000, 1, 1), [10 * np.cos(2 * np.pi * k / 48) for k in range(145)]), obs(spark, "LINE", date(2000, 1, 1), list(range(99))), obs(spark, "ONE", date(2000, 1, 1), [1.0]))
    found = [(r.series_id, r.month, r.kind) for r in turning_points(table).orderBy("month").collect()]
    assert found == [("CYCLE", date(2000 + y, 1, 1), k) for y, k in ((2, "trough"), (4, "peak"), (6, "trough"), (8, "peak"), (10, "trough"))]
    months = np.arange(145)
    assert all(b - a >= 5 for (a, _), (b, _) in zip(*(lambda t: (t, t[1:]))(find_turning_points(months, np.array(values), 5, 15))))


def _all_cuts(y, least, penalty):
    n, x = len(y), np.arange(len(y))

    def residuals(a, b):
        return float(((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2).sum())

    each = penalty * np.log(n) * residuals(0, n) / (n - 2)
    options = [[0, *c] for k in range(n // least) for c in combinations(range(least, n - least + 1), k)]
    options = [c for c in options if all(b - a >= least for a, b in zip(c, [*c[1:], n]))]
    return min(options, key=lambda c: sum(residuals(a, b) + each for a, b in zip(c, [*c[1:], n])))


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(2)
    for trial in range(60):
        n = int(rng.integers(8, 26))
        y = rng.normal(size=n) + 4 * np.abs(np.arange(n) - rng.integers(0, n)) * (trial % 3)
        least, penalty = int(rng.integers(3, 6)), float(rng.choice([0.1, 0.5, 1.5]))
        assert cut_series(y, least, penalty) == _all_cuts(y, least, penalty)
        assert cut_series(1000 - y, least, penalty) == cut_series(y, least, penalty)


def test_trends_break_where_they_turn(spark):
    up_and_down = [float(k if k < 40 else 80 - k) + 0.1 * (k % 3) for k in range(90)]
    table = union(obs(spark, "TURN", date(2000, 1, 1), [*up_and_down, None]), obs(spark, "LINE", date(2000, 1, 1), [0.1 * k for k in range(50)]), obs(spark, "SHORT", date(2000, 1, 1), [1, 9]), obs(spark, "NONE", date(2000, 1, 1), [None]))
    found = {(r.series_id, r.start_date): (r.n_values, r.direction, r.slope) for r in trend_breaks(table).collect()}
    assert [(s, d, n[:2]) for (s, d), n in sorted(found.items())] == [
        ("LINE", date(2000, 1, 1), (50, "up")), ("SHORT", date(2000, 1, 1), (2, "flat")),
        ("TURN", date(2000, 1, 1), (41, "up")), ("TURN", date(2003, 6, 1), (49, "down")),
    ]
    assert found["LINE", date(2000, 1, 1)][2] == pytest.approx(0.1)


def test_smoothers_keep_straight_lines():
    for n, span, beyond in ((7, 7, 1), (30, 7, 1), (10, 23, 0), (100, 23, 0)):
        assert smoother(n, span, beyond) @ (3 + 2.0 * np.arange(n)) == pytest.approx(3 + 2.0 * np.arange(-beyond, n + beyond))


def test_local_regressions_keep_only_nearby_weights():
    assert smoother(900, 23).weights.size == 900 * 23


def test_planted_seasons_are_removed(spark):
    season = np.array([5, 3, 1, 0, -2, -4, -5, -3, 0, 1, 2, 2.0])
    line = 100 + 0.5 * np.arange(120)
    values = list(line + np.tile(season, 10))
    gaps = [None if k % 5 == 3 else v for k, v in enumerate(values)]
    table = union(*(obs(spark, s, date(2000, 1, 1), v) for s, v in {"FULL": values, "GAPS": gaps, "SHORT": values[:83], "QUARTERS": [v if k % 3 == 0 else None for k, v in enumerate(values)]}.items()))
    rows = seasonal_adjustment(table).orderBy("month").collect()
    assert {s: sum(r.series_id == s for r in rows) for s in ("FULL", "GAPS", "SHORT", "QUARTERS")} == {"FULL": 120, "GAPS": 96, "SHORT": 0, "QUARTERS": 0}
    assert [r.adjusted for r in rows if r.series_id == "FULL"] == pytest.approx(line, abs=1e-6)
    assert all(r.trend + r.seasonal + r.remainder == pytest.approx(r.value) and r.adjusted == r.value - r.seasonal for r in rows)
    noise = np.random.default_rng(3).normal(size=130)
    for one, two in zip(decompose(noise), decompose(noise + 50)):
        assert np.ptp(two - one) < 1e-9  # a constant moves the trend alone
