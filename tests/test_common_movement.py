"""The activity index against a plain decomposition, and series landed twice (made-up series)."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from builders import OBS_SCHEMA, catalog
from macrolens.operators.activity import activity_index

MONTHS = [date(2010 + k // 12, k % 12 + 1, 1) for k in range(96)]


def table(spark, series, column):
    """Observations with the given ``value`` or ``yoy_pct``; NaN is a missing one."""
    rows = []
    for name, values in series.items():
        for day, x in zip(MONTHS, values):
            x = None if np.isnan(x) else float(x)
            rows.append((name, day, x if column == "value" else 1.0, x if column == "yoy_pct" else None, name))
    return spark.createDataFrame(rows, OBS_SCHEMA)


@pytest.mark.parametrize("sign", [1, -1])
def test_activity_is_the_common_movement(spark, sign):
    rng = np.random.default_rng(21)
    cycle = sign * np.sin(np.arange(96) / 7)
    series = {f"S{k:02d}": (1 if k < 9 else -1) * cycle * (k + 1) + rng.normal(size=96) * (k + 1) / 2 + k for k in range(15)}
    series = {s: np.where((rng.random(96) < 0.2) | (np.arange(96) < 3), np.nan, x) for s, x in series.items()}
    ignored = {"FLAT": np.full(96, 3.0), "ONCE": np.where(np.arange(96) == 0, 1.0, np.nan), "NONE": np.full(96, np.nan)}
    # Series from S09 on fall when the economy grows.
    listed = [(s, s, s, "%", None, None, s >= "S09", k) for k, s in enumerate(series) if s != "S00"]

    x = np.array(list(series.values()))
    x = np.nan_to_num((x - np.nanmean(x, axis=1, keepdims=True)) / np.nanstd(x, axis=1, keepdims=True, ddof=1))[:, 3:]
    expected = np.linalg.svd(x)[2][0] * np.sqrt(93)
    expected *= np.sign(np.where(np.arange(15) < 9, 1, -1) @ x @ expected)
    found = activity_index(table(spark, series | ignored, "yoy_pct"), catalog(spark, listed)).orderBy("month").collect()
    assert [r.month for r in found] == MONTHS[3:]
    assert [r.n_series for r in found] == list((~np.isnan(np.array(list(series.values()))[:, 3:])).sum(axis=0))
    assert np.allclose([r.activity for r in found], expected, atol=1e-8)
    assert np.corrcoef(expected, cycle[3:])[0, 1] > 0.9


def test_no_series_have_no_activity(spark):
    assert activity_index(table(spark, {}, "yoy_pct"), catalog(spark)).collect() == []
