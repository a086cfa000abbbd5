"""Seasonal adjustment: each monthly series as trend, season and rest.

The decomposition is STL, seasonal-trend decomposition by local regression (Cleveland
et al., 1990).  A local regression is linear in the values near each month, so for a given
number of months and span it is one table of weights; series of equal length share it
within a task.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators.panel import resample_monthly

PERIOD = 12
SEASON_SPAN, TREND_SPAN, LOW_PASS_SPAN = 7, 23, 13
PASSES = 5
# Shorter series have too few years to tell a season from chance.
MIN_MONTHS = 84


class Smoother(NamedTuple):
    """A local regression: for each place, the places near it and their weights."""

    near: np.ndarray
    weights: np.ndarray

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.weights, values[self.near])


@lru_cache(maxsize=64)
def smoother(n: int, span: int, beyond: int = 0) -> Smoother:
    """Local linear regression over ``n`` places, carried on by ``beyond`` places at both ends."""
    at = np.arange(-beyond, n + beyond)[:, None]
    near = np.clip(at - span // 2, 0, max(n - span, 0)) + np.arange(min(span, n))
    apart = np.abs(near - at)
    reach = apart.max(axis=1, keepdims=True) + max(span - n, 0) // 2
    weights = np.where(apart < reach, (1 - (apart / reach) ** 3) ** 3, 0.0)
    weights /= weights.sum(axis=1, keepdims=True)
    off = near - (weights * near).sum(axis=1, keepdims=True)
    spread = (weights * off**2).sum(axis=1, keepdims=True)
    return Smoother(near, weights * (1 + (at - near + off) * off / spread))


def decompose(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a series without gaps, of at least two periods."""
    n = len(y)
    trend = np.zeros(n)
    for _ in range(PASSES):
        cycle = np.zeros(n + 2 * PERIOD)
        for month in range(PERIOD):
            years = (y - trend)[month::PERIOD]
            cycle[month::PERIOD] = smoother(len(years), SEASON_SPAN, 1) @ years
        low = cycle
        for width in (PERIOD, PERIOD, 3):
            low = np.convolve(low, np.full(width, 1 / width), "valid")
        season = cycle[PERIOD:-PERIOD] - smoother(n, LOW_PASS_SPAN) @ low
        trend = smoother(n, TREND_SPAN) @ (y - season)
    return trend, season


def seasonal_adjustment(obs: DataFrame) -> DataFrame:
    """Trend, season, rest and adjusted value of every month with a value.

    ``value`` is the sum of ``trend``, ``seasonal`` and ``remainder``; ``adjusted`` is
    ``value`` without ``seasonal``.  Series of fewer than 84 months, or with values in at
    most half of them, have no rows.  Months between are filled on a straight line for the
    decomposition only.
    """

    def adjust(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype({"series_id": object}).sort_values("month", ignore_index=True)
        place = pdf["month"].map(lambda m: 12 * m.year + m.month).to_numpy()
        place = place - place[0]
        months = int(place[-1]) + 1
        if months < MIN_MONTHS or 2 * len(pdf) <= months:
            pdf = pdf.iloc[:0]
            place = place[:0]
            trend = season = np.zeros(0)
        else:
            value = pdf["value"].to_numpy()
            # Around its mean, so that a high level costs no precision.
            trend, season = (part[place] for part in decompose(np.interp(np.arange(months), place, value - value.mean())))
            trend = trend + value.mean()
        out = pdf.assign(trend=trend, seasonal=season, remainder=pdf["value"] - trend - season, adjusted=pdf["value"] - season)
        return out[["series_id", "month", "value", "trend", "seasonal", "remainder", "adjusted"]]

    monthly = resample_monthly(obs).where(F.col("value").isNotNull())
    schema = "series_id string, month date, value double, trend double, seasonal double, remainder double, adjusted double"
    return monthly.groupBy("series_id").applyInPandas(adjust, schema)
