"""Trend breaks: the straight stretches that describe a series best.

Each series' history is one bounded group, cut by a dynamic programme inside a Spark
task.  A stretch costs the squared residuals of its own line plus a penalty; sums over
prefixes give that cost for any stretch at once, and ends that can no longer be best
are dropped on the way, so that long daily series stay cheap.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.numeric import slope_p_value
from macrolens.operators.summary import TREND_MIN_POINTS, direction_expr

MIN_LENGTH = 6
PENALTY = 3.0
# Costs that differ by less than this share of one line's cost are equal.
EQUAL = 1e-9


def cut_series(y: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """First places of the stretches of least total cost; of equal cuts the fewest, then the latest."""
    n = len(y)
    if n < 2 * min_length or n < 3:
        return [0] if n else []
    x = np.arange(n) - (n - 1) / 2
    # A line taken from the whole series changes no stretch's residuals and keeps sums small.
    rest = y - y.mean()
    rest = rest - x * (x @ rest) / (x @ x)
    whole = float(rest @ rest)
    if whole <= n * (EQUAL * np.abs(y).max()) ** 2:
        return [0]
    each = penalty * math.log(n) * whole / (n - 2)
    slack = EQUAL * whole
    total, moment, square = (np.concatenate(([0.0], np.cumsum(v))) for v in (rest, rest * x, rest * rest))

    def residuals(start: int, ends: np.ndarray) -> np.ndarray:
        size = (ends - start).astype(float)
        sums = total[ends] - total[start]
        slope = moment[ends] - moment[start] - ((start + ends - 1) / 2 - (n - 1) / 2) * sums
        spread = np.maximum(size * (size * size - 1) / 12, 1e-300)
        return np.maximum(square[ends] - square[start] - sums**2 / size - slope**2 / spread, 0)

    cost, stretches, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    useless_from = np.full(n + 1, -1)  # starts up to here have a better end than this one
    ends = np.zeros(0, int)
    for start in range(n - min_length, -1, -1):
        ends = ends[useless_from[ends] < start]
        if np.isfinite(cost[start + min_length]):
            ends = np.append(ends, start + min_length)
        onward = residuals(start, ends) + cost[ends]
        equal = np.flatnonzero(onward <= onward.min() + slack)
        best = equal[np.lexsort((-ends[equal], stretches[ends[equal]]))[0]]
        cost[start], stretches[start], following[start] = onward[best] + each, stretches[ends[best]] + 1, ends[best]
        worse = ends[onward > cost[start] + slack]
        useless_from[worse] = np.maximum(useless_from[worse], start - min_length)
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def line_through(y: np.ndarray) -> tuple[float, float]:
    """Slope and R² of a stretch's least-squares line; both are 0 for equal values."""
    if np.ptp(y) == 0:
        return 0.0, 0.0
    x, rest = np.arange(len(y)) - (len(y) - 1) / 2, y - y.mean()
    return float(x @ rest / (x @ x)), min(float((x @ rest) ** 2 / ((x @ x) * (rest @ rest))), 1.0)


def trend_breaks(obs: DataFrame, min_length: int = MIN_LENGTH, penalty: float = PENALTY) -> DataFrame:
    """The stretches of each series with their slope and direction.

    Stretches have at least ``min_length`` values; ``penalty`` says how much better the
    fit must get for another one.  Missing values are skipped.
    """

    def stretches(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", ignore_index=True)
        values = pdf["value"].to_numpy()
        starts = cut_series(values, min_length, penalty)
        ends = [*starts[1:], len(pdf)]
        lines = [line_through(values[a:b]) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "series_id": pdf["series_id"].iloc[0],
            "start_date": pdf["date"].to_numpy()[starts],
            "end_date": pdf["date"].to_numpy()[np.array(ends) - 1],
            "n_values": np.subtract(ends, starts),
            "slope": [slope for slope, _ in lines],
            "r_squared": [fit for _, fit in lines],
        })

    values = obs.where(F.col("value").isNotNull()).select("series_id", "date", "value")
    schema = "series_id string, start_date date, end_date date, n_values long, slope double, r_squared double"
    n, slope, fit = (F.col(c) for c in ("n_values", "slope", "r_squared"))
    return values.groupBy("series_id").applyInPandas(stretches, schema).select(
        "series_id", "start_date", "end_date", "n_values",
        F.when(n >= TREND_MIN_POINTS, slope).alias("slope"),
        direction_expr(n, slope, fit, slope_p_value(n, fit)).alias("direction"),
    )
