"""Turning points: the peaks and troughs of each series' cycles.

A series' months are one bounded group (the calendar ends it), so each series is
one call of a small dynamic programme inside a Spark task.

Turning points alternate, keep least distances, and are the greatest or least value
between their neighbours.  Among all such sets the one with the longest way is taken:
the sum of changes from the first month through all turning points to the last.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators.panel import resample_monthly

MIN_PHASE = 5
MIN_CYCLE = 15
# Ways whose lengths differ by less than this share of the series' range are equal.
EQUAL = 1e-9


def _extreme_until(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, whether the first value is the least, and the greatest, up to there."""
    return np.minimum.accumulate(values) == values[0], np.maximum.accumulate(values) == values[0]


def find_turning_points(months: np.ndarray, values: np.ndarray, min_phase: int, min_cycle: int) -> list[tuple[int, bool]]:
    """Places of the turning points of a series in order, each with whether it is a peak.

    ``months`` are ascending whole numbers.  Works from the end: for each point and each
    point that may follow it, the best way on is known, so it is looked up and not searched.
    A way is its length, its number of points, its next point, and the way from there.
    """
    last = len(values) - 1
    slack = EQUAL * (values.max() - values.min()) if len(values) else 0.0

    def better(way, than) -> bool:
        """Whether ``way`` is to be preferred; of equal ones the first offered, which turns latest, stays."""
        if way is None or than is None:
            return than is None
        return way[0] > than[0] + slack or (way[0] >= than[0] - slack and way[1] < than[1])

    ends: dict[tuple[int, bool], tuple | None] = {}
    onward: dict[tuple[int, bool], tuple[list[int], list[tuple]]] = {}

    def best_from(point: tuple[int, bool], month: int) -> tuple | None:
        """The best way on from a point whose next turn is not before ``month``."""
        starts, ways = onward[point]
        at = bisect_left(starts, -month + 1) - 1  # ``starts`` are negative months, ascending
        found = ways[at] if at >= 0 else None
        return ends[point] if better(ends[point], found) else found

    inner = np.flatnonzero((months - months[0] >= min_phase) & (months[-1] - months >= min_phase)) if last > 0 else []
    turns = [(int(j), peak) for j in inner for peak in (False, True) if 0 < j < last and (values[[j - 1, j + 1]] <= values[j] if peak else values[[j - 1, j + 1]] >= values[j]).all()]
    places = {peak: np.array([j for j, p in turns if p == peak], int) for peak in (False, True)}
    for point in reversed(turns):
        j, peak = point
        least, greatest = _extreme_until(values[j:])
        holds = greatest if peak else least
        ends[point] = (abs(values[last] - values[j]), 0, None, None) if holds[-1] else None
        # The next point must be the opposite extreme of all values since this one.
        record = np.minimum.accumulate(values[j:]) if peak else np.maximum.accumulate(values[j:])
        later = places[not peak]
        later = later[(later > j) & (months[later] - months[j] >= min_phase)]
        later = later[holds[later - j] & (record[later - j] == values[later])]
        starts, ways, best = [], [], None
        for k in later[::-1].tolist():
            rest = best_from((k, not peak), months[j] + min_cycle)
            if rest is not None:
                way = (abs(values[k] - values[j]) + rest[0], rest[1] + 1, (k, not peak), rest)
                best = way if better(way, best) else best
                starts.append(-int(months[k]))
                ways.append(best)
        onward[point] = starts, ways

    chosen = None
    for j, peak in reversed(turns):
        least, greatest = _extreme_until(values[: j + 1][::-1])
        rest = best_from((j, peak), months[j] + min_phase) if (greatest if peak else least)[-1] else None
        if rest is not None:
            way = (abs(values[j] - values[0]) + rest[0], rest[1] + 1, (j, peak), rest)
            chosen = way if better(way, chosen) else chosen
    if not chosen or not better(chosen, (abs(values[last] - values[0]), 0, None, None)):
        return []
    found = []
    while chosen and chosen[2]:
        found.append(chosen[2])
        chosen = chosen[3]
    return found


def turning_points(obs: DataFrame, min_phase: int = MIN_PHASE, min_cycle: int = MIN_CYCLE) -> DataFrame:
    """Each series' peaks and troughs: ``series_id, month, kind, value``.

    Neighbouring turning points, and the outer ones and the series' ends, lie at least
    ``min_phase`` months apart, and two peaks or two troughs in a row ``min_cycle``.  Of
    equally long ways the one with the fewest points is taken, then the one that turns latest.
    """

    def date_cycles(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month", ignore_index=True)
        months = pdf["month"].map(lambda m: 12 * m.year + m.month).to_numpy()
        found = find_turning_points(months, pdf["value"].to_numpy(), min_phase, min_cycle)
        rows = [(*pdf.loc[j, ["series_id", "month"]], "peak" if peak else "trough", pdf.loc[j, "value"]) for j, peak in found]
        return pd.DataFrame(rows, columns=["series_id", "month", "kind", "value"])

    monthly = resample_monthly(obs).where(F.col("value").isNotNull())
    return monthly.groupBy("series_id").applyInPandas(date_cycles, "series_id string, month date, kind string, value double")
