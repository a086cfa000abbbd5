"""Series selection and the two lookback windows.

Charts and panels count back from the run time (``lookback_as_of``); the
summary and correlation count back from each series' own last date
(``lookback_from_latest``).  Both subtract calendar years, so Feb 29 becomes
Feb 28, and both keep rows on or after the cutoff.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from macrolens.operators.cleaning import CLEAN_OBSERVATIONS_CTE as _CLEAN

# Default run time of the dashboard jobs, UTC.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
DEFAULT_YEARS = 5


def as_utc(ts: datetime) -> datetime:
    """A naive time is taken as UTC."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def minus_years(d: date, years: int) -> date:
    y = d.year - years
    day = min(d.day, calendar.monthrange(y, d.month)[1])
    return date(y, d.month, day)


def first_kept_date(as_of: datetime, years: int) -> date:
    """Earliest date kept by ``lookback_as_of``.

    The cutoff keeps the run time's time of day; a date counts as midnight
    UTC, so the cutoff day itself is kept only when the run time is midnight.
    """
    a = as_utc(as_of)
    cutoff_day = minus_years(a.date(), years)
    return cutoff_day if a.timetz().replace(tzinfo=None) == time(0) else cutoff_day + timedelta(days=1)


def first_kept_date_col(as_of: datetime, years: Column) -> Column:
    """``first_kept_date`` for a per-row number of years."""
    a = as_utc(as_of)
    cutoff = F.add_months(F.lit(a.date()), -12 * years)
    return cutoff if a.timetz().replace(tzinfo=None) == time(0) else F.date_add(cutoff, 1)


def as_of_literal(as_of: datetime) -> Column:
    """The run time as a TIMESTAMP literal, independent of the session zone."""
    a = as_utc(as_of)
    micros = calendar.timegm(a.timetuple()) * 1_000_000 + a.microsecond
    return F.timestamp_micros(F.lit(micros))


def select_series(obs: DataFrame, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Rows of the chosen series; ``None`` keeps every series.

    A DataFrame of ids is matched with a semi-join, so long selections never
    become a giant literal list.
    """
    if ids is None:
        return obs
    if isinstance(ids, DataFrame):
        return obs.join(ids.select("series_id").distinct(), "series_id", "left_semi")
    wanted = sorted(set(ids))
    return obs.filter(F.col("series_id").isin(wanted))


def lookback_as_of(obs: DataFrame, as_of: datetime = DEFAULT_AS_OF, years: int = DEFAULT_YEARS) -> DataFrame:
    """Rows dated no earlier than ``years`` before the run time; no upper bound."""
    return obs.filter(F.col("date") >= F.lit(first_kept_date(as_of, years)))


def lookback_from_latest(obs: DataFrame, years: int | Column = DEFAULT_YEARS, partition: list[str] | None = None) -> DataFrame:
    """Rows dated no earlier than ``years`` before the series' own last date.

    The last date counts rows whose value is NULL.  ``years`` may be a column
    (one lookback per row, as for watchlists); ``partition`` then names the
    keys that identify one series copy.
    """
    keys = partition or ["series_id"]
    last = F.max("date").over(Window.partitionBy(*keys))
    months = (years if isinstance(years, Column) else F.lit(years)) * F.lit(-12)
    return (
        obs.withColumn("_cutoff", F.add_months(last, months))
        .filter(F.col("date") >= F.col("_cutoff"))
        .drop("_cutoff")
    )


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (defaults: all series; run time
# 2027-01-01 00:00 UTC and 5 years, so the first kept day is 2022-01-01).
# ----------------------------------------------------------------------------


SELECT_SERIES_SQL = _CLEAN + "\nSELECT series_id, date, value, yoy_pct, series_name FROM clean"

LOOKBACK_AS_OF_SQL = _CLEAN + """
SELECT series_id, date, value, yoy_pct, series_name FROM clean WHERE date >= DATE '2022-01-01'"""

LOOKBACK_FROM_LATEST_SQL = _CLEAN + """
, last_dates AS (SELECT series_id, max(date) AS last_date FROM clean GROUP BY series_id)
SELECT c.series_id, c.date, c.value, c.yoy_pct, c.series_name
FROM clean c JOIN last_dates l USING (series_id)
WHERE c.date >= CAST(l.last_date - INTERVAL 5 YEAR AS DATE)"""
