"""Monthly resampling and alignment of mixed-frequency series.

``resample_monthly`` reduces each series to the last non-missing value of
every calendar month on its own month grid.  The grid is generated in the
same pass as the values: each row emits its own month plus the empty months
since the previous row of its series (found with ``lag``), so no grid is
joined back and the work stays inside the series partitioning.

Alignment puts several series on one month axis.  The axis is the union of
the chosen series' grids, a set bounded by the calendar (a few hundred
months), so it is cheap to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from macrolens.operators.cleaning import CLEAN_OBSERVATIONS_CTE as _CLEAN
from macrolens.operators.landings import spread

ONE_MONTH = "interval 1 month"


def resample_monthly(obs: DataFrame, value_col: str = "value", keys: list[str] | None = None) -> DataFrame:
    """One row per (series, month) on each series' grid: the month's last non-NULL value.

    The grid runs from the month of the series' first date to that of its last,
    counting rows whose value is NULL.  ``keys`` names what identifies one series
    (default ``series_id``); the output column is ``value``.
    """
    keys = keys or ["series_id"]
    w = Window.partitionBy(*keys).orderBy("date")
    step = F.expr(ONE_MONTH)
    month = F.trunc("date", "month")
    staged = obs.select(*keys, "date", F.col(value_col).alias("_v"), month.alias("_m")).withColumn(
        "_prev_m", F.lag("_m").over(w)
    )
    months = (
        F.when(F.col("_prev_m").isNull() | (F.col("_m") <= F.col("_prev_m")), F.array(F.col("_m")))
        .otherwise(F.sequence(F.add_months(F.col("_prev_m"), 1), F.col("_m"), step))
    )
    exploded = staged.select(*keys, "date", "_v", "_m", F.explode(months).alias("month"))
    candidate = F.when((F.col("month") == F.col("_m")) & F.col("_v").isNotNull(), F.struct("date", "_v"))
    return (
        exploded.groupBy(*keys, "month")
        .agg(F.max(candidate).alias("_last"))
        .select(*keys, "month", F.col("_last._v").alias("value"))
    )


def _members(monthly: DataFrame, keys: list[str]) -> DataFrame:
    return monthly.select(*keys).distinct()


def align_outer(monthly: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Every chosen series on every month of the union of their grids.

    ``months`` (column ``month``) may restrict the axis.  Missing values stay
    NULL; nothing is filled.
    """
    axis = (months if months is not None else monthly.select("month")).distinct()
    lo = axis.select(F.min("month")).scalar()
    hi = axis.select(F.max("month")).scalar()
    members = _members(monthly, ["series_id"])
    spans = members.select("series_id", F.explode(F.sequence(lo, hi, F.expr(ONE_MONTH))).alias("month"))
    on_axis = spread(spans.join(F.broadcast(axis), "month", "left_semi"), members.count() * axis.count(), "series_id", "month")
    return on_axis.join(monthly, ["series_id", "month"], "left").select("month", "series_id", "value")


def complete_months(monthly: DataFrame, n_series=None) -> DataFrame:
    """Months in which every one of ``n_series`` series has a non-NULL value.

    ``n_series`` defaults to the number of series in ``monthly``.
    """
    if n_series is None:
        n_series = monthly.select(F.count_distinct("series_id")).scalar()
    return (
        monthly.filter(F.col("value").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == n_series)
        .select("month")
    )


def align_complete(monthly: DataFrame) -> DataFrame:
    """Only the months in which every chosen series has a value (listwise)."""
    keep = complete_months(monthly)
    return monthly.join(F.broadcast(keep), "month", "left_semi").select("month", "series_id", "value")


def recent_months(panel: DataFrame, n: int = 36) -> DataFrame:
    """The ``n`` newest months of an aligned panel (all series together), newest first."""
    axis = panel.select("month").distinct()
    ranked = axis.withColumn("month_rank", F.row_number().over(Window.orderBy(F.desc("month")))).filter(
        F.col("month_rank") <= n
    )
    return panel.join(F.broadcast(ranked), "month").select("month", "series_id", "value", "month_rank")


def drop_empty_months(panel: DataFrame, value: Column | str = "value") -> DataFrame:
    """Removes months where every series is NULL."""
    v = F.col(value) if isinstance(value, str) else value
    keep = panel.filter(v.isNotNull()).select("month").distinct()
    return panel.join(F.broadcast(keep), "month", "left_semi")


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (defaults: all series; run time
# 2027-01-01 00:00 UTC and 5 years, so the first kept day is 2022-01-01).
# ----------------------------------------------------------------------------



def monthly_cte(source: str, value: str, name: str) -> str:
    """CTE ``name``(series_id, month, value): the grid and last non-NULL value per month."""
    return f"""
, {name}_span AS (
  SELECT series_id, CAST(date_trunc('month', min(date)) AS DATE) AS lo, CAST(date_trunc('month', max(date)) AS DATE) AS hi
  FROM {source} GROUP BY series_id
), {name}_grid AS (
  SELECT series_id, CAST(m AS DATE) AS month FROM {name}_span, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(m)
), {name}_last AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_max({value}, date) AS value
  FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL
), {name} AS (
  SELECT g.series_id, g.month, l.value FROM {name}_grid g LEFT JOIN {name}_last l USING (series_id, month)
)"""


RESAMPLE_MONTHLY_SQL = _CLEAN + monthly_cte("clean", "value", "monthly") + "\nSELECT series_id, month, value FROM monthly"

ALIGN_OUTER_SQL = _CLEAN + monthly_cte("clean", "value", "monthly") + """
, axis AS (SELECT DISTINCT month FROM monthly), members AS (SELECT DISTINCT series_id FROM monthly)
SELECT a.month, m.series_id, v.value FROM axis a CROSS JOIN members m
LEFT JOIN monthly v ON v.series_id = m.series_id AND v.month = a.month"""

ALIGN_COMPLETE_SQL = _CLEAN + monthly_cte("clean", "value", "monthly") + """
, complete AS (
  SELECT month FROM monthly GROUP BY month
  HAVING count(value) = (SELECT count(DISTINCT series_id) FROM monthly)
)
SELECT month, series_id, value FROM monthly WHERE month IN (SELECT month FROM complete)"""

RECENT_PANEL_CTE = _CLEAN + """
, visible AS (SELECT * FROM clean WHERE date >= DATE '2022-01-01')""" + monthly_cte("visible", "value", "monthly") + """
, axis AS (SELECT DISTINCT month FROM monthly), members AS (SELECT DISTINCT series_id FROM monthly)
, ranked AS (SELECT month, CAST(row_number() OVER (ORDER BY month DESC) AS INTEGER) AS month_rank FROM axis)
, recent AS (
  SELECT r.month, m.series_id, v.value, r.month_rank FROM ranked r CROSS JOIN members m
  LEFT JOIN monthly v ON v.series_id = m.series_id AND v.month = r.month
  WHERE r.month_rank <= 36
)"""

RECENT_MONTHS_SQL = RECENT_PANEL_CTE + "\nSELECT month, series_id, value, month_rank FROM recent"

RECENT_TABLE_SQL = RECENT_PANEL_CTE + """
SELECT strftime(r.month, '%Y-%m') AS month_key, r.series_id, coalesce(i.short, r.series_id) AS label, r.value, r.month_rank
FROM recent r LEFT JOIN indicators i USING (series_id)"""

YOY_PANEL_SQL = _CLEAN + """
, visible AS (SELECT * FROM clean WHERE date >= DATE '2022-01-01')""" + monthly_cte("visible", "yoy_pct", "monthly") + """
, axis AS (SELECT DISTINCT month FROM monthly WHERE value IS NOT NULL), members AS (SELECT DISTINCT series_id FROM monthly)
SELECT a.month, m.series_id, v.value AS yoy_pct FROM axis a CROSS JOIN members m
LEFT JOIN monthly v ON v.series_id = m.series_id AND v.month = a.month"""
