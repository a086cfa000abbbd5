"""The dashboard's tables, each built from clean observations.

These are the data behind the readings cards, the category charts, the
year-over-year panel, the correlation table and the raw data table.  Each
takes the clean observations (``series_id, date, value, yoy_pct,
series_name``) plus dimensions, and the display controls as arguments.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions import formatting as fmt
from macrolens.operators.catalog import GROUPED_SERIES_CTE, displayed_series, group_by_category
from macrolens.operators.changes import ROLLING_WINDOW, BAND_WIDTH, rolling_stats
from macrolens.operators.correlation import correlation_matrix, pair_correlations, series_vectors
from macrolens.operators.intervals import day_counts
from macrolens.operators.lookback import (
    DEFAULT_AS_OF,
    DEFAULT_YEARS,
    lookback_as_of,
    lookback_from_latest,
    select_series,
)
from macrolens.operators.panel import align_outer, drop_empty_months, recent_months, resample_monthly
from macrolens.operators.summary import summary_stats
from macrolens.session import materialize
from macrolens.operators.summary import SUMMARY_STATS_SQL as _SUMMARY

Ids = Iterable[str] | DataFrame | None

KPI_COLUMNS = [
    "series_id",
    "short",
    "value_text",
    "mom_change",
    "delta_text",
    "delta_class",
    "trend_text",
    "trend_class",
    "current_label",
    "ordinal",
]


def kpi_from_summary(summary: DataFrame, catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Readings cards from summary rows; uncatalogued series give no card.

    ``keep`` names extra key columns of ``summary`` to carry through.
    """
    meta = catalog.select("series_id", "short", "unit", "invert_signal", "ordinal")
    return summary.join(meta, "series_id").select(
        "series_id",
        *(keep or []),
        "short",
        fmt.format_value("current", "unit").alias("value_text"),
        "mom_change",
        fmt.delta_text("mom_change", "unit").alias("delta_text"),
        fmt.delta_class("mom_change", "invert_signal").alias("delta_class"),
        fmt.trend_text("trend_direction", "invert_signal").alias("trend_text"),
        fmt.trend_class("trend_direction", "invert_signal").alias("trend_class"),
        "current_label",
        F.col("ordinal").cast("bigint").alias("ordinal"),
    )


def kpi_report(obs: DataFrame, catalog: DataFrame, ids: Ids = None, years: int = DEFAULT_YEARS) -> DataFrame:
    """The current-readings cards of the chosen series."""
    return kpi_from_summary(summary_stats(select_series(obs, ids), years), catalog)


def series_report(
    obs: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    intervals: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    years: int = DEFAULT_YEARS,
    ids: Ids = None,
    show_rolling: bool = False,
    show_recession: bool = True,
    window: int = ROLLING_WINDOW,
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Chart rows: windowed observations by category, with optional bands and marks."""
    chosen = materialize(select_series(obs, ids))
    grouped = group_by_category(displayed_series(chosen), catalog, categories)
    visible = lookback_as_of(chosen.join(grouped, "series_id"), as_of, years)
    if show_rolling:
        stats = rolling_stats(visible, window)
        spread = F.lit(width) * F.col("rolling_std")
        visible = stats.withColumns(
            {"upper_band": F.col("rolling_mean") + spread, "lower_band": F.col("rolling_mean") - spread}
        )
    else:
        visible = visible.withColumns(
            {c: F.lit(None).cast("double") for c in ["rolling_mean", "upper_band", "lower_band"]}
        )
    if show_recession:
        counts = day_counts(intervals)
        visible = visible.join(counts, "date", "left").withColumn(
            "in_interval", F.coalesce(F.col("n_intervals"), F.lit(0)) > 0
        )
    else:
        visible = visible.withColumn("in_interval", F.lit(None).cast("boolean"))
    return visible.select(
        "series_id",
        "date",
        "value",
        "category",
        "category_rank",
        "position",
        "rolling_mean",
        "upper_band",
        "lower_band",
        "in_interval",
    )


def yoy_panel(obs: DataFrame, as_of: datetime = DEFAULT_AS_OF, years: int = DEFAULT_YEARS, ids: Ids = None) -> DataFrame:
    """Monthly year-over-year change on one month axis; all-NULL months dropped."""
    visible = lookback_as_of(select_series(obs, ids), as_of, years)
    monthly = materialize(resample_monthly(visible, "yoy_pct"))
    panel = drop_empty_months(align_outer(monthly))
    return panel.select("month", "series_id", F.col("value").alias("yoy_pct"))


def correlation_inputs(obs: DataFrame, ids: Ids = None, years: int = DEFAULT_YEARS) -> tuple[DataFrame, DataFrame]:
    """(monthly values over each series' recent window, chosen series with rows).

    NULL values stay in the window: a month they alone fill has no value and
    can never be complete, so the kept months are those of the NULL-free
    window, while every chosen series with rows keeps at least one month and
    so the member list comes from the same stored table.
    """
    chosen = select_series(obs, ids)
    monthly = materialize(resample_monthly(lookback_from_latest(chosen, years)))
    members = monthly.select("series_id").distinct()
    return monthly, members


def correlation_for(obs: DataFrame, ids: Ids = None, years: int = DEFAULT_YEARS) -> DataFrame:
    monthly, members = correlation_inputs(obs, ids, years)
    return correlation_matrix(monthly, members)


def correlation_report(
    obs: DataFrame, catalog: DataFrame, ids: Ids = None, years: int = DEFAULT_YEARS, min_series: int = 3
) -> DataFrame:
    """The labelled correlation table; no rows when fewer than ``min_series`` are chosen."""
    monthly, members = correlation_inputs(obs, ids, years)
    enough = members.select(F.count(F.lit(1))).scalar() >= F.lit(min_series)
    # Labels join the series, not their pairs.
    labels = catalog.select("series_id", F.col("short").alias("label"))
    vectors = series_vectors(monthly, members).filter(enough).join(labels, "series_id", "left")
    matrix = pair_correlations(vectors.withColumn("label", F.coalesce("label", "series_id")))
    return matrix.select("series_a", "series_b", "label_a", "label_b", "r")


def recent_panel(
    obs: DataFrame, as_of: datetime = DEFAULT_AS_OF, years: int = DEFAULT_YEARS, ids: Ids = None, n: int = 36
) -> DataFrame:
    """The ``n`` newest months of the aligned monthly values, newest first."""
    visible = lookback_as_of(select_series(obs, ids), as_of, years)
    return recent_months(align_outer(materialize(resample_monthly(visible))), n)


def recent_table(
    obs: DataFrame,
    catalog: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    years: int = DEFAULT_YEARS,
    ids: Ids = None,
    n: int = 36,
) -> DataFrame:
    """The raw data table: newest months, year-month keys and series labels."""
    recent = recent_panel(obs, as_of, years, ids, n)
    labels = catalog.select("series_id", "short")
    return recent.join(labels, "series_id", "left").select(
        fmt.month_key("month").alias("month_key"),
        "series_id",
        F.coalesce("short", "series_id").alias("label"),
        "value",
        "month_rank",
    )


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (all series, 5 years).
# ----------------------------------------------------------------------------


SUMMARY_CTE = _SUMMARY.replace("\nSELECT r.series_id, r.current,", "\n, summary AS (SELECT r.series_id, r.current,", 1) + ")"

FORMAT_VALUE_EXPR = """CASE WHEN i.unit = 'Thousands' THEN format('{:,.1f}', s.current / 1000.0) || 'M'
    WHEN i.unit = '%' THEN format('{:,.1f}', s.current) || '%' ELSE format('{:,.1f}', s.current) END"""
DELTA_TEXT_EXPR = """CASE WHEN s.mom_change IS NULL THEN ''
    ELSE (CASE WHEN s.mom_change > 0 THEN '▲' WHEN s.mom_change < 0 THEN '▼' ELSE '—' END) || ' '
      || format('{:.2f}', abs(s.mom_change)) || (CASE WHEN i.unit = '%' THEN '%' ELSE 'pp' END) END"""
DELTA_CLASS_EXPR = """CASE WHEN s.mom_change IS NULL THEN NULL WHEN s.mom_change = 0 THEN 'neutral'
    WHEN (s.mom_change > 0) = NOT coalesce(i.invert_signal, false) THEN 'good' ELSE 'bad' END"""
TREND_TEXT_EXPR = """CASE WHEN coalesce(i.invert_signal, false)
    THEN CASE s.trend_direction WHEN 'up' THEN '▲↑ Rising' WHEN 'down' THEN '▼↓ Falling' ELSE '— Stable' END
    ELSE CASE s.trend_direction WHEN 'up' THEN '▲ Rising' WHEN 'down' THEN '▼ Falling' ELSE '— Stable' END END"""
TREND_CLASS_EXPR = """CASE s.trend_direction WHEN 'up' THEN CASE WHEN coalesce(i.invert_signal, false) THEN 'bad' ELSE 'good' END
    WHEN 'down' THEN CASE WHEN coalesce(i.invert_signal, false) THEN 'good' ELSE 'bad' END ELSE 'neutral' END"""

KPI_REPORT_SQL = SUMMARY_CTE + f"""
SELECT s.series_id, i.short, {FORMAT_VALUE_EXPR} AS value_text, s.mom_change, {DELTA_TEXT_EXPR} AS delta_text,
  {DELTA_CLASS_EXPR} AS delta_class, {TREND_TEXT_EXPR} AS trend_text, {TREND_CLASS_EXPR} AS trend_class,
  s.current_label, CAST(i.ordinal AS BIGINT) AS ordinal
FROM summary s JOIN indicators i USING (series_id)"""

DELTA_SIGNAL_SQL = SUMMARY_CTE + f"""
SELECT s.series_id, s.mom_change, {DELTA_TEXT_EXPR} AS delta_text, {DELTA_CLASS_EXPR} AS delta_class
FROM summary s LEFT JOIN indicators i USING (series_id)"""

FORMAT_VALUE_SQL = SUMMARY_CTE + f"""
SELECT s.series_id, s.current, {FORMAT_VALUE_EXPR} AS value_text FROM summary s LEFT JOIN indicators i USING (series_id)"""

TREND_SIGNAL_SQL = SUMMARY_CTE + f"""
SELECT s.series_id, s.trend_direction AS direction, {TREND_TEXT_EXPR} AS trend_text, {TREND_CLASS_EXPR} AS trend_class
FROM summary s LEFT JOIN indicators i USING (series_id)"""

# Chart rows with the default controls: bands off, interval marks on.
SERIES_REPORT_SQL = GROUPED_SERIES_CTE + """
, visible AS (
  SELECT c.series_id, c.date, c.value, g.category, g.category_rank, g.position
  FROM clean c JOIN grouped g USING (series_id) WHERE c.date >= DATE '2022-01-01'
)
SELECT v.series_id, v.date, v.value, v.category, v.category_rank, v.position,
  CAST(NULL AS DOUBLE) AS rolling_mean, CAST(NULL AS DOUBLE) AS upper_band, CAST(NULL AS DOUBLE) AS lower_band,
  EXISTS (SELECT 1 FROM recession_periods r WHERE v.date BETWEEN r.start_date AND r.end_date) AS in_interval
FROM visible v"""
