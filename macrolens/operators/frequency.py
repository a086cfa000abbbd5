"""Observation frequency of each series, inferred from its dates.

The catalog carries no frequency, yet row-offset changes (a 12-row
"year-over-year") only mean a year for monthly series.  The median gap
between consecutive dates classifies a series; gaps are found with ``lag``
inside the series partitioning, and the median is an exact per-series
aggregate over at most one series' history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from macrolens.operators.cleaning import CLEAN_OBSERVATIONS_CTE as _CLEAN

# Median gap in days -> frequency label; anything else is irregular.
FREQUENCY_BANDS = [
    ("daily", 0, 4),
    ("weekly", 5, 9),
    ("monthly", 25, 35),
    ("quarterly", 80, 100),
    ("semiannual", 170, 195),
    ("annual", 350, 380),
]


def series_frequency(obs: DataFrame) -> DataFrame:
    """(series_id, n_dates, median_gap_days, frequency) per series with two or more dates."""
    gaps = obs.select(
        "series_id", F.datediff("date", F.lag("date").over(Window.partitionBy("series_id").orderBy("date"))).alias("gap")
    )
    agg = gaps.groupBy("series_id").agg(
        (F.count(F.lit(1))).alias("n_dates"),
        F.median("gap").alias("median_gap_days"),
    ).filter(F.col("n_dates") >= 2)
    label = None
    for name, lo, hi in FREQUENCY_BANDS:
        cond = F.col("median_gap_days").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return agg.select("series_id", "n_dates", "median_gap_days", label.otherwise(F.lit("irregular")).alias("frequency"))


# DuckDB statement of the same result over the tables as views.

SERIES_FREQUENCY_SQL = _CLEAN + """
, gaps AS (SELECT series_id, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS gap FROM clean)
, agg AS (SELECT series_id, count(*) AS n_dates, quantile_cont(gap, 0.5) AS median_gap_days FROM gaps GROUP BY series_id HAVING count(*) >= 2)
SELECT series_id, n_dates, median_gap_days,
  CASE WHEN median_gap_days BETWEEN 0 AND 4 THEN 'daily' WHEN median_gap_days BETWEEN 5 AND 9 THEN 'weekly'
       WHEN median_gap_days BETWEEN 25 AND 35 THEN 'monthly' WHEN median_gap_days BETWEEN 80 AND 100 THEN 'quarterly'
       WHEN median_gap_days BETWEEN 170 AND 195 THEN 'semiannual' WHEN median_gap_days BETWEEN 350 AND 380 THEN 'annual'
       ELSE 'irregular' END AS frequency
FROM agg"""
