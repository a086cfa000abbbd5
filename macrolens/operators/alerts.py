"""Threshold alerts raised by a refresh.

A rule names a series, a threshold and a direction.  A refresh replaces a
series' landing; a rule fires when the series' latest value has come to lie
beyond the threshold since the previous landing.  Both landings are cleaned as
the loader cleans them, and only the two newest landings of each series are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators.cleaning import PARSED_RECORDS_CTE
from macrolens.operators.revisions import cleaned_two_landings

RULE_SCHEMA = "rule_id long, owner string, series_id string, threshold double, direction string"


def latest_by_landing(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """(series_id, prev_value, prev_date, new_value, new_date) of series with two loadable landings."""
    cur, prev = cleaned_two_landings(raw, catalog)
    c = cur.filter(F.col("new_value").isNotNull()).groupBy("series_id").agg(
        F.max_by("new_value", "date").alias("new_value"), F.max("date").alias("new_date")
    )
    p = prev.filter(F.col("old_value").isNotNull()).groupBy("series_id").agg(
        F.max_by("old_value", "date").alias("prev_value"), F.max("date").alias("prev_date")
    )
    return p.join(c, "series_id")


def threshold_alerts(raw: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule that fired at the series' latest refresh.

    ``above`` fires when the latest value was at or below the threshold and is now
    above it, ``below`` the other way round, in any spelling of case.  Without a
    direction a rule fires both ways; other directions, rules without a threshold
    and rules for series without two loadable landings never fire.  There is one row of
    readings per series, so a series that many rules name is no larger than others.
    """
    direction, limit = F.lower(F.trim("direction")), F.col("threshold")
    above = (F.col("prev_value") <= limit) & (F.col("new_value") > limit) & F.coalesce(direction == "above", F.lit(True))
    below = (F.col("prev_value") >= limit) & (F.col("new_value") < limit) & F.coalesce(direction == "below", F.lit(True))
    fired = rules.join(latest_by_landing(raw, catalog), "series_id").withColumn("crossed", F.when(above, "above").when(below, "below"))
    return fired.filter(F.col("crossed").isNotNull()).select(
        "rule_id", "owner", "series_id", "threshold", "crossed", "prev_value", "prev_date", "new_value", "new_date"
    )


# DuckDB statement of the same result.
THRESHOLD_ALERTS_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE.strip()
    + """, newest AS (
  SELECT series_id, fetched_at, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC) AS nth
  FROM (SELECT DISTINCT series_id, fetched_at FROM raw_observations)
), records_of_two AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, nth, d ORDER BY seq DESC) AS rn,
    NOT bool_or(bad) OVER (PARTITION BY series_id, nth) AS loads
  FROM (SELECT * FROM parsed JOIN newest USING (series_id, fetched_at) WHERE nth <= 2)
  QUALIFY NOT missing
), latest AS (
  SELECT series_id, nth, max(d) AS date, arg_max(num, d) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, nth, d ORDER BY seq DESC) AS kept FROM records_of_two
  ) WHERE loads AND kept = 1 AND num IS NOT NULL GROUP BY series_id, nth
)
SELECT r.rule_id, r.owner, r.series_id, r.threshold, CASE WHEN n.value > r.threshold THEN 'above' ELSE 'below' END AS crossed,
  p.value AS prev_value, p.date AS prev_date, n.value AS new_value, n.date AS new_date
FROM alert_rules r JOIN latest n ON n.series_id = r.series_id AND n.nth = 1 JOIN latest p ON p.series_id = r.series_id AND p.nth = 2
WHERE p.value <= r.threshold AND n.value > r.threshold AND coalesce(lower(r.direction), 'above') = 'above'
  OR p.value >= r.threshold AND n.value < r.threshold AND coalesce(lower(r.direction), 'below') = 'below'"""
)
