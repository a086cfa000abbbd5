"""Which series move ahead of a target.

The target's monthly changes are a short table, bounded by the calendar, that is
sent to every task once for each lead.  Every series meets it on the month, and
one aggregate per series and lead gives the correlation, so series are never
joined with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.functions.numeric import round_even
from macrolens.operators.cleaning import CLEAN_OBSERVATIONS_CTE
from macrolens.operators.panel import monthly_cte, resample_monthly
from macrolens.session import materialize

MAX_LEAD = 12
# A side whose values differ by less than this share of their size is constant.
CONSTANT = 1e-9


def default_target(obs: DataFrame, catalog: DataFrame) -> str | None:
    """The first catalogued series, by ``ordinal``, that has observations."""
    listed = catalog.select("series_id", "ordinal").join(obs.select("series_id").distinct(), "series_id", "left_semi")
    return listed.agg(F.min(F.struct("ordinal", "series_id"))["series_id"]).first()[0]


def _varies(x: Column) -> Column:
    return F.max(x) - F.min(x) > F.lit(CONSTANT) * F.max(F.abs(x))


def leading_indicators(obs: DataFrame, catalog: DataFrame, target: str | None = None, max_lead: int = MAX_LEAD) -> DataFrame:
    """Correlation of each series' year-over-year changes with the target's ``lead`` months later.

    One row per other series and lead from 0 to ``max_lead``.  ``n_months`` counts the
    months in which both sides have a change; ``r`` is NULL for fewer than 2 of them or
    when a side is constant.  The default target is the first series of the catalog.
    """
    changes = materialize(resample_monthly(obs, "yoy_pct"))
    target = target or default_target(changes, catalog)
    leads = F.explode(F.sequence(F.lit(0), F.lit(max_lead))).alias("lead")
    later = changes.where((F.col("series_id") == target) & F.col("value").isNotNull()).select(F.col("month").alias("_m"), F.col("value").alias("_y"), leads)
    later = later.select(F.expr("add_months(_m, -lead)").alias("month"), "lead", "_y")
    own = changes.where(F.col("series_id") != target).select("series_id", "month", F.col("value").alias("_x"), leads)
    x, y = F.when(F.col("_y").isNotNull(), F.col("_x")), F.when(F.col("_x").isNotNull(), F.col("_y"))
    paired = own.join(F.broadcast(later), ["month", "lead"], "left").select("series_id", "lead", x.alias("_x"), y.alias("_y"))
    r = F.when(_varies(F.col("_x")) & _varies(F.col("_y")), F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y")))
    return paired.groupBy("series_id", "lead").agg(F.count("_x").alias("n_months"), round_even(r, 3).alias("r"))


# DuckDB statement of the same result, with the default target.
LEADING_INDICATORS_SQL = CLEAN_OBSERVATIONS_CTE + monthly_cte("clean", "yoy_pct", "monthly") + f"""
, target AS (
  SELECT arg_min(series_id, (ordinal, series_id)) AS target FROM indicators WHERE series_id IN (SELECT series_id FROM monthly)
), paired AS (
  SELECT m.series_id, CAST(l AS INTEGER) AS lead, CASE WHEN t.value IS NOT NULL THEN m.value END AS x, CASE WHEN m.value IS NOT NULL THEN t.value END AS y
  FROM monthly m CROSS JOIN generate_series(0, {MAX_LEAD}) AS g(l) CROSS JOIN target
  LEFT JOIN monthly t ON t.series_id = target AND t.month = m.month + to_months(CAST(l AS INTEGER))
  WHERE m.series_id <> target
)
SELECT series_id, lead, count(x) AS n_months,
  CASE WHEN max(x) - min(x) > {CONSTANT} * max(abs(x)) AND max(y) - min(y) > {CONSTANT} * max(abs(y)) THEN round_even(corr(x, y), 3) + 0 END AS r
FROM paired GROUP BY series_id, lead"""
