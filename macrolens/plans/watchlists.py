"""Dashboard tables for every saved watchlist at once.

Each watchlist chooses its own series and lookback.  Results depend only on
(series, lookback years), and a lookback is 1 to 20 years, so every series is
computed at most once per distinct lookback in use, not once per watchlist:
a series chosen by thousands of watchlists is still summarised once, and the
watchlists then pick up the shared rows with a join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.operators.lookback import DEFAULT_AS_OF, DEFAULT_YEARS, first_kept_date_col, lookback_from_latest
from macrolens.operators.panel import resample_monthly
from macrolens.operators.summary import summary_by
from macrolens.plans.reports import kpi_from_summary
from macrolens.session import materialize

KEYS = ["series_id", "years"]


def memberships(watchlists: DataFrame, watchlist_series: DataFrame, default_years: int = DEFAULT_YEARS) -> DataFrame:
    """(watchlist_id, series_id, years, position): distinct series per watchlist."""
    years = watchlists.select(
        "watchlist_id", F.coalesce(F.col("lookback_years"), F.lit(default_years)).alias("years")
    )
    chosen = watchlist_series.groupBy("watchlist_id", "series_id").agg(F.min("position").alias("position"))
    return chosen.join(years, "watchlist_id")


def series_per_lookback(obs: DataFrame, members: DataFrame) -> DataFrame:
    """Observations copied once per distinct lookback their series is used with."""
    needed = members.select(*KEYS).distinct()
    return obs.join(needed, "series_id")


def watchlist_kpis(obs: DataFrame, catalog: DataFrame, watchlists: DataFrame, watchlist_series: DataFrame) -> DataFrame:
    """Readings cards per (watchlist, series), each with the watchlist's lookback."""
    members = memberships(watchlists, watchlist_series)
    keyed = series_per_lookback(obs, members)
    summary = summary_by(keyed, F.col("years"), KEYS)
    cards = kpi_from_summary(summary.withColumnRenamed("years", "_years"), catalog, keep=["_years"])
    return cards.join(
        members.withColumnRenamed("years", "_years"), ["series_id", "_years"]
    ).select("watchlist_id", "position", *[c for c in cards.columns if c != "_years"])


def watchlist_correlations(obs: DataFrame, watchlists: DataFrame, watchlist_series: DataFrame, min_series: int = 3) -> DataFrame:
    """Listwise correlation table of every watchlist with at least ``min_series`` series."""
    chosen = memberships(watchlists, watchlist_series)
    keyed = series_per_lookback(obs, chosen)
    # NULL values stay in the window: months they alone fill can never be
    # complete, and every series with rows keeps a row to be counted by.
    monthly = materialize(resample_monthly(lookback_from_latest(keyed, F.col("years"), KEYS), "value", KEYS))
    members = chosen.join(monthly.select(*KEYS).distinct(), KEYS, "left_semi")
    sized = members.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("watchlist_id"))
    ).filter(F.col("_n") >= min_series)
    per_wl = sized.join(monthly, KEYS)
    complete = (
        per_wl.filter(F.col("value").isNotNull())
        .groupBy("watchlist_id", "month", "_n")
        .agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") == F.col("_n"))
        .select("watchlist_id", "month")
    )
    kept = per_wl.join(complete, ["watchlist_id", "month"], "left_semi")
    vec = kept.groupBy("watchlist_id", "series_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "value"))).alias("_pts")
    )
    x = F.coalesce(F.col("_pts.value"), F.array().cast("array<double>"))
    base = sized.select("watchlist_id", "series_id").join(vec, ["watchlist_id", "series_id"], "left").select(
        "watchlist_id", "series_id", x.alias("x")
    )
    n = F.size("x")
    mean = F.aggregate("x", F.lit(0.0), lambda a, v: a + v) / n.cast("double")
    vectors = (
        base.withColumn("d", F.when(n > 0, F.transform("x", lambda v: v - mean)).otherwise(F.col("x")))
        .withColumn("norm", F.sqrt(F.aggregate("d", F.lit(0.0), lambda a, v: a + v * v)))
        .withColumn("constant", (n == 0) | (F.array_min("x") == F.array_max("x")))
        .withColumn("k", n)
        .select("watchlist_id", "series_id", "d", "norm", "constant", "k")
    )
    a = vectors.select(
        "watchlist_id",
        F.col("series_id").alias("series_a"),
        F.col("d").alias("da"),
        F.col("norm").alias("na"),
        F.col("constant").alias("ca"),
        "k",
    )
    b = vectors.select(
        "watchlist_id",
        F.col("series_id").alias("series_b"),
        F.col("d").alias("db"),
        F.col("norm").alias("nb"),
        F.col("constant").alias("cb"),
    )
    pairs = a.join(b, "watchlist_id")
    dot = F.aggregate(F.zip_with("da", "db", lambda p, q: p * q), F.lit(0.0), lambda s, t: s + t)
    raw_r = F.least(F.greatest(dot / (F.col("na") * F.col("nb")), F.lit(-1.0)), F.lit(1.0))
    same = F.col("series_a") == F.col("series_b")
    r = (
        F.when(F.col("ca") | F.col("cb") | (F.col("k") < 2), F.lit(None).cast("double"))
        .when(same, F.lit(1.0))
        .otherwise(F.rint(raw_r * F.lit(1000.0)) / F.lit(1000.0) + F.lit(0.0))
    )
    return pairs.select("watchlist_id", "series_a", "series_b", r.alias("r"))


def watchlist_yoy_panels(
    obs: DataFrame, watchlists: DataFrame, watchlist_series: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Year-over-year panel of every watchlist over its own series and lookback."""
    members = memberships(watchlists, watchlist_series)
    keyed = series_per_lookback(obs, members)
    visible = keyed.filter(F.col("date") >= first_kept_date_col(as_of, F.col("years")))
    monthly = materialize(resample_monthly(visible, "yoy_pct", KEYS))
    present = members.join(monthly.select(*KEYS).distinct(), KEYS, "left_semi")
    per_wl = present.join(monthly, KEYS)
    months = per_wl.filter(F.col("value").isNotNull()).select("watchlist_id", "month").distinct()
    grid = months.join(present.select("watchlist_id", *KEYS), "watchlist_id")
    return grid.join(monthly, [*KEYS, "month"], "left").select(
        "watchlist_id", "month", "series_id", F.col("value").alias("yoy_pct")
    )
