"""One monthly number for the whole economy: what all indicators' changes have in common.

It is the first principal component of the series' year-over-year changes.  Tasks add up
the products of months over their series, so what leaves them is a table of months by
months, which the calendar bounds, however many series there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators.leads import CONSTANT
from macrolens.operators.panel import resample_monthly
from macrolens.session import materialize

ACTIVITY_SCHEMA = "month date, n_series long, activity double"
PRODUCTS_SCHEMA = "k int, products array<double>"


def scaled_changes(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each series' monthly changes with mean 0 and sample deviation 1: ``series_id, months, changes, falls``.

    Series with fewer than two changes, constant ones, and ones without a finite
    deviation are left out.  ``falls`` marks series whose fall is good news.
    """
    value = F.col("value")
    series = resample_monthly(obs, "yoy_pct").where(value.isNotNull()).groupBy("series_id").agg(
        F.collect_list(F.struct("month", "value")).alias("p"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("deviation"),
        (F.max(value) - F.min(value) > F.lit(CONSTANT) * F.max(F.abs(value))).alias("varies"),
    )
    kept = series.where((F.size("p") >= 2) & F.col("varies") & (F.col("deviation") > 0) & (F.col("deviation") < F.lit(float("inf"))))
    inverted = catalog.groupBy("series_id").agg(F.bool_or("invert_signal").alias("falls"))
    return kept.join(inverted, "series_id", "left").select(
        "series_id",
        F.col("p.month").alias("months"),
        F.transform("p.value", lambda x: (x - F.col("mean")) / F.col("deviation")).alias("changes"),
        F.coalesce("falls", F.lit(False)).alias("falls"),
    )


def products_by_task(scaled: DataFrame, months: list) -> DataFrame:
    """Each task's products of months, ``k, products``; there are no more tasks than cores, however many series."""
    place = {month: k for k, month in enumerate(months)}

    def add_up(batches):
        total = np.zeros((len(months), len(months)))
        for pdf in batches:
            table = np.zeros((len(pdf), len(months)))
            for row, (at, changes) in enumerate(zip(pdf["months"], pdf["changes"])):
                table[row, [place[m] for m in at]] = changes
            total += table.T @ table
        yield pd.DataFrame({"k": range(len(months)), "products": list(total)})

    tasks = scaled.sparkSession.sparkContext.defaultParallelism
    return scaled.select("months", "changes").coalesce(tasks).mapInPandas(add_up, PRODUCTS_SCHEMA)


def month_products(scaled: DataFrame, months: list) -> np.ndarray:
    """For every two of ``months`` the sum over series of the product of their changes."""

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": pdf["k"].iloc[:1], "products": [np.sum(pdf["products"].to_list(), axis=0)]})

    rows = products_by_task(scaled, months).groupBy("k").applyInPandas(merge, PRODUCTS_SCHEMA).collect()
    return np.array([row.products for row in sorted(rows, key=lambda row: row.k)])


def activity_index(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The common movement of all series: ``month, n_series, activity``, with mean square 1.

    Up is good: the sign is the one with which most of the movement agrees, series whose
    fall is good counting the other way round.  Months without any change are left out.
    """
    scaled = materialize(scaled_changes(obs, catalog))
    each = scaled.select("falls", F.explode(F.arrays_zip("months", "changes")).alias("c")).select("c.months", F.when(F.col("falls"), -F.col("c.changes")).otherwise(F.col("c.changes")).alias("good"))
    axis = each.groupBy(F.col("months").alias("month")).agg(F.count("*").alias("n_series"), F.sum("good").alias("good")).orderBy("month").collect()
    if not axis:
        return obs.sparkSession.createDataFrame([], ACTIVITY_SCHEMA)
    common = np.linalg.eigh(month_products(scaled, [row.month for row in axis]))[1][:, -1] * np.sqrt(len(axis))
    if common @ np.array([row.good for row in axis]) < 0:
        common = -common
    return obs.sparkSession.createDataFrame([(row.month, row.n_series, float(x)) for row, x in zip(axis, common)], ACTIVITY_SCHEMA)
