"""Work that must not grow faster than the tables (made-up series)."""

from __future__ import annotations

import pandas as pd
import pytest

from builders import OBS_SCHEMA
from macrolens.operators import landings
from macrolens.operators.activity import products_by_task
from macrolens.operators.landings import TASK_RECORDS, by_series
from macrolens.operators.panel import align_outer
from macrolens.operators.revisions import landing_revisions, withdrawn_dates
from macrolens.operators.summary import rolling_trend_history
from macrolens.plans.reports import correlation_report


def test_trend_history_computes_each_sum_once(spark):
    obs = spark.createDataFrame([], OBS_SCHEMA)
    plan = rolling_trend_history(obs)._jdf.queryExecution().executedPlan().toString()
    # Sums over arrays are repeated wherever a measure uses them.
    assert "collect_list" not in plan


def test_longer_logs_get_more_partitions(spark):
    obs = spark.createDataFrame([], OBS_SCHEMA)
    assert by_series(obs, 40 * TASK_RECORDS).rdd.getNumPartitions() == 40


def test_labels_join_series_not_pairs(spark):
    obs, labels = spark.createDataFrame([], OBS_SCHEMA), spark.createDataFrame([], "series_id string, short string")
    plan = correlation_report(obs, labels)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("FlatMapGroups")[0]


def test_products_of_months_do_not_grow_with_partitions(spark):
    series = spark.createDataFrame([([1, 2], [0.5, -0.5])] * 60, "months array<int>, changes array<double>").repartition(60)
    assert products_by_task(series, [1, 2]).count() <= 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("compare", [landing_revisions, withdrawn_dates])
def test_landings_are_compared_in_more_partitions_if_long(spark, monkeypatch, compare):
    monkeypatch.setattr(landings, "TASK_RECORDS", 1)
    rows = [("A", day, k, f"2020-01-{k + 1:02d}", "1") for day in ("2026-01-01", "2026-02-01") for k in range(30)]
    raw = spark.createDataFrame(rows, "series_id string, fetched_at string, seq long, date string, value string")
    catalog = spark.createDataFrame([], "series_id string, unit string, short string")
    plan = compare(raw, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "30), REPARTITION_BY_NUM" in plan


def test_month_axes_are_joined_in_more_partitions_if_long(spark, monkeypatch):
    monkeypatch.setattr(landings, "TASK_RECORDS", 1)
    monthly = spark.sql("SELECT 'A' AS series_id, explode(sequence(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS month, 1D AS value")
    plan = align_outer(monthly)._jdf.queryExecution().executedPlan().toString()
    assert "36), REPARTITION_BY_NUM" in plan
