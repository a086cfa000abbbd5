"""Physical-plan checks: what each job may and may not plan."""

from __future__ import annotations

import os
import re

import pytest

from macrolens.plans import jobs, reports
from macrolens.sources import tables as T

PANDAS_ALLOWED = {
    "correlation_matrix", "approx_correlation_matrix", "correlation_report", "top_correlated_pairs", "replay_refresh_runs",
    # One series' history at a time, by a dynamic programme or local regressions.
    "turning_points", "trend_breaks", "seasonal_adjustment",
}
NESTED_LOOP_ALLOWED = {"overlap_intervals"}

JOBS = sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_") and n != "run_folder")
WRITING = {
    "load_all_series", "quarantine_records", "ingest_payloads", "write_snapshots", "refresh_store", "load_from_snapshots",
    "build_dashboard", "incremental_observations", "stream_observations", "stream_latest_values", "resume_refresh",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", [j for j in JOBS if j not in WRITING])
def test_no_cartesian_or_row_python(spark, root, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, root))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in PANDAS_ALLOWED:
        assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_cleaning_shuffles_log_rows_once_by_series(spark, root):
    plan = jobs.clean_observations(spark, root)._jdf.queryExecution().executedPlan().toString()
    # the landing keys are aggregated (a small exchange); the log rows cross one exchange
    by_series = re.findall(r"Exchange hashpartitioning\(series_id#\d+, \d+\), REPARTITION_BY_COL", plan)
    assert len(by_series) == 1
    assert re.search(r"(BroadcastHashJoin|SortMergeJoin) .*LeftSemi", plan)


def test_series_selection_reaches_the_scan(spark, root):
    obs = jobs.clean_observations(spark, root)
    cards = reports.kpi_report(obs, T.indicators(spark, root), ids=["P00RSN", "P00STN"])
    plan = cards._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(cards)
    assert re.search(r"PushedFilters: \[[^\]]*In\(series_id", physical) or "In(series_id" in physical, plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(jobs.run_landing_summary(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("date" not in s and "value" not in s for s in schemas)
