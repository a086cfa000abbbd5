"""Watchlist tables against the single-selection reports run per watchlist."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from macrolens.plans import jobs, reports, watchlists
from macrolens.sources import tables as T


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    root = os.path.join(data_root, "odd")
    obs = jobs.clean_observations(spark, root).cache()
    wl = T.watchlists(spark, root)
    ws = T.watchlist_series(spark, root)
    picks = {}
    for r in wl.select("watchlist_id", "lookback_years").collect():
        ids = sorted({x["series_id"] for x in ws.filter(F.col("watchlist_id") == r["watchlist_id"]).select("series_id").collect()})
        picks[r["watchlist_id"]] = (ids, r["lookback_years"] or 5)
    return root, obs, wl, ws, dict(sorted(picks.items())[:6])


def test_watchlist_kpis_match_per_watchlist_cards(spark, inputs):
    root, obs, wl, ws, picks = inputs
    cat = T.indicators(spark, root)
    got = watchlists.watchlist_kpis(obs, cat, wl, ws).drop("position").collect()
    for wid, (ids, years) in picks.items():
        mine = sorted(tuple(r)[1:] for r in got if r["watchlist_id"] == wid)
        want = sorted(tuple(r) for r in reports.kpi_report(obs, cat, ids, years).collect())
        assert mine == want


def test_watchlist_correlations_match_per_watchlist_tables(spark, inputs):
    root, obs, wl, ws, picks = inputs
    cat = T.indicators(spark, root)
    got = watchlists.watchlist_correlations(obs, wl, ws).collect()
    for wid, (ids, years) in picks.items():
        mine = {(r["series_a"], r["series_b"]): r["r"] for r in got if r["watchlist_id"] == wid}
        want = {(r["series_a"], r["series_b"]): r["r"] for r in reports.correlation_report(obs, cat, ids, years).collect()}
        assert mine == want


def test_watchlist_yoy_panels_match_per_watchlist_panels(spark, inputs):
    root, obs, wl, ws, picks = inputs
    got = watchlists.watchlist_yoy_panels(obs, wl, ws).collect()
    for wid, (ids, years) in picks.items():
        mine = sorted((r["month"], r["series_id"], r["yoy_pct"]) for r in got if r["watchlist_id"] == wid)
        want = sorted(tuple(r) for r in reports.yoy_panel(obs, years=years, ids=ids).collect())
        assert mine == want
