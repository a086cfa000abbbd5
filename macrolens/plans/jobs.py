"""Runnable jobs: each reads the collector's tables under ``root`` and returns a DataFrame.

Every function here has the signature ``(spark, root) -> DataFrame`` and uses
the documented defaults (run time 2027-01-01 00:00 UTC, 5-year lookback,
12-hour freshness, all series).  Jobs that must leave tables behind write
them under the session's shared work folder and return what they stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.functions import formatting as fmt
from macrolens.operators import catalog as cat_ops
from macrolens.operators import activity, alerts, breaks, changes, cleaning, comovement, correlation, cycles, intervals, landings, leads, lookback
from macrolens.operators import panel, repeats, seasonal, summary, vintages
from macrolens.operators.revisions import landing_revisions, withdrawn_dates
from macrolens.plans import reports, service, watchlists
from macrolens.session import materialize, run_folder
from macrolens.sources import payloads as pay
from macrolens.sources import snapshots as snap
from macrolens.sources import store
from macrolens.sources import tables as T

DEFAULT_AS_OF = lookback.DEFAULT_AS_OF
REPLAY_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
REPLAY_END = datetime(2027, 1, 1, tzinfo=timezone.utc)


# ----------------------------------------------------------------------------
# Shared inputs
# ----------------------------------------------------------------------------

def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean observations of every series whose newest landing loads."""
    raw = T.raw_observations(spark, root)
    return cleaning.clean_landings(landings.newest_landing_rows(raw), T.indicators(spark, root))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return landings.current_landings(T.raw_observations(spark, root))


# ----------------------------------------------------------------------------
# Landings, parsing and cleaning
# ----------------------------------------------------------------------------

def run_current_landings(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root)


def run_parse_observations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_observations(T.raw_observations(spark, root))


def run_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_missing(T.raw_observations(spark, root))


def run_dedup_last(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_last(T.raw_observations(spark, root))


def run_clean_series(spark: SparkSession, root: str) -> DataFrame:
    return clean_observations(spark, root)


def run_load_status(spark: SparkSession, root: str) -> DataFrame:
    raw = T.raw_observations(spark, root)
    return cleaning.load_status(landings.newest_landing_rows(raw))


def run_load_all_series(spark: SparkSession, root: str) -> DataFrame:
    """Writes observations (by series bucket) and load status; returns the observations."""
    out = run_folder(spark, "load_all_series")
    raw = T.raw_observations(spark, root)
    newest = landings.newest_landing_rows(raw)
    store.write_table(cleaning.load_status(newest), f"{out}/load_status")
    obs = cleaning.clean_landings(newest, T.indicators(spark, root))
    return store.write_by_series(obs, f"{out}/observations", sort_cols=["series_id", "date"])


def run_quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "quarantine_records")
    return store.write_table(cleaning.quarantine(_current(spark, root)), f"{out}/quarantine")


def run_landing_summary(spark: SparkSession, root: str) -> DataFrame:
    return landings.landing_summary(T.raw_observations(spark, root))


def run_orphan_series(spark: SparkSession, root: str) -> DataFrame:
    return landings.orphan_series(T.raw_observations(spark, root), T.indicators(spark, root))


def run_duplicate_dates(spark: SparkSession, root: str) -> DataFrame:
    from macrolens.operators.revisions import duplicate_dates

    return duplicate_dates(_current(spark, root))


def run_landing_revisions(spark: SparkSession, root: str) -> DataFrame:
    return landing_revisions(T.raw_observations(spark, root), T.indicators(spark, root))


def run_withdrawn_dates(spark: SparkSession, root: str) -> DataFrame:
    return withdrawn_dates(T.raw_observations(spark, root), T.indicators(spark, root))


def run_observation_vintages(spark: SparkSession, root: str) -> DataFrame:
    return vintages.observation_vintages(T.raw_observations(spark, root))


def run_known_at_panel(spark: SparkSession, root: str) -> DataFrame:
    return vintages.known_at_panel(T.raw_observations(spark, root))


# ----------------------------------------------------------------------------
# Per-series operators over clean observations
# ----------------------------------------------------------------------------

def run_select_series(spark: SparkSession, root: str) -> DataFrame:
    return lookback.select_series(clean_observations(spark, root))


def run_lookback_as_of(spark: SparkSession, root: str) -> DataFrame:
    return lookback.lookback_as_of(clean_observations(spark, root))


def run_lookback_from_latest(spark: SparkSession, root: str) -> DataFrame:
    return lookback.lookback_from_latest(clean_observations(spark, root))


def run_sort_series(spark: SparkSession, root: str) -> DataFrame:
    return changes.sort_series(clean_observations(spark, root))


def run_lag_diff(spark: SparkSession, root: str) -> DataFrame:
    return changes.lag_diff(clean_observations(spark, root))


def run_lag_pct_change(spark: SparkSession, root: str) -> DataFrame:
    return changes.lag_pct_change(clean_observations(spark, root))


def run_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return changes.year_over_year(clean_observations(spark, root), T.indicators(spark, root))


def run_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    obs = clean_observations(spark, root).select("series_id", "date", "value")
    return changes.rolling_stats(obs)


def run_rolling_bands(spark: SparkSession, root: str) -> DataFrame:
    return changes.rolling_bands(clean_observations(spark, root))


def run_band_breaches(spark: SparkSession, root: str) -> DataFrame:
    return changes.band_breaches(changes.rolling_bands(clean_observations(spark, root)))


def run_last_n(spark: SparkSession, root: str) -> DataFrame:
    return summary.last_n(clean_observations(spark, root))


def run_latest_value(spark: SparkSession, root: str) -> DataFrame:
    return summary.latest_value(clean_observations(spark, root))


def run_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summary.series_coverage(clean_observations(spark, root))


def run_period_stats(spark: SparkSession, root: str) -> DataFrame:
    return summary.period_stats(clean_observations(spark, root))


def run_period_changes(spark: SparkSession, root: str) -> DataFrame:
    return summary.period_changes(clean_observations(spark, root))


def run_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return summary.trend_fit(clean_observations(spark, root))


def run_detect_trend(spark: SparkSession, root: str) -> DataFrame:
    return summary.detect_trend(clean_observations(spark, root))


def run_round_metrics(spark: SparkSession, root: str) -> DataFrame:
    return summary.round_metrics(summary.trend_fit(clean_observations(spark, root)))


def run_rolling_trend_history(spark: SparkSession, root: str) -> DataFrame:
    return summary.rolling_trend_history(clean_observations(spark, root))


def run_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return summary.summary_stats(clean_observations(spark, root))


def run_date_labels(spark: SparkSession, root: str) -> DataFrame:
    return clean_observations(spark, root).select(
        "series_id", "date", fmt.month_label("date").alias("month_label"), fmt.month_key("date").alias("month_key")
    )


# ----------------------------------------------------------------------------
# Catalog
# ----------------------------------------------------------------------------

def run_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.series_catalog(T.indicators(spark, root), T.category_order(spark, root))


def run_attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.attach_metadata(clean_observations(spark, root), T.indicators(spark, root))


def run_group_by_category(spark: SparkSession, root: str) -> DataFrame:
    ids = cat_ops.displayed_series(clean_observations(spark, root))
    return cat_ops.group_by_category(ids, T.indicators(spark, root), T.category_order(spark, root))


def run_validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.validate_catalog(T.indicators(spark, root), T.category_order(spark, root))


def run_category_trend_counts(spark: SparkSession, root: str) -> DataFrame:
    obs = clean_observations(spark, root)
    cats = T.category_order(spark, root)
    grouped = cat_ops.group_by_category(cat_ops.displayed_series(obs), T.indicators(spark, root), cats)
    return cat_ops.category_trend_counts(cats, grouped, summary.detect_trend(obs))


# ----------------------------------------------------------------------------
# Monthly panels and correlation
# ----------------------------------------------------------------------------

def run_resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    return panel.resample_monthly(clean_observations(spark, root))


def run_align_outer(spark: SparkSession, root: str) -> DataFrame:
    return panel.align_outer(materialize(panel.resample_monthly(clean_observations(spark, root))))


def run_align_complete(spark: SparkSession, root: str) -> DataFrame:
    return panel.align_complete(materialize(panel.resample_monthly(clean_observations(spark, root))))


def run_recent_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_panel(clean_observations(spark, root))


def run_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.correlation_for(clean_observations(spark, root))


def run_approx_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    monthly, members = reports.correlation_inputs(clean_observations(spark, root))
    return correlation.approx_correlation_matrix(monthly, members)


def run_top_correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return correlation.top_correlated_pairs(*reports.correlation_inputs(clean_observations(spark, root)))


# ----------------------------------------------------------------------------
# Intervals
# ----------------------------------------------------------------------------

def run_flag_intervals(spark: SparkSession, root: str) -> DataFrame:
    return intervals.flag_intervals(clean_observations(spark, root), T.recession_periods(spark, root))


def run_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    return intervals.interval_stats(clean_observations(spark, root), T.recession_periods(spark, root))


def run_overlap_intervals(spark: SparkSession, root: str) -> DataFrame:
    visible = lookback.lookback_as_of(clean_observations(spark, root))
    return intervals.overlap_intervals(visible, T.recession_periods(spark, root))


# ----------------------------------------------------------------------------
# Display signals and report tables
# ----------------------------------------------------------------------------

def run_delta_signal(spark: SparkSession, root: str) -> DataFrame:
    s = summary.summary_stats(clean_observations(spark, root))
    meta = T.indicators(spark, root).select("series_id", "unit", "invert_signal")
    return s.join(meta, "series_id", "left").select(
        "series_id",
        "mom_change",
        fmt.delta_text("mom_change", "unit").alias("delta_text"),
        fmt.delta_class("mom_change", "invert_signal").alias("delta_class"),
    )


def run_trend_signal(spark: SparkSession, root: str) -> DataFrame:
    t = summary.detect_trend(clean_observations(spark, root))
    meta = T.indicators(spark, root).select("series_id", "invert_signal")
    return t.join(meta, "series_id", "left").select(
        "series_id",
        "direction",
        fmt.trend_text("direction", "invert_signal").alias("trend_text"),
        fmt.trend_class("direction", "invert_signal").alias("trend_class"),
    )


def run_format_value(spark: SparkSession, root: str) -> DataFrame:
    s = summary.summary_stats(clean_observations(spark, root))
    meta = T.indicators(spark, root).select("series_id", "unit")
    return s.join(meta, "series_id", "left").select(
        "series_id", "current", fmt.format_value("current", "unit").alias("value_text")
    )


def run_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_report(clean_observations(spark, root), T.indicators(spark, root))


def run_series_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.series_report(
        clean_observations(spark, root),
        T.indicators(spark, root),
        T.category_order(spark, root),
        T.recession_periods(spark, root),
    )


def run_yoy_panel(spark: SparkSession, root: str) -> DataFrame:
    return reports.yoy_panel(clean_observations(spark, root))


def run_correlation_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.correlation_report(clean_observations(spark, root), T.indicators(spark, root))


def run_recent_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_table(clean_observations(spark, root), T.indicators(spark, root))


def run_build_dashboard(spark: SparkSession, root: str) -> DataFrame:
    from macrolens.plans.dashboard import build_dashboard

    return build_dashboard(spark, root, run_folder(spark, "build_dashboard"))


# ----------------------------------------------------------------------------
# Watchlists
# ----------------------------------------------------------------------------

def run_watchlist_kpis(spark: SparkSession, root: str) -> DataFrame:
    return watchlists.watchlist_kpis(
        clean_observations(spark, root), T.indicators(spark, root), T.watchlists(spark, root), T.watchlist_series(spark, root)
    )


def run_watchlist_correlations(spark: SparkSession, root: str) -> DataFrame:
    return watchlists.watchlist_correlations(
        clean_observations(spark, root), T.watchlists(spark, root), T.watchlist_series(spark, root)
    )


def run_watchlist_yoy_panels(spark: SparkSession, root: str) -> DataFrame:
    return watchlists.watchlist_yoy_panels(
        clean_observations(spark, root), T.watchlists(spark, root), T.watchlist_series(spark, root)
    )


# ----------------------------------------------------------------------------
# Payloads and the snapshot store
# ----------------------------------------------------------------------------

def run_parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return pay.parse_payloads(T.payloads(spark, root))


def run_payload_failures(spark: SparkSession, root: str) -> DataFrame:
    return pay.payload_failures(T.payloads(spark, root))


def run_ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Writes snapshots, quarantined responses and load status; returns the records."""
    out = run_folder(spark, "ingest_payloads")
    p = T.payloads(spark, root)
    checked = materialize(pay.verdicts(p))
    records = store.write_table(pay.ingest_records(p, checked), f"{out}/records")
    store.write_table(snap.snapshot_rows(records), f"{out}/snapshots")
    store.write_table(pay.failures_of(checked), f"{out}/quarantine")
    store.write_table(pay.ingest_status(p, checked), f"{out}/load_status")
    return records


def run_scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snap.scan_snapshots(T.snapshots(spark, root))


def run_write_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stores each series' current landing whole, over the existing snapshot store."""
    out = run_folder(spark, "write_snapshots")
    updates = snap.snapshot_rows(_current(spark, root))
    stored = snap.replace_series(T.snapshots(spark, root), updates)
    store.write_table(stored, f"{out}/snapshots")
    return store.write_table(updates, f"{out}/written")


def run_stale_series(spark: SparkSession, root: str) -> DataFrame:
    return snap.stale_series(T.indicators(spark, root), T.snapshots(spark, root))


def run_refresh_store(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "refresh_store")
    refreshed = snap.refresh_store(T.snapshots(spark, root), T.payloads(spark, root))
    return store.write_table(refreshed, f"{out}/snapshots")


def run_refresh_series(spark: SparkSession, root: str) -> DataFrame:
    refreshed = snap.refresh_store(T.snapshots(spark, root), T.payloads(spark, root))
    recs = landings.by_series(snap.scan_snapshots(refreshed))
    return cleaning.clean_landings(recs, T.indicators(spark, root))


def run_load_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Writes observations and a load status row per snapshot series; returns observations."""
    observations, _ = service.load_store(T.snapshots(spark, root), T.indicators(spark, root), run_folder(spark, "load_from_snapshots"))
    return observations


def run_replay_refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    return snap.replay_refresh_runs(T.snapshots(spark, root), T.payloads(spark, root), REPLAY_START, REPLAY_END)


# ----------------------------------------------------------------------------
# Incremental, streaming, resumable and forecasting jobs
# ----------------------------------------------------------------------------

def _maintained(spark: SparkSession, root: str, job: str):
    """Tables kept from run to run in a folder named for the job and its source."""
    from macrolens.plans.refresh import run_key
    from macrolens.streaming.observations import maintain_observations

    source = T.table_path(root, "raw_observations").replace(".parquet", "*.parquet")
    return maintain_observations(spark, source, T.indicators(spark, root), run_folder(spark, job, run_key(source)))


def run_incremental_observations(spark: SparkSession, root: str) -> DataFrame:
    """Handles the landings added since the last run; returns all current observations."""
    return _maintained(spark, root, "incremental_observations").current("observations")


def run_stream_observations(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "stream_observations").current("observations")


def run_stream_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return _maintained(spark, root, "stream_latest_values").current("latest")


def run_resume_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes the store in chunks under a folder named for the inputs, resuming if present."""
    from macrolens.plans.refresh import DEFAULT_CHUNKS, input_state, resumable_refresh, run_key

    inputs = [input_state(T.read_table(spark, root, name)) for name in ("snapshots", "payloads")]
    key = run_key(root, *inputs, DEFAULT_AS_OF.isoformat(), snap.DEFAULT_TTL, False, DEFAULT_CHUNKS)
    run_dir = run_folder(spark, "resume_refresh", key)
    return resumable_refresh(spark, T.snapshots(spark, root), T.payloads(spark, root), run_dir)


def run_forecast_series(spark: SparkSession, root: str) -> DataFrame:
    from macrolens.operators.forecast import forecast_series

    return forecast_series(clean_observations(spark, root))


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    from macrolens.operators.forecast import forecast_backtest

    return forecast_backtest(clean_observations(spark, root))


def run_leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    return leads.leading_indicators(clean_observations(spark, root), T.indicators(spark, root))


def run_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.threshold_alerts(T.raw_observations(spark, root), T.indicators(spark, root), T.alert_rules(spark, root))


def run_turning_points(spark: SparkSession, root: str) -> DataFrame:
    return cycles.turning_points(clean_observations(spark, root))


def run_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    return breaks.trend_breaks(clean_observations(spark, root))


def run_seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.seasonal_adjustment(clean_observations(spark, root))


def run_correlation_groups(spark: SparkSession, root: str) -> DataFrame:
    return comovement.correlation_groups(clean_observations(spark, root))


def run_repeated_series(spark: SparkSession, root: str) -> DataFrame:
    return repeats.repeated_series(clean_observations(spark, root))


def run_activity_index(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_index(clean_observations(spark, root), T.indicators(spark, root))


def run_series_frequency(spark: SparkSession, root: str) -> DataFrame:
    from macrolens.operators.frequency import series_frequency

    return series_frequency(clean_observations(spark, root))
