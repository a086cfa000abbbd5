"""The scheduled run against the observations service.

``refresh_from_service`` chains what a run does: request stale series, store
the responses, refresh the snapshot store from them, and clean the new store.
Everything it writes lies in the run's own folder, and the next run starts from
there: it takes this run's ``snapshots`` and ``payloads`` as its inputs.

``changed_cards`` then tells the owners of saved watchlists which of their
readings cards changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators import cleaning, landings
from macrolens.operators.lookback import DEFAULT_AS_OF
from macrolens.plans.watchlists import watchlist_kpis
from macrolens.sources import payloads as pay
from macrolens.sources import snapshots as snap
from macrolens.sources import store
from macrolens.sources.fetch import Transport, fetch_series


@dataclass(frozen=True)
class ServiceRun:
    """What one run wrote."""

    snapshots: DataFrame
    payloads: DataFrame
    responses: DataFrame
    observations: DataFrame
    load_status: DataFrame


def load_store(snapshots: DataFrame, catalog: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Clean every stored history; writes and returns observations and load status.

    A series whose history is NULL, empty or malformed has a status row and no
    observations.
    """
    records = landings.by_series(snap.scan_snapshots(snapshots))
    verdicts = cleaning.landing_verdicts(records)
    status = snapshots.select("series_id", "fetched_at").join(verdicts.drop("fetched_at"), "series_id", "left").select(
        "series_id",
        "fetched_at",
        F.coalesce("ok", F.lit(False)).alias("ok"),
        F.when(F.col("ok").isNull(), "empty").otherwise(F.col("reason")).alias("reason"),
        F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records"),
        F.coalesce("n_bad", F.lit(0).cast("bigint")).alias("n_bad"),
    )
    status = store.write_table(status, f"{out}/load_status")
    obs = cleaning.clean_landings(records, catalog)
    return store.write_by_series(obs, f"{out}/observations", sort_cols=["series_id", "date"]), status


def series_to_fetch(
    catalog: DataFrame, snapshots: DataFrame, as_of: datetime = DEFAULT_AS_OF, ttl: timedelta = snap.DEFAULT_TTL, force: bool = False
) -> DataFrame:
    """Catalogued series that a run requests: the stale ones, or all with ``force``."""
    return (catalog if force else snap.stale_series(catalog, snapshots, as_of, ttl)).select("series_id").distinct()


def refresh_from_service(
    catalog: DataFrame,
    snapshots: DataFrame,
    payloads: DataFrame,
    transport: Transport,
    out: str,
    as_of: datetime = DEFAULT_AS_OF,
    ttl: timedelta = snap.DEFAULT_TTL,
    force: bool = False,
    recorded: DataFrame | None = None,
    **fetching,
) -> ServiceRun:
    """Fetch stale series, store the responses under ``out``, refresh the store and clean it.

    Responses bear the run's time ``as_of``, so the refreshed series are fresh
    for a next run.  A series whose request fails keeps what the refresh gives
    it without that response, and no series affects another.  ``recorded`` adds
    columns to the requests, by ``series_id``, for a transport that replays
    them; ``fetching`` goes to ``fetch_series``.
    """
    wanted = series_to_fetch(catalog, snapshots, as_of, ttl, force)
    requests = wanted if recorded is None else wanted.join(recorded, "series_id", "left")
    responses = fetch_series(requests, transport, f"{out}/responses", at=as_of, **fetching)
    known = payloads.unionByName(responses)
    refreshed = store.write_table(snap.refresh_store(snapshots, known, as_of, ttl, force), f"{out}/snapshots")
    store.write_table(pay.payload_failures(responses), f"{out}/failed_requests")
    observations, status = load_store(refreshed, catalog, out)
    return ServiceRun(refreshed.select(*snap.STORE_COLUMNS), known, responses, observations, status)


CARD_TEXTS = ["value_text", "delta_text", "trend_text", "current_label"]


def changed_cards(old: DataFrame, new: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Cards of saved watchlists that came, went or read differently, with the watchlist's owner."""
    side = lambda cards, name: cards.select("watchlist_id", "series_id", F.struct(*CARD_TEXTS).alias(name))
    both = side(old, "old").join(side(new, "new"), ["watchlist_id", "series_id"], "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    owners = watchlists.select("watchlist_id", "owner").dropDuplicates(["watchlist_id"])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).join(owners, "watchlist_id").select(
        "watchlist_id",
        "series_id",
        "owner",
        change.alias("change"),
        F.col("old.value_text").alias("old_value_text"),
        F.col("old.current_label").alias("old_label"),
        F.col("new.value_text").alias("new_value_text"),
        F.col("new.current_label").alias("new_label"),
    )


def scheduled_update(
    catalog: DataFrame,
    snapshots: DataFrame,
    payloads: DataFrame,
    watchlists: DataFrame,
    watchlist_series: DataFrame,
    transport: Transport,
    out: str,
    **options,
) -> tuple[ServiceRun, DataFrame]:
    """Refresh from the service, write every watchlist's new cards, and return the changed ones.

    ``options`` are those of ``refresh_from_service``.  The old cards come from
    ``snapshots`` as they were stored.
    """
    before, _ = load_store(snapshots, catalog, f"{out}/before")
    run = refresh_from_service(catalog, snapshots, payloads, transport, out, **options)
    cards = lambda obs, path: store.write_table(watchlist_kpis(obs, catalog, watchlists, watchlist_series), path)
    old, new = cards(before, f"{out}/before/cards"), cards(run.observations, f"{out}/cards")
    return run, store.write_table(changed_cards(old, new, watchlists), f"{out}/changed_cards")
