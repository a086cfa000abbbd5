"""The snapshot store: one row per series holding its whole raw history.

Storing a series' history as one array row makes "replace the series whole"
a row replacement: dates withdrawn upstream disappear with the old row, and
no per-date upsert can leave stale records behind.  Each refresh writes a new
store version; readers never see a half-written store.

Freshness compares timestamps as absolute instants (``unix_micros``), so
the session time zone never changes a verdict.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.operators.cleaning import CURRENT_LANDINGS_SQL, clean_cte
from macrolens.operators.lookback import DEFAULT_AS_OF, as_of_literal, as_utc
from macrolens.sources.payloads import PAYLOAD_CHECKS_CTE, RECORDS_JSON
from macrolens.sources.payloads import RECORDS_TYPE, newest_by_series, records_of, usable_responses

DEFAULT_TTL = timedelta(hours=12)
STORE_COLUMNS = ["series_id", "fetched_at", "records"]


def _micros(td: timedelta) -> int:
    return int(td.total_seconds() * 1_000_000)


def age_micros(as_of: datetime, ts: str) -> F.Column:
    return F.unix_micros(as_of_literal(as_of)) - F.unix_micros(F.col(ts))


def scan_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per stored record with its 0-based position; NULL or empty arrays give none."""
    return snapshots.select("series_id", "fetched_at", F.posexplode("records").alias("seq", "_rec")).select(
        "series_id",
        "fetched_at",
        F.col("seq").cast("bigint").alias("seq"),
        F.col("_rec.date").alias("date"),
        F.col("_rec.value").alias("value"),
    )


def snapshot_rows(landings: DataFrame) -> DataFrame:
    """One store row per landing: its (date, value) records in delivered order.

    Repeated deliveries of a record are kept once.  The array is one series'
    history, the unit the store replaces.
    """
    recs = landings.dropDuplicates(["series_id", "fetched_at", "seq"])
    return recs.groupBy("series_id", "fetched_at").agg(
        F.sort_array(F.collect_list(F.struct("seq", "date", "value"))).alias("_recs")
    ).select(
        "series_id",
        "fetched_at",
        F.transform("_recs", lambda r: F.struct(r["date"].alias("date"), r["value"].alias("value")))
        .cast(RECORDS_TYPE)
        .alias("records"),
    )


def replace_series(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store with every series of ``updates`` replaced whole; the rest untouched."""
    kept = store.select(*STORE_COLUMNS).join(updates.select("series_id"), "series_id", "left_anti")
    return kept.unionByName(updates.select(*STORE_COLUMNS))


def stale_series(
    catalog: DataFrame, snapshots: DataFrame, as_of: datetime = DEFAULT_AS_OF, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Catalogued series with no snapshot or one at least ``ttl`` old at ``as_of``."""
    stored = snapshots.select("series_id", F.col("fetched_at").alias("stored_at"))
    age = age_micros(as_of, "stored_at")
    return (
        catalog.select("series_id")
        .join(stored, "series_id", "left")
        .filter(F.col("stored_at").isNull() | (age >= F.lit(_micros(ttl))))
        .select("series_id", "stored_at", F.floor(age / F.lit(1_000_000)).cast("bigint").alias("age_seconds"))
    )


def refresh_plan(
    snapshots: DataFrame,
    payloads: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    ttl: timedelta = DEFAULT_TTL,
    force: bool = False,
) -> DataFrame:
    """Per series: ``source`` (kept, replaced, new), its new ``fetched_at`` and the chosen ``fetch_id``.

    Fresh snapshots stay unless ``force``.  Others take the newest usable
    response fetched after the snapshot (any, for a series without one); when
    there is none, the old snapshot stays, so a failed fetch never loses data.
    """
    snap = snapshots.select("series_id", F.col("fetched_at").alias("_s_fa"))
    usable = usable_responses(payloads).filter(F.col("fetched_at") <= as_of_literal(as_of))
    newer = usable.join(snap, "series_id", "left").filter(
        F.col("_s_fa").isNull() | (F.col("fetched_at") > F.col("_s_fa"))
    ).select("fetch_id", "series_id", "fetched_at")
    best = newest_by_series(newer).select("series_id", F.col("fetched_at").alias("_n_fa"), "fetch_id")
    both = snap.join(best, "series_id", "full")
    fresh = F.col("_s_fa").isNotNull() & (
        (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(F.col("_s_fa"))) < F.lit(_micros(ttl))
    )
    keep_old = (fresh & F.lit(not force)) | F.col("_n_fa").isNull()
    source = (
        F.when(keep_old, F.lit("kept"))
        .when(F.col("_s_fa").isNotNull(), F.lit("replaced"))
        .otherwise(F.lit("new"))
    )
    return both.select(
        "series_id",
        source.alias("source"),
        F.when(keep_old, F.col("_s_fa")).otherwise(F.col("_n_fa")).alias("fetched_at"),
        F.when(keep_old, F.lit(None).cast("long")).otherwise(F.col("fetch_id")).alias("fetch_id"),
    )


def kept_rows(plan: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Old store rows of the series that a refresh plan keeps."""
    kept = plan.filter(F.col("source") == "kept").select("series_id", "source")
    return kept.join(snapshots.select(*STORE_COLUMNS), "series_id").select(*STORE_COLUMNS, "source")


def fresh_rows(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """New store rows, parsed from the responses that a refresh plan chose."""
    taken = plan.filter(F.col("source") != "kept").select("series_id", "source", "fetched_at", "fetch_id")
    return records_of(taken, payloads).select(*STORE_COLUMNS, "source")


def refresh_store(
    snapshots: DataFrame,
    payloads: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    ttl: timedelta = DEFAULT_TTL,
    force: bool = False,
) -> DataFrame:
    """The store after one refresh at ``as_of``, with ``source`` kept, replaced or new."""
    plan = refresh_plan(snapshots, payloads, as_of, ttl, force)
    return kept_rows(plan, snapshots).unionByName(fresh_rows(plan, payloads))


def _replay_fold(start_us: int, step_us: int, ttl_us: int):
    """Per-series fold over run windows: which window's response each run takes."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("k")
        stored = pdf["stored_us"].iloc[0]
        has_row = not pd.isna(stored)
        fa = int(stored) if has_row else None
        chosen = None
        replaced = False
        for k, cand, fid in zip(pdf["k"], pdf["cand_us"], pdf["fetch_id"]):
            if pd.isna(k):
                continue
            t_k = start_us + int(k) * step_us
            stale = (fa is None) or (t_k - fa >= ttl_us)
            if stale and (fa is None or int(cand) > fa):
                fa = int(cand)
                chosen = int(fid)
                replaced = True
        return pd.DataFrame(
            {
                "series_id": [pdf["series_id"].iloc[0]],
                "fetch_id": [chosen if replaced else None],
                "had_row": [has_row],
            }
        )

    return run


def replay_refresh_runs(
    snapshots: DataFrame,
    payloads: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = DEFAULT_TTL,
    ttl: timedelta = DEFAULT_TTL,
    force_fold: bool = False,
) -> DataFrame:
    """The store after scheduled refreshes at start + k*step (k >= 1) up to ``end``.

    Each run only sees responses fetched since the previous run, so per series
    only the newest response of each run window can matter: responses are first
    reduced to that (at most one per run).  When ``ttl <= step`` the outcome
    follows from the newest window alone (an aggregate); otherwise a small
    per-series fold over those windows decides which of them were taken.
    """
    start_us = int(as_utc(start).timestamp() * 1_000_000)
    end_us = int(as_utc(end).timestamp() * 1_000_000)
    step_us, ttl_us = _micros(step), _micros(ttl)
    n_runs = (end_us - start_us) // step_us
    fa_us = F.unix_micros("fetched_at")
    window_k = F.ceil((fa_us - F.lit(start_us)) / F.lit(step_us)).cast("long")
    usable = usable_responses(payloads).withColumn("k", window_k).filter(
        (F.col("k") >= 1) & (F.col("k") <= n_runs)
    )
    per_window = usable.groupBy("series_id", "k").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_b")).select(
        "series_id", "k", F.unix_micros("_b.fetched_at").alias("cand_us"), F.col("_b.fetch_id").alias("fetch_id")
    )
    stored = snapshots.select("series_id", F.unix_micros("fetched_at").alias("stored_us"))
    if ttl_us <= step_us and not force_fold:
        # Once a run takes a response, every later run is at least ``step``
        # after it and so finds the series stale again: the final row is the
        # newest candidate, provided it could be taken against the starting
        # snapshot (taking any earlier one implies this one is taken too).
        last = per_window.groupBy("series_id").agg(F.max(F.struct("k", "cand_us", "fetch_id")).alias("_l")).select(
            "series_id", F.col("_l.k").alias("k"), F.col("_l.cand_us").alias("cand_us"), F.col("_l.fetch_id").alias("fetch_id")
        )
        t_k = F.lit(start_us) + F.col("k") * F.lit(step_us)
        joined = last.join(stored, "series_id", "left")
        eligible = F.col("stored_us").isNull() | (
            (t_k - F.col("stored_us") >= F.lit(ttl_us)) & (F.col("cand_us") > F.col("stored_us"))
        )
        taken = joined.filter(eligible).select("series_id", "fetch_id", F.col("stored_us").isNotNull().alias("had_row"))
    else:
        joined = per_window.join(stored, "series_id", "full").select("series_id", "k", "cand_us", "fetch_id", "stored_us")
        decided = joined.groupBy("series_id").applyInPandas(
            _replay_fold(start_us, step_us, ttl_us), "series_id string, fetch_id long, had_row boolean"
        )
        taken = decided.filter(F.col("fetch_id").isNotNull())
    fetch_times = usable_responses(payloads).select("fetch_id", "fetched_at")
    new_rows = records_of(taken.join(fetch_times, "fetch_id"), payloads).select(
        "series_id", "fetched_at", "records", F.when(F.col("had_row"), "replaced").otherwise("new").alias("source")
    )
    old_rows = snapshots.join(taken.select("series_id"), "series_id", "left_anti").select(
        *STORE_COLUMNS, F.lit("kept").alias("source")
    )
    return old_rows.unionByName(new_rows)


# ----------------------------------------------------------------------------
# DuckDB statements of the same results (run time 2027-01-01 00:00 UTC, 12 hours).
# ----------------------------------------------------------------------------

SCAN_SNAPSHOTS_SQL = """
SELECT series_id, fetched_at, CAST(i - 1 AS BIGINT) AS seq, records[i].date AS date, records[i].value AS value
FROM snapshots, LATERAL generate_series(1, len(records)) AS g(i)
WHERE records IS NOT NULL AND len(records) > 0"""

STALE_SERIES_SQL = """
SELECT i.series_id, s.fetched_at AS stored_at,
  (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(s.fetched_at)) // 1000000 AS age_seconds
FROM indicators i LEFT JOIN snapshots s USING (series_id)
WHERE s.fetched_at IS NULL OR epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(s.fetched_at) >= CAST(43200000000 AS BIGINT)"""


def read_json_snapshots(spark, folder: str) -> DataFrame:
    """A snapshot store from a folder of ``<series_id>.json`` files.

    Each file holds one series' raw history as a JSON array of records with
    ``date`` and ``value``; the file name gives the series and the file's
    modification time its ``fetched_at``.  Files are read whole (one row per
    file) and parsed with a declared schema, so this imports a per-series file
    cache into the same table shape the store uses.  Unparseable files give a
    NULL ``records`` array, which loading then rejects.
    """
    files = spark.read.text(f"{folder.rstrip('/')}/*.json", wholetext=True).select(
        "value", "_metadata.file_name", "_metadata.file_modification_time"
    )
    return files.select(
        F.regexp_replace("file_name", r"\.json$", "").alias("series_id"),
        F.col("file_modification_time").alias("fetched_at"),
        F.from_json("value", RECORDS_TYPE).alias("records"),
    )


def write_json_snapshots(store: DataFrame, folder: str) -> None:
    """Write a store as JSON lines partitioned by series (one folder per series)."""
    store.select("series_id", "fetched_at", "records").write.mode("overwrite").partitionBy("series_id").json(folder)


# Refresh at 2027-01-01 00:00 UTC with a 12-hour lifetime, not forced.
REFRESHED_STORE_SQL = PAYLOAD_CHECKS_CTE + f"""
, snap AS (SELECT series_id, fetched_at AS s_fa, records AS s_rec FROM snapshots)
, cand AS (
  SELECT c.fetch_id, c.series_id, c.fetched_at, c.body FROM checked c LEFT JOIN snap s USING (series_id)
  WHERE c.reason IS NULL AND c.fetched_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
    AND (s.s_fa IS NULL OR c.fetched_at > s.s_fa)
), ranked AS (
  SELECT series_id, fetched_at AS n_fa, {RECORDS_JSON} AS n_rec,
    row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM cand
), newest AS (SELECT series_id, n_fa, n_rec FROM ranked WHERE rn = 1)
, paired AS (SELECT * FROM snap FULL JOIN newest USING (series_id))
, decided AS (
  SELECT *, ((s_fa IS NOT NULL AND epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(s_fa) < CAST(43200000000 AS BIGINT))
             OR n_fa IS NULL) AS keep
  FROM paired
), refreshed AS (
  SELECT series_id, CASE WHEN keep THEN s_fa ELSE n_fa END AS fetched_at,
    CASE WHEN keep THEN s_rec ELSE n_rec END AS records,
    CASE WHEN keep THEN 'kept' WHEN s_fa IS NOT NULL THEN 'replaced' ELSE 'new' END AS source
  FROM decided
)"""

REFRESH_STORE_SQL = REFRESHED_STORE_SQL + "\nSELECT series_id, fetched_at, records, source FROM refreshed"

REFRESH_SERIES_SQL = clean_cte(
    REFRESHED_STORE_SQL
    + """
SELECT series_id, fetched_at, CAST(i - 1 AS BIGINT) AS seq, records[i].date AS date, records[i].value AS value
FROM refreshed, LATERAL generate_series(1, len(records)) AS g(i) WHERE records IS NOT NULL AND len(records) > 0"""
) + "\nSELECT series_id, date, value, yoy_pct, series_name FROM clean"

LOAD_FROM_SNAPSHOTS_SQL = clean_cte(SCAN_SNAPSHOTS_SQL) + "\nSELECT series_id, date, value, yoy_pct, series_name FROM clean"

WRITE_SNAPSHOTS_SQL = f"""
WITH current AS ({CURRENT_LANDINGS_SQL})
SELECT series_id, fetched_at, list({{'date': date, 'value': value}} ORDER BY seq) AS records
FROM current GROUP BY series_id, fetched_at"""
