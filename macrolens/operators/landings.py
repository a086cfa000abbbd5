"""Landing selection over the landed records log.

A landing is every record of one series fetched at one ``fetched_at``; each
landing is the full history as fetched then.  The newest landing of a series
supersedes the older ones whole.

Scale: one series may be landed far more often than the rest, so its rows can
be a large share of the log.  Landing choice therefore aggregates first (one
row per series, combined map-side) and then semi-joins on
``(series_id, fetched_at)``; no step shuffles the whole log on ``series_id``
alone.  Only the chosen landing, whose size is bounded by the length of one
series' history, is then hash-partitioned by ``series_id`` so every later
per-series step (dedup, windows, aggregates) reuses that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macrolens.session import materialize

RECORD_KEY = ["series_id", "fetched_at", "seq"]
LANDING_KEY = ["series_id", "fetched_at"]


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (series_id, fetched_at, seq); repeated deliveries are copies."""
    return raw.dropDuplicates(RECORD_KEY)


def landings(raw: DataFrame) -> DataFrame:
    """One row per landing with its record counts."""
    return raw.groupBy(*LANDING_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("n_records"),
    )


def current_landing_keys(raw: DataFrame) -> DataFrame:
    """(series_id, fetched_at) of each series' newest landing."""
    return raw.groupBy("series_id").agg(F.max("fetched_at").alias("fetched_at"))


# Landed records for each task of the steps that work by series.
TASK_RECORDS = 1 << 19


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``; long tables get more partitions, not larger ones."""
    tasks = n_rows // TASK_RECORDS
    if tasks < 2:
        return df.repartition(*keys)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def by_series(df: DataFrame, n_records: int = 0) -> DataFrame:
    """Hash-partition by series so per-series steps share one exchange.

    ``n_records`` is the size of the log that ``df`` comes from.
    """
    return spread(df, n_records, "series_id")


# Largest size of the landing keys (one per series) shipped to every task.
BROADCAST_KEY_BYTES = 128 << 20
# What a row takes in a broadcast table besides the text of its id.
_KEY_ROW_BYTES = 64


def checked_keys(keys: DataFrame, max_bytes: int = BROADCAST_KEY_BYTES) -> DataFrame:
    """``keys`` stored once and broadcast when their measured size allows.

    The size is exact because the keys are checkpointed first; beyond the
    bound the join falls back to a shuffle join on the full key, which spreads
    a frequently landed series over its landings.
    """
    stored = materialize(keys)
    size = stored.agg(F.sum(F.octet_length("series_id") + F.lit(_KEY_ROW_BYTES))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def newest_landing_rows(raw: DataFrame) -> DataFrame:
    """Rows of each series' newest landing (repeats kept), partitioned by series."""
    keys = checked_keys(current_landing_keys(raw))
    return by_series(raw.join(keys, LANDING_KEY, "left_semi"), raw.count())


def current_landings(raw: DataFrame) -> DataFrame:
    """Only the newest landing of each series, repeated rows counted once."""
    return distinct_records(newest_landing_rows(raw)).select(*raw.columns)


def previous_landing_keys(raw: DataFrame) -> DataFrame:
    """(series_id, fetched_at, landing_rank) for the two newest landings.

    Ranks landings, not rows: the per-landing table has one row per landing,
    so the window never holds a series' records.
    """
    per_landing = raw.select(*LANDING_KEY).distinct()
    w = Window.partitionBy("series_id").orderBy(F.desc("fetched_at"))
    return (
        per_landing.withColumn("landing_rank", F.row_number().over(w))
        .filter(F.col("landing_rank") <= 2)
    )


def landing_summary(raw: DataFrame) -> DataFrame:
    """Per series: landing count, first and last fetch, size of the newest landing."""
    per_landing = landings(raw)
    return per_landing.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("n_records", "fetched_at").alias("current_records"),
        F.max_by("n_rows", "fetched_at").alias("current_rows"),
    )


def orphan_series(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series landed without a catalog entry, and catalogued series never landed."""
    landed = raw.groupBy("series_id").agg(F.count_distinct("fetched_at").alias("n_landings"))
    ids = catalog.select("series_id").distinct()
    uncatalogued = landed.join(ids, "series_id", "left_anti").withColumn("kind", F.lit("uncatalogued"))
    no_data = (
        ids.join(landed.select("series_id"), "series_id", "left_anti")
        .withColumn("kind", F.lit("no_data"))
        .withColumn("n_landings", F.lit(0).cast("bigint"))
    )
    cols = ["series_id", "kind", "n_landings"]
    return uncatalogued.select(*cols).unionByName(no_data.select(*cols))


# ----------------------------------------------------------------------------
# DuckDB statements of the same results.
# ----------------------------------------------------------------------------

LANDING_SUMMARY_SQL = """
WITH per_landing AS (
  SELECT series_id, fetched_at, count(*) AS n_rows, count(DISTINCT seq) AS n_records
  FROM raw_observations GROUP BY series_id, fetched_at
)
SELECT series_id, count(*) AS n_landings, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  arg_max(n_records, fetched_at) AS current_records, arg_max(n_rows, fetched_at) AS current_rows
FROM per_landing GROUP BY series_id"""

ORPHAN_SERIES_SQL = """
SELECT series_id, 'uncatalogued' AS kind, count(DISTINCT fetched_at) AS n_landings FROM raw_observations
WHERE series_id NOT IN (SELECT series_id FROM indicators) GROUP BY series_id
UNION ALL
SELECT series_id, 'no_data', CAST(0 AS BIGINT) FROM indicators
WHERE series_id NOT IN (SELECT series_id FROM raw_observations)"""
