"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "series_id string, fetched_at timestamp, seq long, date string, value string"
OBS_SCHEMA = "series_id string, date date, value double, yoy_pct double, series_name string"
CATALOG_SCHEMA = (
    "series_id string, name string, short string, unit string, category string, "
    "description string, invert_signal boolean, ordinal long"
)

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (series_id, fetched_at, seq, date, value)."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def landing(series_id: str, records: list[tuple[str | None, str | None]], fetched_at: datetime = T0) -> list[tuple]:
    return [(series_id, fetched_at, i, d, v) for i, (d, v) in enumerate(records)]


def catalog(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows or [("LVL", "Level series", "Level", "Thousands", "Labor", None, False, 1)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def obs(spark: SparkSession, series_id: str, start: date, values: list[float | None], months: int = 1) -> DataFrame:
    """Observations on the first of every ``months``-th month from ``start``."""
    rows = []
    for i, v in enumerate(values):
        m = start.month - 1 + i * months
        d = date(start.year + m // 12, m % 12 + 1, 1)
        rows.append((series_id, d, None if v is None else float(v), None, series_id))
    return spark.createDataFrame(rows, OBS_SCHEMA)


def daily(spark: SparkSession, series_id: str, start: date, values: list[float | None]) -> DataFrame:
    rows = [(series_id, start + timedelta(days=i), None if v is None else float(v), None, series_id) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def union(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
