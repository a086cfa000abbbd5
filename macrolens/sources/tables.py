"""Readers for the collector's tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select
only the columns an operator needs, so the scan's ``ReadSchema`` stays narrow
and filters on ``series_id`` or dates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["series_id", "fetched_at", "seq", "date", "value"]
CATALOG_COLUMNS = [
    "series_id",
    "name",
    "short",
    "unit",
    "category",
    "description",
    "invert_signal",
    "ordinal",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """The landed records log: one row per delivered record of one landing."""
    return read_table(spark, root, "raw_observations", RAW_COLUMNS)


def indicators(spark: SparkSession, root: str) -> DataFrame:
    """The series catalog."""
    return read_table(spark, root, "indicators", CATALOG_COLUMNS)


def category_order(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_order", ["category", "category_rank"])


def recession_periods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recession_periods", ["label", "start_date", "end_date"])


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots", ["series_id", "fetched_at", "records"])


def watchlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlists")


def watchlist_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist_series")


def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    """Thresholds that users want to be told about."""
    return read_table(spark, root, "alert_rules", ["rule_id", "owner", "series_id", "threshold", "direction"])
