"""Keep clean observations current while landed records arrive.

New files of landed records are read with Structured Streaming.  The stream's
checkpoint knows which files were seen, so a scheduled run handles what has
arrived since the last one, and a run that was stopped goes on with its batch.

The maintained tables are plain Parquet folders, one ``batch=N`` partition for
each batch; a repeated batch overwrites its own partition:

``records``       rows of landings that were the newest of their series on arrival
``load_status``   for each series that a batch touched, its landing and verdict
``observations``  the clean rows of those series, whole
``latest``        their latest non-missing values

A series' current rows are those of its newest ``load_status`` row, found with a
semi-join.  A landing may arrive over several batches: ``since`` names the first
of them, so its earlier rows are read from those partitions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.operators import cleaning, landings, summary
from macrolens.operators.landings import LANDING_KEY
from macrolens.sources import store
from macrolens.sources.tables import RAW_COLUMNS

RAW_SCHEMA = "series_id string, fetched_at timestamp, seq bigint, date string, value string"
SCHEMAS = {
    "records": RAW_SCHEMA,
    "load_status": "series_id string, fetched_at timestamp, ok boolean, reason string, n_records bigint, n_bad bigint, since int",
    "observations": "series_id string, date date, value double, yoy_pct double, series_name string",
    "latest": "series_id string, latest_value double, latest_date date",
}


class MaintainedTables:
    """The tables that the stream keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        """All rows that batches wrote, with their ``batch``; a new table is empty."""
        schema = f"{SCHEMAS[name]}, batch int"
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if store.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def write(self, name: str, batch: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch}")

    def status(self) -> DataFrame:
        """Each series' newest landing with its load verdict and the ``batch`` that wrote it."""
        status = self.read("load_status")
        return status.groupBy("series_id").agg(F.max_by(F.struct(*[c for c in status.columns if c != "series_id"]), "batch").alias("_s")).select("series_id", "_s.*")

    def current(self, name: str) -> DataFrame:
        """Current rows of ``observations`` or ``latest``."""
        return self.read(name).join(self.status().select("series_id", "batch"), ["series_id", "batch"], "left_semi").drop("batch")


def merge_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, tables: MaintainedTables) -> None:
    """Rewrite whole the series for which ``batch`` brings a newer landing, or more of the newest.

    A landing older than a series' current one changes nothing.
    """
    arrived = landings.current_landing_keys(batch)
    # A batch that is repeated must not see what its first attempt wrote.
    known = tables.read("load_status").where(F.col("batch") < batch_id).groupBy("series_id").agg(F.max(F.struct("fetched_at", "batch", "since")).alias("_k"))
    goes_on = F.col("fetched_at") == F.col("_k.fetched_at")
    newer = arrived.join(known, "series_id", "left").where(F.col("_k").isNull() | (F.col("fetched_at") >= F.col("_k.fetched_at")))
    newer = newer.select(*LANDING_KEY, F.when(goes_on, F.col("_k.since")).otherwise(batch_id).cast("int").alias("since"))
    touched = store.write_table(newer, f"{tables.root}/touched/batch={batch_id}")
    first = touched.agg(F.min("since")).first()[0]
    if first is None:
        return
    tables.write("records", batch_id, batch.select(*RAW_COLUMNS).join(touched, LANDING_KEY, "left_semi"))
    records = tables.read("records").where(F.col("batch").between(first, batch_id)).drop("batch")
    rows = landings.by_series(records.join(touched, LANDING_KEY, "left_semi"))
    tables.write("observations", batch_id, cleaning.clean_landings(rows, catalog))
    written = tables.read("observations").where(F.col("batch") == batch_id).drop("batch")
    tables.write("latest", batch_id, summary.latest_value(written))
    # The status makes the other tables' rows current, so it comes last.
    tables.write("load_status", batch_id, cleaning.load_status(rows).join(touched, LANDING_KEY))


def maintain_observations(
    spark: SparkSession, source: str, catalog: DataFrame, root: str, files_per_batch: int | None = None
) -> MaintainedTables:
    """Handle every file under ``source`` that earlier runs have not seen, then stop.

    ``source`` is a folder or pattern of Parquet files with the landed-log columns, to
    which files are added and never changed.  ``root`` keeps the tables and the stream's
    progress from run to run.
    """
    tables = MaintainedTables(spark, root)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).writeStream.foreachBatch(lambda batch, number: merge_batch(batch, number, catalog, tables))
    stream.option("checkpointLocation", f"{tables.root}/progress").trigger(availableNow=True).start().awaitTermination()
    return tables
