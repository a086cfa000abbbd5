"""A store refresh that can be stopped and restarted without loss or duplicates.

1. The refresh plan (which series are kept, replaced or new, and from which
   response) is written once, so every restart works from the same decisions.
   The chosen responses are written beside it, one folder for each chunk of series.
2. The kept series are one step, and each chunk of refreshed series is another.
   A step writes its rows and is then marked done with a marker file; a restart
   skips marked steps.  A step repeated after an interruption replaces its partial
   files whole, so a series is never written twice nor mixed across attempts.
3. Only when every step is marked is the store published (a final marker);
   readers take a run's store only once it is published.

The run folder is derived from the inputs and parameters, so running the job
again with the same ones resumes (or, when published, changes nothing).
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.operators.lookback import DEFAULT_AS_OF
from macrolens.sources import snapshots as snap
from macrolens.sources import store

DEFAULT_CHUNKS = 8


class RefreshInterrupted(RuntimeError):
    """Raised when a run is told to stop after some chunks (used to rehearse restarts)."""


def run_key(*parts: object) -> str:
    return hashlib.sha256("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def input_state(table: DataFrame) -> tuple[int, int]:
    """What tells one state of a table's files from another: their names, sizes, times and rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    per_file = files.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("n"))
    return tuple(per_file.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*per_file.columns)), F.lit(0))).first())


def chunk_of(n_chunks: int) -> F.Column:
    return F.pmod(F.xxhash64("series_id"), F.lit(n_chunks)).cast("int")


def published_store(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.parquet(f"{run_dir}/store").drop("step")


def resumable_refresh(
    spark: SparkSession,
    snapshots: DataFrame,
    payloads: DataFrame,
    run_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    ttl: timedelta = snap.DEFAULT_TTL,
    force: bool = False,
    n_chunks: int = DEFAULT_CHUNKS,
    stop_after: int | None = None,
) -> DataFrame:
    """Refresh the store into ``run_dir``, resuming any earlier attempt there."""
    if store.exists(spark, f"{run_dir}/_PUBLISHED"):
        return published_store(spark, run_dir)
    plan_path, chosen_path = f"{run_dir}/plan", f"{run_dir}/responses"
    if not store.exists(spark, f"{plan_path}/_SUCCESS"):
        plan = snap.refresh_plan(snapshots, payloads, as_of, ttl, force).withColumn("chunk", chunk_of(n_chunks))
        plan.write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    bodies = payloads.select("fetch_id", "body")
    if not store.exists(spark, f"{chosen_path}/_SUCCESS"):
        chosen = bodies.join(plan.select("fetch_id", "chunk"), "fetch_id")
        chosen.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("chunk").parquet(chosen_path)
    chosen = spark.read.schema("fetch_id long, body string, chunk int").parquet(chosen_path)
    written, steps = 0, ["kept", *range(n_chunks)]
    for step in steps:
        marker = f"{run_dir}/done/{step}"
        if store.exists(spark, marker):
            continue
        if step == "kept":
            rows = snap.kept_rows(plan, snapshots)
        else:
            rows = snap.fresh_rows(plan.filter(F.col("chunk") == step), chosen.filter(F.col("chunk") == step))
        rows.write.mode("overwrite").parquet(f"{run_dir}/store/step={step}")
        store.touch(spark, marker)
        written += 1
        if stop_after is not None and written >= stop_after and step != steps[-1]:
            raise RefreshInterrupted(f"stopped after {written} step(s)")
    store.touch(spark, f"{run_dir}/_PUBLISHED")
    return published_store(spark, run_dir)
