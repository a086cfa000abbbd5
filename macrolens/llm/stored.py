"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from macrolens.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and read it back.

    Later steps start from the written table, so it is computed once, its size is
    known to the planner, and an executor that is lost costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
