"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from macrolens.llm.words import text_bytes

#: Rows are handled in groups of about this many bytes of text.
GROUP_BYTES = 1 << 20
#: Arrow batches of texts are kept to about this size, where the default is 64 MB.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by size, so that long texts do not fill a worker's memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) != str(BATCH_BYTES):
        spark.conf.set(name, BATCH_BYTES)


def row_groups(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of a batch's rows with the bytes and offsets of their texts.

    A run ends at ``GROUP_BYTES`` or after 256 rows, so what an operator
    builds per row and per byte stays small however large the batch is.
    """
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at, n = 0, batch.num_rows
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + GROUP_BYTES, "right")) - 1
        to = min(n, max(at + 1, to), at + 256)
        yield batch.slice(at, to - at), data, offsets[at : to + 1]
        at = to


def map_texts(df: DataFrame, f: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Apply ``f`` to the row groups of ``df``; it returns the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in row_groups(batch):
                yield pa.RecordBatch.from_pydict(f(rows, data, offsets))

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
