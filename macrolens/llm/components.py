"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.stored import stored

#: Links that a task holds at a time; there are as many tasks as that takes.
_CHUNK = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as links ``a, b`` form, each as a star around its smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root[root], root):
            root = root[root]
    leaf = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaf], nodes[root[leaf]]


def _contracted(links: DataFrame, tasks: int) -> DataFrame:
    """Replace the links that a task holds by stars, chunk by chunk, without a shuffle."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def star(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
            a, b = (np.concatenate([x.column(k).to_numpy() for x in chunk]) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in stars(a, b)], ["a", "b"])

        chunk, rows = [], 0
        for batch in batches:
            chunk.append(batch)
            rows += batch.num_rows
            if rows >= _CHUNK:
                yield star(chunk)
                chunk, rows = [], 0
        if rows:
            yield star(chunk)

    return links.select("a", "b").coalesce(tasks).mapInArrow(contract, "a long, b long")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every linked node hangs on one node that hangs on none."""
    nodes = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("carries")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("carries"))
    )
    counts = nodes.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("carries").alias("carries"))
    return counts.where("hangs > 1 or (hangs = 1 and carries = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``a, b``.

    Takes links ``a, b`` of integer nodes with ``a > b``; the component's
    smallest node itself has no row.  Each task first turns the links that it
    holds into stars.  Alternating star steps then shrink every component to one
    star in a number of rounds that grows with the logarithm of its diameter,
    and no round gathers a node's neighbours in one place.
    """
    tasks = 1 + links.count() // _CHUNK
    links = stored(_contracted(links, tasks), "links")
    while not _all_stars(links):
        links = stored(_contracted(_small_star(_large_star(links)).distinct(), tasks), "links")
    return links
