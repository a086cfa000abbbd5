"""Near-duplicate vectors through cross-polytope hashing.

A hash turns a vector at random and takes the vertex of the cross-polytope (the
coordinate axis and its sign) that lies nearest.  The turns are fast: three rounds of
random signs and a Hadamard transform.  Several hashes together name a bucket.  Each
vector also enters the buckets of its second-nearest vertices, so few tables suffice.

Vectors that meet in a bucket are candidates, and each candidate pair is measured in
double precision.  Pairs never become rows: a task measures the vectors of one bucket,
or of two parts of a large one, as a matrix product, and returns for each vector how
many others it is linked with and one of them that stands for its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.components import components, stars
from macrolens.llm.neighbours import usable
from macrolens.llm.stored import stored

COSINE = 0.9
#: Chance that a pair at a cosine of 0.9 shares its nearest or second-nearest vertex (measured in 64 dimensions).
_SHARED = 0.86
#: Share of such pairs that the tables may miss together.
MISSED = 0.01
#: Unrelated vectors in a bucket, on average.
_CROWD = 0.25
#: Vectors of a bucket that one task compares with as many others.
PART = 1024
#: Vectors of small buckets that are measured together.
PACK = 128


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row's Hadamard transform, unscaled; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(rows, width)
        step *= 2
    return x


def vertices(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the nearest and the second-nearest vertex after one random turn."""
    for _ in range(3):
        x = hadamard(x * rng.choice((-1.0, 1.0), x.shape[1]))
    rows, size = np.arange(len(x)), np.abs(x)
    found = []
    for _ in range(2):
        axis = size.argmax(axis=1)
        found.append(2 * axis + (x[rows, axis] > 0))
        size[rows, axis] = -1
    return found[0], found[1]


def buckets(vectors: np.ndarray, hashes: int, tables: int, seed: int = 0) -> np.ndarray:
    """Numbers of the buckets that each vector enters, ``2 ** hashes`` of every table."""
    dimension = vectors.shape[1]
    width = max(2, 1 << (dimension - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :dimension] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    rng, entered = np.random.default_rng(seed), []
    for table in range(tables):
        tops = [vertices(x, rng) for _ in range(hashes)]
        for choice in product((0, 1), repeat=hashes):
            bucket = np.full(len(x), dimension * tables + table, np.int64)
            for top, which in zip(tops, choice):
                bucket = bucket * (2 * width) + top[which]
            entered.append(bucket)
    return np.stack(entered, axis=1)


def table_sizes(vectors: int, dimension: int) -> tuple[int, int]:
    """Hashes of a bucket and number of tables for so many vectors."""
    width = max(2, 1 << (max(dimension, 1) - 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(vectors, 1) / _CROWD) / math.log(2 * width)))
    return hashes, math.ceil(math.log(MISSED) / math.log(1 - _SHARED**hashes))


def _with_buckets(classes: DataFrame, hashes: int, tables: int) -> DataFrame:
    """``vec_id, buckets`` of every vector."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column(1)))
            for size in np.unique(sizes):  # cosines are defined between vectors of one length only
                rows = batch.filter(pa.array(sizes == size))
                vectors = rows.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
                found = buckets(vectors, hashes, tables)
                ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(ends, found.ravel())], ["vec_id", "buckets"])

    return classes.select("vec_id", "embedding").mapInArrow(enter, "vec_id long, buckets array<long>")


def _shared_buckets(entered: DataFrame) -> DataFrame:
    """``bucket, members`` of the buckets that hold several vectors.

    Near copies meet in many buckets.  Of buckets with the same members, one is kept.
    """
    members = entered.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("vec_id")).alias("who"))
    return members.where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "members")


def _packs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of whole groups of rows, small groups together, with the number of each row's group.

    A group has the same values in the first ``keys`` columns.
    """

    def split(rows: pa.Table, group: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
        starts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        at = 0
        while at < len(group):
            to = starts[np.searchsorted(starts, at + PACK, "right") - 1]
            to = to if to > at else starts[np.searchsorted(starts, at, "right")]
            yield rows.slice(at, to - at), group[at:to]
            at = to

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]).combine_chunks() if rest else rows
        columns = [rows.column(k).to_numpy() for k in range(keys)]
        group = np.zeros(rows.num_rows, np.int64)
        group[1:] = np.cumsum(np.any([c[1:] != c[:-1] for c in columns], axis=0))
        # The last group may go on in the next batch.
        whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
        yield from split(rows.slice(0, whole), group[:whole])
        rest = rows.slice(whole)
    if rest:
        yield from split(rest, np.zeros(rest.num_rows, np.int64))


def _met_before(lists: pa.ListArray, bucket: np.ndarray) -> np.ndarray:
    """Which rows share a bucket of a lower number than their own."""
    owner = np.repeat(np.arange(len(lists)), np.asarray(pa.compute.list_value_length(lists)))
    codes = lists.flatten().to_numpy()
    earlier = codes < bucket[owner]
    codes, place = np.unique(codes[earlier], return_inverse=True)
    inside = np.zeros((len(lists), len(codes)), np.float32)
    inside[owner[earlier], place] = 1
    return inside @ inside.T > 0


def measure(rows: pa.Table, group: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of some groups: their ids, one id for all that hang together, and their new links.

    In a group of two parts of a bucket, only pairs across them count.  A pair counts in
    the bucket of the lowest number that both are in.
    """
    bucket, low, high, part, ids, copies = (rows.column(k).to_numpy() for k in range(6))
    vectors = rows.column(6).combine_chunks()
    sizes = np.asarray(pa.compute.list_value_length(vectors))
    unit = np.zeros((len(ids), sizes.max()))
    unit[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    linked &= (group[:, None] == group) & (sizes[:, None] == sizes)
    linked &= (low == high)[:, None] | (part[:, None] != part)
    np.fill_diagonal(linked, False)
    own = np.flatnonzero(linked.any(axis=1))
    if not len(own):
        return ids[:0], ids[:0], copies[:0]
    a, b = np.nonzero(np.triu(linked))
    leaf, top = stars(ids[a], ids[b])
    root = ids[own].copy()
    at = np.minimum(np.searchsorted(leaf, root), len(leaf) - 1)
    root = np.where(leaf[at] == root, top[at], root)
    linked &= ~_met_before(rows.column(7).combine_chunks(), bucket)
    return ids[own], root, (linked @ copies)[own]


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  There is one
    row for each id.  ``n_links`` counts the other vectors that it is linked with directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` tells whether that
    is its own.  Equal vectors are hashed once.  Vectors that are null, empty, zero or not
    finite, and vectors of different lengths, have no links.  Of an id that repeats with
    different vectors, the least vector counts; rows without an id are left out.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    given = stored(given.groupBy("vec_id").agg(F.min(F.when(usable(), F.col("embedding"))).alias("embedding")), "vectors-by-id")
    classes = given.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.select("vec_id", "embedding", "copies"), "different-vectors")
    number, dimension = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not number:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    entered = stored(_with_buckets(classes, *table_sizes(number, dimension)), "vector-buckets").select("vec_id", F.explode("buckets").alias("bucket"))
    shared = stored(_shared_buckets(entered), "shared-buckets")
    places = entered.join(shared, "bucket").groupBy("vec_id").agg(F.collect_set(F.struct("bucket", "members")).alias("places"))
    parts = F.ceil(F.col("place.members") / PART).cast("int")
    placed = (
        classes.join(places, "vec_id")
        .select("vec_id", "embedding", "copies", F.col("places.bucket").alias("all_buckets"), F.explode("places").alias("place"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(F.col("place.bucket").alias("bucket"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "vec_id", "copies", "embedding", "all_buckets")
    )
    keys = ["bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in _packs(batches, len(keys)):
            found = measure(rows, group, cosine)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "links"])

    met = stored(placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, links long"), "linked-vectors")
    links = met.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = components(met.where("a > b")).select(F.col("a").alias("vec_id"), F.col("b").alias("component_id"))

    copied = classes.where("copies > 1").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("class_links"), F.coalesce("component_id", "vec_id").alias("class_component")
    )
    n_links = F.coalesce("class_links", "links", F.lit(0)).cast("long")
    component = F.coalesce("class_component", "component_id", "vec_id")
    return (
        given.join(links, "vec_id", "left").join(groups, "vec_id", "left").join(copied, "embedding", "left")
        .select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links among all embeddings."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
