"""Nearest neighbours through one-bit codes of randomly rotated vectors.

Each vector is centred, rotated and reduced to the signs of its components: one
bit each, and two scalars that correct the estimates made from the bits.  A
search estimates every inner product from the packed bits.  The estimates' error
bound tells which vectors may still be among the nearest, and only those are
measured exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.stored import stored

NEAREST = 10
#: Vectors that the centre is taken from.
CENTRE_SAMPLE = 4096
#: Queries sent to the tasks at once; more are searched in further passes.
QUERY_BLOCK = 16_384
#: Width of the error bound in standard deviations of an estimate.
BOUND = 3.0
_ROWS, _QUERIES = 2048, 1024


@dataclass(frozen=True)
class Rotation:
    """Centre and rotation that codes are made with."""

    centre: np.ndarray
    turn: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, distances from the centre, and how well the signs fit (0 to 1)."""
        turned = (vectors - self.centre) @ self.turn
        length = np.linalg.norm(turned, axis=1)
        fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
        return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components and not only zeros."""
    return F.expr(
        f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)"
    )


def index_vectors(vectors: DataFrame, seed: int = 0) -> tuple[DataFrame, Rotation]:
    """Codes of all usable vectors: ``vec_id, embedding, code, length, fit``.

    Vectors must have one dimension; those of a length other than the commonest
    are left out, like those without an id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>")).where("vec_id is not null").where(usable())
    common = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimension = common.d if common else 1
    vectors = vectors.where(F.size("embedding") == dimension)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_SAMPLE).collect()
    centre = np.mean([x.embedding for x in sample], axis=0) if sample else np.zeros(dimension)
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    rotation = Rotation(centre, turn)

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                code, length, fit = rotation.encode(_matrix(batch.column(1), dimension))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0), "embedding": batch.column(1),
                    "code": pa.array([x.tobytes() for x in code], pa.binary()), "length": length, "fit": fit,
                })

    return stored(vectors.mapInArrow(encode, "vec_id long, embedding array<double>, code binary, length double, fit double"), "vector-codes"), rotation


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


class Nearest:
    """The nearest vectors so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: Rotation, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        turned = (queries - rotation.centre) @ rotation.turn
        self.length = np.linalg.norm(turned, axis=1)
        self.turned = (turned / np.where(self.length > 0, self.length, 1)[:, None]).astype(np.float32)
        self.found = np.full((len(ids), k), -1, np.int64)
        self.apart = np.full((len(ids), k), np.inf)

    def look(self, ids: np.ndarray, vectors: np.ndarray, code: np.ndarray, length: np.ndarray, fit: np.ndarray) -> None:
        """Take some rows into account."""
        d = vectors.shape[1]
        signs = (np.unpackbits(code, axis=1, count=d).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(d))
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))
        error = BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / max(d - 1, 1)) / fit
        for at in range(0, len(self.ids), _QUERIES):
            own = slice(at, at + _QUERIES)
            cosine = (self.turned[own] @ signs.T) / fit
            across = 2 * self.length[own, None] * length
            square = self.length[own, None] ** 2 + length**2
            limit = self.apart[own, -1] ** 2
            if len(first) > self.k and np.isinf(limit).any():
                most = square - across * (cosine - error)
                if len(first) < len(ids):  # repeated rows count once
                    most = np.minimum.reduceat(most[:, order], first, axis=1)
                # One more than asked for, as the query itself may be among them.
                limit = np.minimum(limit, np.partition(most, self.k, axis=1)[:, self.k])
            slack = 1e-9 * (square + 1)
            which, row = np.nonzero(square - across * (cosine + error) <= limit[:, None] + slack)
            self._measure(which + at, row, ids, vectors)

    def _measure(self, which: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        other = self.ids[which] != ids[row]
        which, row = which[other], row[other]
        for a in range(0, len(which), 1 << 16):
            q, r = which[a : a + (1 << 16)], row[a : a + (1 << 16)]
            apart = np.sqrt(((vectors[r] - self.queries[q]) ** 2).sum(axis=1))
            touched = np.unique(q)
            q = np.concatenate((np.repeat(touched, self.k), q))
            apart = np.concatenate((self.apart[touched].ravel(), apart))
            found = np.concatenate((self.found[touched].ravel(), ids[r]))
            order = np.lexsort((found, apart, q))
            q, apart, found = q[order], apart[order], found[order]
            # Repeated rows stand next to each other here, as they are equally far.
            new = np.ones(len(q), bool)
            new[1:] = (q[1:] != q[:-1]) | (found[1:] != found[:-1]) | (found[1:] < 0)
            q, apart, found = q[new], apart[new], found[new]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            best = place < self.k
            self.apart[q[best], place[best]] = apart[best]
            self.found[q[best], place[best]] = found[best]


def nearest_vectors(index: DataFrame, rotation: Rotation, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance; ties go to the smaller ``vec_id``, and a
    query does not find its own id.  ``queries`` are rows of the index.  Repeated
    rows count once.  Queries go out in blocks of bounded size, each of which is
    one pass over the codes; every task returns ``k`` rows for each query.
    """
    queries = queries.select("vec_id", "embedding").dropDuplicates(["vec_id"])
    passes = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for part in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).collect()
        if not block and found is not None:
            continue
        dimension = len(rotation.centre)
        given = np.array([x.vec_id for x in block], np.int64), np.array([x.embedding for x in block]).reshape(-1, dimension)
        shared = index.sparkSession.sparkContext.broadcast(given)

        def search(batches, shared=shared):
            near = Nearest(*shared.value, rotation, k)
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    rows = batch.slice(at, _ROWS)
                    code = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(rows.num_rows, -1)
                    near.look(rows.column(0).to_numpy(), _matrix(rows.column(1), dimension), code, rows.column(3).to_numpy(), rows.column(4).to_numpy())
            which, place = np.nonzero(near.found >= 0)
            yield pa.RecordBatch.from_pydict({"query_id": near.ids[which], "vec_id": near.found[which, place], "score": near.apart[which, place]})

        hits = index.mapInArrow(search, "query_id long, vec_id long, score double")
        found = hits if found is None else found.unionByName(hits)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every hundredth embedding."""
    index, rotation = index_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest_vectors(index, rotation, index.where("vec_id % 100 = 0"))
