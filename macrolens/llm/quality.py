"""Text quality by votes of the nearest labelled documents.

A bounded sample of labelled documents is turned into latent-semantic vectors:
counts of terms, weighted by rarity and projected on the main directions of the
sample.  Terms are byte pairs, which tell how words are made, and repetitions of a
word after one to twelve words, which tell how they are strung together.  The vectors are small enough to send to every task, where each
document takes its exact cosine products with all of them, a block at a time.
The nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.arrow import map_texts
from macrolens.llm.words import PIECE_BYTES, SPACED, hash_words

#: Byte pairs share this many counters.
FEATURES = 2048
#: Repetitions are counted up to this many words apart.
REACH = 12
#: At most this many labelled documents are learned from, half of each label if there are enough.
SAMPLE = 4000
DIRECTIONS = 48
NEIGHBOURS = 25
#: A document is kept when its score reaches this.
ACCEPT = 0.3

_slot = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 11)).astype(np.int64)


def repetitions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, how many words equal the word 1, 2, ... ``REACH`` places before them."""
    words, bounds = hash_words(data, offsets, SPACED)
    found = np.zeros((len(bounds) - 1, REACH), np.float32)
    for apart in range(1, REACH + 1):
        upto = np.zeros(len(words) + 1, np.int64)
        np.cumsum(words[apart:] == words[:-apart], out=upto[apart + 1 :])
        found[:, apart - 1] = upto[bounds[1:]] - upto[np.minimum(bounds[:-1] + apart, bounds[1:])]
    return found


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each term occurs in each row."""
    return np.column_stack((pair_counts(data, offsets), repetitions(data, offsets)))


def pair_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each counter's byte pairs occur in each row."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * FEATURES, np.int64)
    last = int(offsets[-1]) - 1
    for at in range(int(offsets[0]), last, PIECE_BYTES):
        to = min(at + PIECE_BYTES, last) + 1  # pieces share a byte, so no pair is lost between them
        piece = data[at:to]
        slots = _slot[(piece[:-1].astype(np.int64) << 8) | piece[1:]]
        row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(np.clip(offsets, at, to)))
        same = row[:-1] == row[1:]
        counts += np.bincount((row[:-1] * FEATURES + slots)[same], minlength=rows * FEATURES)
    return counts.reshape(rows, FEATURES).astype(np.float32)


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors and the projection that made them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base_rate: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of ``features``; zero for rows without terms."""
        found = (np.log1p(counts) * self.weights) @ self.directions
        length = np.linalg.norm(found, axis=1, keepdims=True)
        return found / np.where(length > 0, length, 1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest vectors, by similarity.

        Each label's votes are scaled to count alike overall, so the rarer label
        is not outvoted by its rarity.  A text without terms is near to
        nothing and gets the labels' base rate.
        """
        if not len(self.labels):
            return np.full(len(counts), self.base_rate)
        near = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        share = self.labels.mean()
        scale = np.where(self.labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        weight *= scale[best]
        total = weight.sum(axis=1)
        votes = (weight * self.labels[best]).sum(axis=1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), self.base_rate)


def learn(counts: np.ndarray, labels: np.ndarray, base_rate: float) -> Neighbours:
    """Latent-semantic vectors of labelled rows."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    found = np.log1p(counts)
    found *= weights
    length = np.linalg.norm(found, axis=1, keepdims=True)
    found /= np.where(length > 0, length, 1)
    products = (found.T @ found).astype(np.float64)
    del found
    values, directions = np.linalg.eigh(products)
    directions = directions[:, np.argsort(-values)[:DIRECTIONS]].astype(np.float32)
    unlabelled = Neighbours(weights, directions, np.zeros((0, DIRECTIONS), np.float32), labels, base_rate)
    return replace(unlabelled, vectors=unlabelled.project(counts))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept from learning: one in five, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Learn from at most ``sample`` labelled documents that are not held out.

    The sample takes each label's rows in the order of a hash of their id, so it
    does not depend on the order of the tables.  Labels other than 0 and 1 and
    documents without text are passed over.  One task learns from the sample, and
    only the finished model, about 1 MB, comes to the driver.
    """
    usable = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_label")).where(
        F.col("_label").isin(0, 1) & F.col("_id").isNotNull() & ~held_out("_id")
    ).distinct()
    rate = usable.agg(F.avg("_label")).first()[0]
    half = sample // 2
    chosen = None
    for label in (0, 1):  # bounded by the sample's size
        part = usable.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(half)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("_id"), "text").where("length(text) > 0")
    texts = texts.join(F.broadcast(chosen), "_id").select("_label", "text")

    def count(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        found = features(data, offsets)
        return {"label": rows.column(0), "counts": pa.array([x.tobytes() for x in found], pa.binary())}

    rate = 0.5 if rate is None else float(rate)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            counts = np.concatenate([np.frombuffer(b"".join(x.column("counts").to_pylist()), np.float32) for x in rows])
            given = np.concatenate([x.column("label").to_numpy() for x in rows]).astype(np.float64)
            del rows
            model = learn(counts.reshape(-1, FEATURES + REACH), given, rate)
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # In the order of the documents, so that sums of rounded numbers come out the same each time.
    counted = map_texts(texts, count, "label int, counts binary").withColumn("place", F.monotonically_increasing_id())
    found = counted.repartition(1).sortWithinPartitions("place").mapInArrow(learned, "model binary").first()
    return pickle.loads(found.model) if found else Neighbours(
        np.ones(FEATURES + REACH, np.float32), np.zeros((FEATURES + REACH, DIRECTIONS), np.float32), np.zeros((0, DIRECTIONS), np.float32), np.zeros(0), rate
    )


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted``.

    Only the text is looked at.  Null and empty texts get the labels' base rate;
    repeated rows are scored each; without labelled documents every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        found = np.clip(shared.value.score(features(data, offsets)), 0, 1)
        return {"doc_id": rows.column(0), "score": found, "predicted": pa.array((found >= ACCEPT).astype(np.int32))}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
