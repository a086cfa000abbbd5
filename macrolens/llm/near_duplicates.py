"""Exact join of documents whose five-word shingles overlap by four fifths.

Put the shingles of two sets in one order, the rarest first.  With a Jaccard
similarity of at least 0.8 the sets differ in so few shingles that two shingles
next to each other in one set are also next to each other in the other, and such
a pair stands near the front of both.  Unrelated texts share a shingle now and then,
but hardly ever such a pair.  So:

1. Equal sets become one class, represented by its smallest ``doc_id``.
2. Classes that share a pair of neighbouring rare shingles form a region.
3. In each region one member is the pivot.  The others are compared with it and
   join its component if they are near.
4. A pivot has then met all of its region and leaves it.  Regions whose rest still
   holds separate components are joined again with more pivots, until every pair
   is compared or already connected.

Texts of one family share many regions.  From the second round on, a pair is
left to the first region that both are known to be in, so it is formed about once.

Pairs outside the window that the triangle inequality allows are never formed:
each class carries marks of its distance from fixed pivot sets, and marks of two
sets cannot differ by more than the sets do.

A large group of near copies thus costs a few comparisons for each copy, not one
for each pair.  Every link comes from the whole shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.arrow import map_texts, row_groups
from macrolens.llm.components import components
from macrolens.llm.stored import stored
from macrolens.llm.words import SPACED, hash_runs, hash_words, shingle_sets

SHINGLE = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
#: After the first round, each takes this many times as many pivots.
MORE_PIVOTS = 16
#: How many of its regions each member knows.
KNOWN_REGIONS = 8

_BUCKETS = 1 << 20
_SLICE = 1 << 14
_FOLD = 128


def fold(found: np.ndarray) -> np.ndarray:
    """How many shingles fall into each hash bucket: 128 buckets, doubled with the set's size."""
    buckets = _FOLD << max(0, (len(found) // 512).bit_length())
    counts = np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.minimum(counts, 255).astype(np.uint8)


def marks(found: np.ndarray) -> np.ndarray:
    """For 256 hash buckets, whether the set holds an odd number of each: four 64-bit values."""
    odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folds_apart(a: np.ndarray, b: np.ndarray) -> int:
    """Least number of shingles that two sets must differ in, from their folds."""
    buckets = min(len(a), len(b))
    a, b = (x.reshape(-1, buckets).sum(axis=0, dtype=np.int64) for x in (a, b))
    return int(np.abs(a - b).sum())


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each of a million hash buckets are: 0 for ordinary.

    Counts cover all documents.  The result has a fixed size, and only the order
    that it puts shingles in matters, so shingles that share a bucket do no harm.
    """

    def counted(batches):
        total = np.zeros(_BUCKETS, np.uint32)
        for batch in batches:
            for _, data, offsets in row_groups(batch):
                words, _ = hash_words(data, offsets, SPACED)
                buckets = (hash_runs(words, SHINGLE) >> np.uint64(44)).astype(np.int64)
                np.add.at(total, buckets, np.uint32(1))
        parts = total.reshape(-1, _SLICE)
        for at in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([at], pa.int32()), "counts": pa.array([parts[at].tobytes()], pa.binary())})

    def summed(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(totals), pa.int32()),
            "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary()),
        })

    schema = "part int, counts binary"
    counts = np.zeros((_BUCKETS // _SLICE, _SLICE), np.int64)
    for row in docs.select("text").mapInArrow(counted, schema).repartition("part").mapInArrow(summed, schema).collect():
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    mean = counts.mean()
    above = (counts.ravel() - mean) / (4 * np.sqrt(mean) + 1)
    return np.where(above > 1, 1 + 2 * np.log2(np.maximum(above, 1)), 0).astype(np.uint8)


def neighbours_needed(n: int) -> int:
    """How many pairs of neighbours of a set of ``n`` hold one that every similar set has too.

    A shingle that the other set lacks parts two pairs, and one that only the other set
    has parts one.  With ``x`` and ``y`` of them, ``2 x + y`` is greatest for the smallest
    similar set, which is a part of this one.
    """
    return 2 * n * (100 - PERCENT) // 100 + 1


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def digested(docs: DataFrame) -> DataFrame:
    """Each document's set size and set digest."""

    def describe(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        words, bounds = hash_words(data, offsets, SPACED)
        sizes, keys = zip(*((len(found), _digest(found)) for found in shingle_sets(words, bounds, SHINGLE)))
        return {"doc_id": rows.column(0), "n": pa.array(sizes, pa.int64()), "key": pa.array(keys, pa.binary())}

    return map_texts(docs, describe, "doc_id long, n long, key binary")


def shingled(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Each document's set size, set digest, pairs of neighbouring rare shingles, marks and folded set.

    The folded set counts shingles by hash bucket.  Each count is the set's
    overlap with a pivot set, so by the triangle inequality the counts of two
    documents differ by no more than their sets do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def describe(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        levels = shared.value
        words, bounds = hash_words(data, offsets, SPACED)
        sizes, keys, rarest, folds, marked = [], [], [], [], []
        seen = set()
        for found in shingle_sets(words, bounds, SHINGLE):
            n = len(found)
            key = _digest(found)
            sizes.append(n)
            keys.append(key)
            if n and key not in seen:  # copies in this group of rows need the rest only once
                seen.add(key)
                level = levels[(found >> np.uint64(44)).astype(np.int64)]
                order = np.argsort(level, kind="stable")[: neighbours_needed(n) + 1]
                rarest.append(hash_runs(found[order], 2).view(np.int64))
                folds.append(fold(found).tobytes())
                marked.append(marks(found))
            else:
                rarest.append(None)
                folds.append(None)
                marked.append(None)
        return {
            "doc_id": rows.column(0),
            "n": pa.array(sizes, pa.int64()),
            "key": pa.array(keys, pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
            "fold": pa.array(folds, pa.binary()),
            "marks": pa.array(marked, pa.list_(pa.int64())),
        }

    return map_texts(docs, describe, "doc_id long, n long, key binary, rarest array<long>, fold binary, marks array<long>")


def _regions(classes: DataFrame) -> DataFrame:
    """Classes by shared pair of neighbouring rare shingles, where there are several."""
    by_id = Window.partitionBy("token").orderBy("rep")
    shared = (
        classes.select(F.explode("rarest").alias("token"), "rep")
        .select("token", "rep", F.row_number().over(by_id).alias("place"), F.lead("rep").over(by_id).alias("next"))
        .where("place > 1 or next is not null")
    )
    described = classes.select("rep", "n", *[F.col("marks")[k].alias(f"m{k}") for k in range(4)])
    return shared.drop("next").join(described, "rep").withColumns({"label": F.col("rep"), "known": F.array().cast("array<long>")})


def _open_regions(regions: DataFrame, pivots: int, roots: DataFrame) -> DataFrame:
    """Regions without their pivots, where several components are left, in a new order.

    Each region has an order of its own, so a family meets as many different pivots as it has regions.
    """
    rest = regions.where(F.col("place") > pivots).drop("place", "label", "known")
    rest = rest.join(roots.toDF("rep", "root"), "rep", "left").withColumn("label", F.coalesce("root", "rep")).drop("root")
    several = rest.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
    by_chance = Window.partitionBy("token").orderBy(F.xxhash64("token", "rep"), "rep")
    placed = rest.join(several.select("token"), "token", "left_semi").withColumn("place", F.row_number().over(by_chance))
    own = placed.withColumn("nth", F.row_number().over(Window.partitionBy("rep").orderBy("token")))
    known = F.collect_list(F.when(F.col("nth") <= KNOWN_REGIONS, F.col("token"))).over(Window.partitionBy("rep"))
    return own.withColumn("known", known).drop("nth")


def _meetings(regions: DataFrame, pivots: int) -> DataFrame:
    """Pairs of a pivot and a member within its window that are not connected yet; some come more than once.

    A pair that is known to share an earlier region is left to that one: it meets there, now or in a later round.
    """
    pivot = regions.where(F.col("place") <= pivots).select(
        "token", *[F.col(c).alias(f"p_{c}") for c in ("rep", "n", "place", "label", "known", "m0", "m1", "m2", "m3")]
    )
    return (
        regions.join(pivot, "token")
        .where("place > p_place and label <> p_label")
        .where("coalesce(array_min(array_intersect(known, p_known)), token) >= token")
        .where(f"({' + '.join(f'bit_count(m{k} ^ p_m{k})' for k in range(4))}) * {100 + PERCENT} <= (n + p_n) * {100 - PERCENT}")
        .where(f"least(n, p_n) * 100 >= greatest(n, p_n) * {PERCENT}")
        .select(F.col("rep").alias("a"), F.col("p_rep").alias("b"))
    )


def _within_windows(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Drop pairs whose folded sets are further apart than linked sets can be."""
    side = lambda c: classes.select(F.col("rep").alias(c), F.col("n").alias(f"n_{c}"), F.col("fold").alias(f"fold_{c}"))

    def near(batches):
        for batch in batches:
            keep = []
            for n, m, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
                apart = folds_apart(*(np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)))
                keep.append(apart * (100 + PERCENT) <= (n + m) * (100 - PERCENT))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "fold_a", "fold_b")
    return joined.mapInArrow(near, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose whole shingle sets are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "paired-ids")

    def sets(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        words, bounds = hash_words(data, offsets, SPACED)
        found = [x.tobytes() for x in shingle_sets(words, bounds, SHINGLE)]
        return {"doc_id": rows.column(0), "shingles": pa.array(found, pa.binary())}

    texts = docs.join(wanted, "doc_id", "left_semi")
    whole = stored(map_texts(texts, sets, "doc_id long, shingles binary"), "shingle-sets")

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * 100 >= (len(x) + len(y) - both) * PERCENT)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: whole.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(similar, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of near-duplicate documents: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and
    empty texts have no shingles and are linked with nothing; a text of fewer
    than five words is one shingle.  Rows without a ``doc_id`` are left out;
    repeated rows each get the same answer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # Digests are small.  The rest is large and only needed once for each class, so it is not stored for each document.
    digests = stored(digested(docs), "digests")
    classes = stored(
        shingled(docs, shingle_rarity(docs)).where("n > 0").groupBy("key", "n").agg(
            F.min("doc_id").alias("rep"),
            F.first("rarest", ignorenulls=True).alias("rarest"),
            F.first("fold", ignorenulls=True).alias("fold"),
            F.first("marks", ignorenulls=True).alias("marks"),
        ),
        "shingle-classes",
    )
    regions = stored(_regions(classes), "regions")
    roots = docs.sparkSession.createDataFrame([], "a long, b long")
    pivots = 1
    while True:
        pairs = stored(_within_windows(_meetings(regions, pivots).distinct(), classes), "pairs")
        if not pairs.isEmpty():
            links = stored(_linked(pairs, docs), "similar-pairs")
            if not links.isEmpty():
                roots = components(roots.unionByName(links))
        regions = stored(_open_regions(regions, pivots, roots), "regions")
        if regions.isEmpty():
            break
        pivots *= MORE_PIVOTS
    return (
        digests.join(classes.select("key", "rep"), "key", "left")
        .join(roots.toDF("rep", "root"), "rep", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "rep", "doc_id").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
