"""Benchmark passages that occur in training documents.

Every run of ten words of a benchmark item is a window; shorter items are one
window of their own length.  A window can only occur where its rarest word
occurs, so that word is the one token joined on: documents look up the words
that are some window's rarest, place the window around each, drop placements
that leave the document, and verify the words that remain in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.arrow import map_texts
from macrolens.llm.stored import stored
from macrolens.llm.words import ALPHANUMERIC, hash_runs, hash_words, text_bytes

WINDOW = 10
#: Windows sent to the tasks at once (about 40 bytes each); more go in further passes.
BLOCK = 500_000

_HITS = "doc_id long, row long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"
_SCREEN_BITS = 20


@dataclass(frozen=True)
class Windows:
    """Windows ordered by their rarest word."""

    token: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    content: np.ndarray
    item: np.ndarray
    names: list[str | None]

    def screen(self) -> np.ndarray:
        """Marks of the low bits of all join tokens: most words fail here."""
        marks = np.zeros(1 << _SCREEN_BITS, bool)
        marks[(self.token & np.uint64((1 << _SCREEN_BITS) - 1)).astype(np.int64)] = True
        return marks


def index_windows(names: list[str | None], texts: list[str | None], length: int = WINDOW) -> Windows:
    """Index the windows of some items; rarity is a word's count among the items."""
    words, bounds = hash_words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    known, back, counts = np.unique(words, return_inverse=True, return_counts=True)
    rarity = counts[back] if len(words) else counts
    parts = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a:
            size = min(length, b - a)
            view = np.lib.stride_tricks.sliding_window_view(rarity[a:b], size)
            offset = view.argmin(axis=1)
            starts = np.arange(len(view))
            parts.append((words[a + starts + offset], offset, np.full(len(view), size), hash_runs(words[a:b], size), np.full(len(view), i)))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, t) for t in (np.uint64, int, int, np.uint64, int)]
    order = np.argsort(columns[0], kind="stable")
    return Windows(*[c[order] for c in columns], names)


def find_windows(words: np.ndarray, bounds: np.ndarray, windows: Windows, screen: np.ndarray) -> tuple[np.ndarray, ...]:
    """All occurrences of windows: first word, length and item, by position."""
    at = np.flatnonzero(screen[(words & np.uint64(len(screen) - 1)).astype(np.int64)])
    lo = np.searchsorted(windows.token, words[at], "left")
    n = np.searchsorted(windows.token, words[at], "right") - lo
    at, lo, n = at[n > 0], lo[n > 0], n[n > 0]
    found = []
    # A word may be the rarest of many windows: placements are tried in bounded groups.
    cuts = np.searchsorted(np.cumsum(n), np.arange(0, n.sum(), 1 << 20), "left") if len(n) else []
    for a, b in zip(cuts, [*cuts[1:], len(n)]):
        if a == b:
            continue
        which = np.repeat(lo[a:b] - np.cumsum(n[a:b]) + n[a:b], n[a:b]) + np.arange(n[a:b].sum())
        place = np.repeat(at[a:b], n[a:b])
        start, size = place - windows.offset[which], windows.length[which]
        row = np.searchsorted(bounds, place, "right") - 1
        fits = (start >= bounds[row]) & (start + size <= bounds[row + 1])
        start, size, which = start[fits], size[fits], which[fits]
        for length in np.unique(size):
            own = size == length
            same = own.copy()
            # The whole content, word by word, at the candidate places only.
            heads = start[own][:, None] + np.arange(length)
            same[own] = _runs_at(words[heads]) == windows.content[which[own]]
            found.append((start[same], size[same], windows.item[which[same]]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    start, size, item = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start, kind="stable")
    return start[order], size[order], item[order]


def _runs_at(rows: np.ndarray) -> np.ndarray:
    """``hash_runs`` of each row's words taken as one run."""
    return hash_runs(rows.T, rows.shape[1])[0] if len(rows) else np.zeros(0, np.uint64)


def _occurrences(docs: DataFrame, windows: Windows) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((windows, windows.screen()))

    def search(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        known, screen = shared.value
        words, bounds = hash_words(data, offsets, ALPHANUMERIC)
        start, size, item = find_windows(words, bounds, known, screen)
        spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
        items: list[set[str]] = [set() for _ in range(rows.num_rows)]
        owner = np.searchsorted(bounds, start, "right") - 1
        for r, s, n, i in zip(owner.tolist(), start.tolist(), size.tolist(), item.tolist()):
            first, last = s - int(bounds[r]), s - int(bounds[r]) + n
            if spans[r] and spans[r][-1]["last"] >= first:
                spans[r][-1]["last"] = max(last, spans[r][-1]["last"])
            else:
                spans[r].append({"first": first, "last": last})
            if known.names[i] is not None:
                items[r].add(known.names[i])
        return {
            "doc_id": rows.column(0),
            "row": rows.column(1),
            "n_words": np.diff(bounds).astype(np.int64),
            "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        }

    return map_texts(docs, search, _HITS)


def find_benchmark_text(docs: DataFrame, items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Where documents repeat benchmark items: ``doc_id, n_words, spans, items``.

    ``spans`` are disjoint runs of hit words (positions from 0, end exclusive);
    ``items`` the ids, as sorted text, of items with a window there.  Texts that
    are null or without words hit nothing.  An item without an id marks words but
    is not listed; repeated items are listed once; repeated documents get a row each.

    Items are read in blocks of at most ``block`` windows' worth of words, so the
    part in memory is bounded; every further block is one more pass over the
    documents, and the passes are brought together by row numbers stored with the texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    items = items.select(F.col("item_id").cast("string").alias("name"), "text").where("length(text) > 0")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-size // (2 * block)))  # a word and its gap take two characters at least
    docs = stored(docs, "numbered-texts") if passes > 1 else docs
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).distinct().collect()
        hits = _occurrences(docs, index_windows([x.name for x in part], [x.text for x in part]))
        found = hits if found is None else found.unionByName(hits)
    if passes == 1:
        return found.drop("row")
    together = found.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together.drop("row").withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<first:long,last:long>>), (done, x) ->
          if(size(done) > 0 and element_at(done, -1).last >= x.first,
             concat(slice(done, 1, size(done) - 1), array(named_struct(
               'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, x.last)))),
             concat(done, array(x))))"""))


def contamination_report(found: DataFrame) -> DataFrame:
    """One line for each document: how many words are hit, and by which items."""
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, x) -> n + x.last - x.first)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Report every document against the whole benchmark."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination_report(find_benchmark_text(docs, items))
