"""Training texts for filling in the middle.

A text is cut into units (a word with the white space before it) at two places drawn
from its id.  The three parts are then put in another order behind markers, so that a
model sees what comes before and after a gap first and learns to write the middle.

Parts travel as pieces of a bounded number of units, each with its document and its
place in the output.  A sort by both inside partitions brings the pieces of a document
together in order, so that its text is written or digested piece by piece.  The audit
also takes the outputs apart at their markers and sorts the pieces back, which shows
that no text is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.arrow import bound_batches, map_texts

#: Markers of the three parts, in the order of the original text.
MARKERS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
#: The parts' order in the output, by form.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
SEED = 42
#: Percentage of texts that are rearranged, and of those the percentage that begin with their suffix.
RATE, SUFFIX_FIRST = 50, 80
#: Units of a piece.
PIECE_UNITS = 8192

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
_PIECE = "row long, place long, piece binary, doc_id long, n long, form string, prefix_chars long, middle_chars long"


def _draw(which: int, seed: int) -> Column:
    """One of eight numbers below 2**32 that follow from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * which - 7, 8), 16, 10).cast("long")


def with_form(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, text`` and each document's ``form``: ``psm``, ``spm``, or ``plain`` if its text stays as it is."""
    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(m.decode())) for m in MARKERS.values()])
    form = (
        F.when((text == "") | marked | (F.pmod(_draw(3, seed), F.lit(100)) >= rate), "plain")
        .when(F.pmod(_draw(4, seed), F.lit(100)) < suffix_first, "spm")
        .otherwise("psm")
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"))


def unit_bounds(data: np.ndarray) -> np.ndarray:
    """Where the units of a text's bytes begin, and its end."""
    space = _SPACE[data]
    return np.concatenate(([0], np.flatnonzero(~space[:-1] & space[1:]) + 1, [len(data)]))


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _pieces(formed: DataFrame, seed: int) -> DataFrame:
    """The rearranged documents' outputs in pieces; the first one describes the document."""

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        out: list[tuple] = []
        columns = [rows.column(rows.schema.get_field_index(c)).to_pylist() for c in ("row", "doc_id", "form", "first", "second")]
        for row, doc_id, form, first, second, a, b in zip(*columns, offsets[:-1], offsets[1:]):
            text = data[a:b]
            bounds = unit_bounds(text)
            n = len(bounds) - 1
            low, high = sorted((first % (n + 1), second % (n + 1)))
            parts = {"prefix": (0, low), "middle": (low, high), "suffix": (high, n)}
            about = (doc_id, n, form, *(_characters(text[bounds[x] : bounds[y]]) for x, y in (parts["prefix"], parts["middle"])))
            place = 0
            for part in ORDERS[form]:
                begin, end = parts[part]
                marker = MARKERS[part]
                for at in range(begin, max(end, begin + 1), PIECE_UNITS):
                    piece = text[bounds[at] : bounds[min(at + PIECE_UNITS, end)]].tobytes()
                    out.append((row, place, marker + piece, *about))
                    marker, about, place = b"", (None,) * 5, place + 1
        return _columns(out, _PIECE)

    numbered = formed.where("form <> 'plain'").withColumns(
        {"row": F.monotonically_increasing_id(), "first": _draw(1, seed), "second": _draw(2, seed)}
    )
    return map_texts(numbered, cut, _PIECE)


def _columns(rows: list[tuple], schema: str) -> dict:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return {name: pa.array([r[k] for r in rows], kinds[kind]) for k, (name, kind) in enumerate(fields)}


def _in_order(pieces: DataFrame) -> DataFrame:
    """Each document's pieces together, by place."""
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """The rows of ordered pieces, each with whether it begins a document."""
    last = None
    for batch in batches:
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            yield values[0] != last, values
            last = values[0]


def _batched(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Record batches of about a megabyte."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if size > 1 << 20:
            yield pa.RecordBatch.from_pydict(_columns(held, schema))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pydict(_columns(held, schema))


def rearrange(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """The training text of every document: ``doc_id, form, text``.

    A null text counts as empty and a null id as an empty one.  Repeated rows each have
    their own output, and other columns are ignored.
    """
    formed = with_form(docs, seed, rate, suffix_first)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts():
            about, parts = None, []
            for begins, values in _documents(batches):
                if begins:
                    if parts:
                        yield *about, b"".join(parts).decode()
                    about, parts = (values[3], values[5]), []
                parts.append(values[2])
            if parts:
                yield *about, b"".join(parts).decode()

        return _batched(texts(), "doc_id long, form string, text string")

    moved = _in_order(_pieces(formed, seed)).mapInArrow(join, "doc_id long, form string, text string")
    return formed.where("form = 'plain'").select("doc_id", "form", "text").unionByName(moved)


_AUDITED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def audit(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Digests of what ``rearrange`` writes, and of the texts that its outputs restore to.

    Returns ``doc_id``, the number ``n`` of units, ``form``, the characters of prefix and
    middle (null for plain texts), ``output_sha256`` and ``restored_sha256``.  No text is
    held whole after it has been cut.  Odd rows are treated as in ``rearrange``.
    """
    formed = with_form(docs, seed, rate, suffix_first)
    restorable = f"{_PIECE}, output_sha256 string"
    order = {marker: k for k, marker in enumerate(MARKERS.values())}

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest outputs; send their pieces on without markers, by their place in the original."""

        def rows():
            digest, about, row, section = None, None, None, 0
            for begins, (row_now, place, piece, *described) in _documents(batches):
                if begins:
                    if digest:
                        yield row, 1 << 60, b"", *about, digest.hexdigest()
                    digest, about, row = hashlib.sha256(), described, row_now
                digest.update(piece)
                if piece[:3] in order:
                    section, piece = order[piece[:3]], piece[3:]
                yield row, (section << 40) + place, piece, *(None,) * 6
            if digest:
                yield row, 1 << 60, b"", *about, digest.hexdigest()

        return _batched(rows(), restorable)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest restored texts; the last piece of each describes the document."""

        def rows():
            digest = None
            for begins, (_, _, piece, *about, output) in _documents(batches):
                digest = hashlib.sha256() if begins else digest
                digest.update(piece)
                if output:
                    yield *about, output, digest.hexdigest()

        return _batched(rows(), _AUDITED)

    bound_batches(docs.sparkSession)
    outputs = _in_order(_pieces(formed, seed)).mapInArrow(take_apart, restorable)
    moved = _in_order(outputs).mapInArrow(finish, _AUDITED)
    # A plain text is its own output and its own restoration, so it stays where it is.
    digest, none = F.sha2("text", 256), F.lit(None).cast("long")
    plain = formed.where("form = 'plain'").select(
        "doc_id", F.regexp_count("text", F.lit(_UNIT)).cast("long").alias("n"), "form",
        none.alias("prefix_chars"), none.alias("middle_chars"), digest.alias("output_sha256"), digest.alias("restored_sha256"),
    )
    return plain.unionByName(moved)


def fill_in_middle_audit(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' training texts."""
    return audit(spark.read.parquet(f"{root}/documents.parquet"))
