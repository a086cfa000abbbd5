"""How differently the sources of a language use words.

Tasks count the terms of their documents by language and source.  Terms get numbers
inside blocks of bounded size, and each source's counts in a block become two arrays
sorted by those numbers.  Each pair of sources is a task of its own: it brings the two
sources' arrays together, looks the shorter one's terms up in the longer one, and prices
the terms that both use, that one uses and that neither uses.  A block adds its part to
the pair's sum, so no task needs a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.arrow import bound_batches
from macrolens.llm.stored import stored

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10
#: Terms of a source that are reported.
TOP_TERMS = 10
#: Shares are whole numbers of this part of one.
SCALE = 10**9
#: Added to each count, so that absent terms have a share.
PRIOR = 2
#: Terms of a block.
BLOCK = 1 << 16
#: Terms that a task counts before it passes the counts on.
_HELD = 1 << 18
_PIECE = 1 << 20

# Bytes of terms as they are in lower case, all others as spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text's parts of about a megabyte, cut between terms."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Uses of each term: ``lang, source, term, uses, documents``.

    A row without a term counts the documents of a language and source.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = {}
        documents: dict[tuple, Counter] = {}

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, terms in uses.items() for term, n in terms.items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "uses", "documents"])

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                group = (lang, source)
                if group not in uses:
                    uses[group], documents[group] = Counter(), Counter()
                terms, seen = uses[group], {None}
                before = len(terms)
                terms[None] += 1
                for piece in _pieces(text.translate(_TERM_BYTES)):
                    words = piece.split()
                    terms.update(words)
                    seen.update(words)
                documents[group].update(seen)
                held += len(terms) - before
                if held > _HELD:
                    yield counted()
                    uses, documents, held = {}, {}, 0
        yield counted()

    bound_batches(docs.sparkSession)
    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = read.mapInArrow(count, "lang string, source string, term binary, uses long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _share(uses: str, total: str) -> str:
    """SQL for a term's smoothed share of all uses, in parts of ``SCALE``, from 1."""
    return f"1 + cast({uses} + {PRIOR} as decimal(19,0)) * {SCALE} div cast({total} + {PRIOR} * terms as decimal(19,0))"


def shares(uses: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same as whole numbers, three digits of the quotient at a time, so that nothing overflows."""
    whole = total + PRIOR * terms
    quotient, rest = np.divmod(uses + PRIOR, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return quotient + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares are apart, relative to their size."""
    return (p - q) ** 2 // (p + q)


def divergence(a: tuple, b: tuple, in_block: int, terms: int) -> int:
    """Sum of the gaps between two sources over all terms of a block.

    Each source is its terms' numbers in ascending order, their uses, and its total uses.
    """
    if not terms:
        return 0
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (few, few_uses, few_total), (many, many_uses, many_total) = a, b
    at = np.searchsorted(many, few)
    both = np.zeros(len(few), bool)
    inside = at < len(many)
    both[inside] = many[at[inside]] == few[inside]
    only = np.ones(len(many), bool)
    only[at[both]] = False
    p, q = shares(few_uses, few_total, terms), shares(many_uses, many_total, terms)
    no_p, no_q = shares(np.zeros(1, np.int64), few_total, terms), shares(np.zeros(1, np.int64), many_total, terms)
    neither = in_block - len(few) - int(only.sum())
    shared, one_sided = gap(p[both], q[at[both]]).sum(), gap(p[~both], no_q).sum() + gap(no_p, q[only]).sum()
    return int(shared + one_sided + neither * gap(no_p, no_q)[0])


def _pair_sums(sides: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of every two sources of a language, both ways."""
    others = groups.select("lang", F.col("source").alias("other"))
    met = sides.join(others, "lang").where("source <> other").withColumns({"one": F.least("source", "other"), "two": F.greatest("source", "other")})
    keys = ["lang", "one", "two", "block"]
    columns = [*keys, "numbers", "uses", "total", "terms", "in_block"]

    def price(left: pa.Table, right: pa.Table) -> pa.Table:
        sources = []
        for side in (left, right):
            numbers, uses = (side.column(c).combine_chunks().flatten().to_numpy() for c in ("numbers", "uses"))
            sources.append((numbers, uses, side.column("total")[0].as_py()))
        value = divergence(*sources, left.column("in_block")[0].as_py(), left.column("terms")[0].as_py())
        return left.select(["lang", "one", "two"]).slice(0, 1).append_column("value", pa.array([value], pa.int64()))

    one, two = (met.where(F.col("source") == F.col(c)).select(*(F.col(x).alias(x) for x in columns)).groupBy(*keys) for c in ("one", "two"))
    priced = one.cogroup(two).applyInArrow(price, "lang string, one string, two string, value long")
    sums = priced.groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item"))))
    return sums.select("lang", "value", both_ways.alias("way")).select("lang", "way.source", "way.item", "value")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, block: int = BLOCK) -> DataFrame:
    """Compare each source with the others of its language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language as an ``item``, the farthest first.
    Part ``term`` has the terms that a source uses more than its language does.  Null texts,
    languages and sources count as empty ones.  A source without terms is compared as well;
    in a language without common terms all sources are 0 apart.  Repeated rows count each
    time, other columns are ignored, and ties go to the item that sorts first.
    """
    counts = stored(count_terms(docs), "term-counts")
    groups = counts.where("term is null").select("lang", "source")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
    terms = stored(terms.where(F.col("documents") >= min_documents).drop("documents"), "common-terms")
    languages = stored(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_total")), "languages")
    blocks = 1 + (languages.agg(F.max("terms")).first()[0] or 0) // block
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    numbered = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).withColumn("number", F.row_number().over(in_block))
    used = stored(counts.join(numbered, ["lang", "term"]).select("lang", "source", "term", "uses", "lang_uses", "block", "number"), "common-term-counts")

    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = stored(groups.join(languages, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0), "sources")
    arrays = used.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("number", "uses"))).alias("used"))
    sizes = stored(numbered.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("in_block")), "term-blocks")
    sides = groups.join(sizes, "lang", "left").fillna(0).join(arrays, ["lang", "source", "block"], "left")
    none = F.array().cast("array<struct<number:int,uses:bigint>>")
    sides = sides.withColumn("used", F.coalesce("used", none)).withColumns({"numbers": F.col("used.number"), "uses": F.col("used.uses")})

    priced = used.join(groups, ["lang", "source"]).withColumns({"p": F.expr(_share("uses", "total")), "q": F.expr(_share("lang_uses", "lang_total"))})
    typical = priced.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    pairs = _pair_sums(sides, groups).withColumn("rank", rank)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(typical.withColumn("part", F.lit("term")).select(*columns))


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
