"""Exact distribution of document lengths in tokens.

Documents are encoded once and counted by length.  That histogram answers for
every context limit how many documents and tokens fit, what cutting off costs and
where the quantiles lie, without another look at the texts.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.arrow import map_texts

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long white space, which the pattern can only match with a stack as deep as the run.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Encoder:
    """Counts a text's tokens under a vocabulary."""

    def __init__(self, vocabulary: dict[bytes, int]):
        import tiktoken

        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary, special_tokens={})

    def count(self, text: str) -> int:
        """The number of tokens of ``text``.

        The pattern takes white space up to its last character, which goes with the
        next word, as one piece.  Long ones are cut out and encoded as such pieces.
        """
        total = at = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self.words.encode_ordinary(text[at : run.start()])) + len(self.whole.encode_ordinary(text[run.start() : end]))
            at = end
        return total + len(self.words.encode_ordinary(text[at:]))


def read_vocabulary(path: str) -> dict[bytes, int]:
    """A rank file's tokens: base64 text and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_lengths(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents by number of tokens: ``length, documents``.

    Null and empty texts have length 0; repeated rows count each.  Every task
    first counts its own documents, so a length that many share costs no more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoders: list = []

    def count(rows: pa.RecordBatch, data, offsets) -> dict:
        if not encoders:
            encoders.append(Encoder(shared.value))
        return {"length": pa.array([encoders[0].count(x or "") for x in rows.column(0).to_pylist()], pa.int64())}

    return map_texts(docs.select("text"), count, "length long").groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """For each occurring length, taken as context limit, what fits and what is cut.

    ``fitting`` documents are no longer than the limit and make up ``share`` of
    all (so the q-quantile is the first length whose share reaches q);
    ``longer`` documents are cut; ``tokens_kept`` is the corpus' size after
    cutting, ``tokens`` before.  Between two occurring lengths the sums grow by
    ``longer`` a token.  The table has one row for each distinct length, which the
    longest text bounds, not the number of documents.
    """
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    fitting, total = F.sum("documents").over(upto), F.sum("documents").over(everything)
    return lengths.select(
        "length",
        "documents",
        fitting.alias("fitting"),
        (total - fitting).alias("longer"),
        (fitting / total).alias("share"),
        (F.sum(tokens).over(upto) + F.col("length") * (total - fitting)).alias("tokens_kept"),
        F.sum(tokens).over(everything).alias("tokens"),
    )


def document_lengths(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Context limits of all documents; the rank file lies in ``TOKENIZER_DIR`` by default."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return context_limits(count_lengths(docs, read_vocabulary(path)))
