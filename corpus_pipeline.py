"""From raw documents to the mixed text of one training run.

Each stage takes the documents that the one before it kept.  The table between two
stages is written to the cluster's shared folder.  The first stage numbers the rows, and
all judge and join them by that number, as a ``doc_id`` may be missing or repeated.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm import contamination, mixing, near_duplicates, personal_data, quality
from macrolens.llm.stored import stored


#: Number of a row, from the first stage to the last.
ROW = "corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers, written once so that each later read finds the same."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts with the row number as their ``doc_id``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose number is not among the ``doc_id`` of ``rejected``, with all their columns."""
    return docs.join(stored(rejected.select(F.col("doc_id").alias(ROW)), "rejected"), ROW, "left_anti").select(*docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that most of their nearest labelled neighbours speak against."""
    docs = _numbered(docs)
    model = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _without(docs, quality.score_quality(_by_row(docs), model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: of the smallest id, or without one if none has any.

    Texts without words are near to nothing; of those, one row of each id is kept.
    """
    docs = _numbered(docs)
    found = near_duplicates.near_duplicates(_by_row(docs)).withColumnRenamed("doc_id", ROW)
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    rows = stored(
        found.join(docs.select(ROW, "doc_id"), ROW).select(
            ROW, "doc_id", F.when(~wordless, F.col("component_id")).alias("group"), F.when(wordless, F.col("doc_id")).alias("wordless_id")
        ),
        "duplicate-groups",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))[ROW]
    kept = rows.groupBy("group", "wordless_id").agg(first.alias(ROW)).select(ROW)
    return _without(docs, rows.join(kept, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a window of a benchmark item."""
    docs, items = _numbered(docs), spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, contamination.find_benchmark_text(_by_row(docs), items).where("size(spans) > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents by the target weights; repeated ones have a row for each ``epoch``."""
    docs = _numbered(docs)
    chosen = mixing.mix(mixing.with_domain(docs), row=ROW).select(ROW, "epoch")
    return docs.drop("epoch").join(chosen, ROW).drop(ROW)


STAGES = [
    ("quality", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
