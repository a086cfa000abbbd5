"""Mixing a corpus to target weights through a tree of domains, languages and sources.

The token budget is split among domains by weight, then among each domain's
languages, then among their sources.  Where a branch cannot use its share even by
repeating documents, the rest goes to its siblings; only what they cannot use
either goes back up.  Each source then gives a seeded order of its documents up to
its budget, whole epochs first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.stored import stored

LEVELS = ("domain", "lang", "source")
#: Shares of domains and, in each domain, of languages.  Others weigh 1 against these.
WEIGHTS = {"domain": {"crawl": 1.0, "curated": 4.0}, "lang": {"en": 3.0}}
#: Sources that are raw web crawls; all others count as curated.
CRAWLS = ("src0",)
EPOCHS = 2
#: Budget as a share of the corpus.
SHARE = 1.0
_SLOTS = 4096


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    found = F.lit(None).cast("double")
    for name, weight in weights.get(level, {}).items():
        found = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(found)
    return F.coalesce(found, F.lit(1.0))


def budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """Tokens to take from each leaf: ``leaves`` (levels and ``tokens``) with ``budget``.

    Among siblings in the order of capacity by weight, those that the common rate
    would overfill take their capacity, and the others share what is left.
    """
    tree = leaves.groupBy().agg((F.sum("tokens") * share).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("room")).withColumn("weight", _weight(path[-1], weights))
        nodes = nodes.join(tree, parent) if parent else nodes.join(F.broadcast(tree))  # the root is one row
        order = Window.partitionBy(*parent or [F.lit(0)]).orderBy(F.col("room") / F.col("weight"), path[-1])
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        rate = F.greatest(F.lit(0.0), F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
        nodes = nodes.withColumn("rate", rate).withColumn("open", F.col("room") > F.col("rate") * F.col("weight"))
        # The first that is not filled has the highest rate of the open ones; all of those share at it.
        level = F.max(F.when(F.col("open"), F.col("rate"))).over(Window.partitionBy(*parent or [F.lit(0)]))
        tree = nodes.withColumn("level", level).select(*path, F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")).alias("budget"))
    return leaves.join(tree, list(LEVELS))


def mix(docs: DataFrame, weights: Mapping = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS, seed: int = 0, row: str | None = None) -> DataFrame:
    """Choose documents by weight: ``doc_id, domain, lang, source, epoch, n_tokens``.

    Tokens are words between white space.  A document chosen in several epochs has a
    row for each.  A source's last epoch takes documents in seeded order while their
    running total stays within the budget.  A null domain, language or source is a
    branch of its own; texts without words are not chosen; repeated rows are
    separate documents.  Where ids may be missing or repeated, ``row`` names a column
    that tells rows apart; it is returned too.

    Running totals add up over 4,096 slots of the order, so one source's documents
    are spread over as many tasks.
    """
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in LEVELS]
    ids = ["doc_id", row] if row else ["doc_id"]
    slim = docs.select(*ids, *named, F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("n_tokens"))
    slim = stored(slim.where("n_tokens > 0"), "document-sizes")
    leaf = stored(budgets(slim.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), weights, share, epochs), "budgets")
    leaf = leaf.select(*LEVELS, F.floor(F.col("budget") / F.col("tokens")).alias("full"), F.expr("budget - floor(budget / tokens) * tokens").alias("rest"))
    placed = slim.join(leaf, list(LEVELS)).withColumn("at", F.xxhash64(F.coalesce(*ids), F.lit(seed), "full")).withColumn("slot", F.pmod("at", F.lit(_SLOTS)))
    slots = placed.groupBy(*LEVELS, "slot").agg(F.sum("n_tokens").alias("slot_tokens"))
    slots = slots.select(*LEVELS, "slot", (F.sum("slot_tokens").over(Window.partitionBy(*LEVELS).orderBy("slot")) - F.col("slot_tokens")).alias("before"))
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS, "slot").orderBy("at", *ids).rowsBetween(Window.unboundedPreceding, 0))
    chosen = placed.join(slots, [*LEVELS, "slot"]).withColumn("times", F.col("full") + (running <= F.col("rest")).cast("long"))
    return chosen.where("times > 0").select(*ids, *LEVELS, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"), "n_tokens")


def with_domain(docs: DataFrame, crawls: tuple[str, ...] = CRAWLS) -> DataFrame:
    """``docs`` with the domain of each source."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*crawls), "crawl").otherwise("curated"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus' documents for one training run."""
    return mix(with_domain(spark.read.parquet(f"{root}/documents.parquet")))
