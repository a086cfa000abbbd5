"""Chat logs as training text, without logged beginnings of longer conversations.

A chat service often logs a conversation anew after every turn.  Each such
snapshot is a prefix of the next, and training on all of them would repeat the
early turns many times.  Hashes that cover a conversation up to each turn show
which conversations begin longer ones; only the others are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.stored import stored

#: Turns that are hashed and rendered together; a longer conversation is put together from parts.
PART = 256


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with their part and hash.  Turns without a number come last."""
    order = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    return (
        turns.select(F.col("conv_id"), order.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .where("conv_id is not null")
        .distinct()
        .withColumn("part", F.expr(f"turn div {PART}"))
        .withColumn("h", F.xxhash64("turn", "role", "text"))
        .withColumn("g", F.xxhash64("text", "role", "turn"))
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """The hash of every conversation up to each of its turns: ``conv_id, turn, h, g, last``.

    Hashes of turns are combined by exclusive or, so sums over parts of a
    conversation add up and a very long one needs no single task.
    """
    each = turns.groupBy("conv_id", "part", "turn").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"))
    parts = each.groupBy("conv_id", "part").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"), F.max("turn").alias("end"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.bit_xor("h").over(earlier), F.lit(0)).alias("h0"),
        F.coalesce(F.bit_xor("g").over(earlier), F.lit(0)).alias("g0"),
        F.max("end").over(Window.partitionBy("conv_id")).alias("end"),
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return each.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        "turn",
        F.bit_xor("h").over(within).bitwiseXOR(F.col("h0")).alias("h"),
        F.bit_xor("g").over(within).bitwiseXOR(F.col("g0")).alias("g"),
        (F.col("turn") == F.col("end")).alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that begin no longer one: ``conv_id, copies``.

    Of equal conversations the one with the smallest ``conv_id`` stays.
    """
    found = stored(prefixes(turns), "chat-prefixes")
    whole = found.where("last").groupBy("turn", "h", "g").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = found.where("not last").select("turn", "h", "g").distinct()
    return whole.join(begun, ["turn", "h", "g"], "left_anti").select("conv_id", "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render maximal conversations as marked-up text: ``conv_id, copies, n_turns, text``.

    ``turns`` has ``conv_id, turn, role, text``.  Repeated rows count once; turns
    with one number follow each other by role and text; a null role or text is
    empty; rows without ``conv_id`` are left out.  Markup inside a text is broken
    up, so a text cannot end its own turn.  Turns are rendered in parts of 256, so
    only finished parts of a long conversation meet in one task.
    """
    turns = _prepared(turns)
    safe = lambda c: F.replace(F.col(c), F.lit("<|"), F.lit("< |"))
    shown = F.concat(F.lit("<|im_start|>"), safe("role"), F.lit("\n"), safe("text"), F.lit("<|im_end|>\n"))
    parts = (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "part")
        .agg(F.first("copies").alias("copies"), F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("turn", "role", "text", shown.alias("shown")))).alias("turns"))
        .select("conv_id", "copies", "n_turns", F.struct("part", F.concat_ws("", "turns.shown").alias("text")).alias("part"))
    )
    return (
        parts.groupBy("conv_id")
        .agg(F.first("copies").alias("copies"), F.sum("n_turns").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"))
        .select("conv_id", "copies", "n_turns", F.concat_ws("", "parts.text").alias("text"))
    )


def chat_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as training text."""
    return render_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
