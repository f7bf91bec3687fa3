"""Logged chats: collapse growing snapshots of one conversation, then render the longest.

Chat services log a conversation again after each reply.  Hashes of all turn
prefixes show which logs only begin a longer one; anti-joins drop those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns whose running hash one task sums; longer conversations are split.
TURNS_PER_BLOCK = 1024


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, prefix, is_last): a hash of everything up to and including each turn.

    The hash adds up the turns' own hashes, each mixed with its turn number,
    so it runs over blocks of turns in parallel.
    """
    said = (turns.groupBy("conv_id", "turn", F.xxhash64("role", "text").alias("said")).agg(F.lit(1))
            .groupBy("conv_id", "turn").agg(F.sum(F.col("said").cast("decimal(20,0)")).alias("said"))
            .select("conv_id", "turn", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_BLOCK).alias("block"),
                    F.xxhash64("turn", "said").cast("decimal(20,0)").alias("said")))
    blocks = said.groupBy("conv_id", "block").agg(F.sum("said").alias("total"))
    earlier = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        "conv_id", "block",
        F.coalesce(F.sum("total").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("block").over(earlier).isNull().alias("last_block"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn")
    return said.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "turn",
        (F.col("before") + F.sum("said").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("decimal(38,0)").alias("prefix"),
        (F.col("last_block") & F.lead("said").over(inside).isNull()).alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that neither begin a longer one nor repeat an earlier one.

    Of equal conversations the smallest ``conv_id`` stays.
    """
    prefixes = prefix_hashes(turns)
    whole = (prefixes.where("is_last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id")))
    begun = prefixes.where("NOT is_last").select("prefix").distinct()
    return whole.join(begun, "prefix", "left_anti").select("conv_id")


def render_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each maximal conversation as one training text.

    Turns follow their number, a missing one first, then role and text.  Rows
    repeated in full count once.  Rows without ``conv_id`` belong to no
    conversation and are left out.  A null role reads ``unknown`` and a null
    text is empty.  Turn markers inside a text are broken up, so that no
    speaker can forge a turn.  Other columns are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    clean = lambda c: F.replace(F.replace(c, F.lit(TURN_OPEN), F.lit("<| im_start |>")),
                                F.lit(TURN_CLOSE), F.lit("<| im_end |>"))
    rendered = F.transform("turns", lambda t: F.concat(
        F.lit(TURN_OPEN), clean(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"),
        clean(F.coalesce(t["text"], F.lit(""))), F.lit(TURN_CLOSE)))
    return (turns.join(maximal_conversations(turns), "conv_id", "left_semi").distinct()
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.size("turns").alias("n_turns"), F.array_join(rendered, "\n").alias("text")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the ``conversations`` table, rendered for training."""
    return render_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
