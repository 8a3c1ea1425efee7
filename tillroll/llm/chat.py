"""Chat transcripts from logged conversations, without the snapshots that longer ones contain.

Chat logs often store a conversation again after each turn. A rolling hash over the turns gives
every prefix of a conversation one value. A conversation whose last value is a
proper prefix of another one is such a snapshot and goes; of equal conversations, the smallest
id stays. What is left is rendered as one text with marked turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: Column) -> Column:
    """For each turn, a hash of the roles and texts up to there."""
    def step(seen: Column, turn: Column) -> Column:
        last = F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(""))
        return F.concat(seen, F.array(F.md5(F.concat(last, F.md5(turn["role"]), F.md5(turn["text"])))))

    return F.aggregate(turns, F.array().cast("array<string>"), step)


def rendered(turns: Column) -> Column:
    """One text with each turn between markers. Markers that a text itself holds are broken up."""
    def clean(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit(TURN_END + "\n"))), "")


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """Id, number of copies, turn count and text of each conversation that no longer one begins with.

    Turns stand in order of their number, then role and text. Repeated rows count once. Null
    roles and texts are empty. Nothing tells which rows without an id belong together, so each is a
    conversation of its own.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n)
                                                     for c, n in ((role_col, "role"), (text_col, "text"))])
    known = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    alone = turns.where(F.col(id_col).isNull()).select(F.col(id_col).alias("id"), F.array(turn).alias("turns"))
    talks = known.agg(F.array_distinct(F.sort_array(F.collect_list(turn))).alias("turns")).unionByName(alone)
    talks = talks.withColumn("hashes", prefix_hashes(F.col("turns")))
    begun = talks.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("whole")).distinct()
    whole = talks.groupBy(F.element_at("hashes", -1).alias("whole")).agg(
        F.min("id").alias(id_col), F.count(F.lit(1)).alias("copies"), F.first("turns").alias("turns"))
    return whole.join(begun, "whole", "left_anti").select(
        id_col, "copies", F.size("turns").cast("long").alias("n_turns"), rendered(F.col("turns")).alias("text"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as training text."""
    return maximal_conversations(read(spark, data_dir, "conversations"))
