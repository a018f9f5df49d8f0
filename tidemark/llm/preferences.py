"""Format pairs of conversations for preference training, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row a conversation with its turns in order; null roles and texts count as empty."""
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(OPEN), F.lit("< |"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit(CLOSE + "\n"), t["text"], F.lit(f"{OPEN}end{CLOSE}\n"))), "")


def _mask(turns: Column) -> Column:
    """Character ranges of a rendered completion that are trained on: what the assistant says, with its end mark."""
    end = len(f"{OPEN}end{CLOSE}")

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["role"]) + len(OPEN + CLOSE) + 1
        stop = begin + F.length(t["text"]) + end
        span = F.struct(begin.alias("begin"), stop.alias("end"))
        return F.struct((stop + 1).alias("at"), F.when(t["role"] == "assistant", F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("ARRAY<STRUCT<begin: INT, end: INT>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs of conversations as one prompt and two masked completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; conversations with equal ids
    form a pair, and one without a partner is left out. The longest common prefix of turns (equal role
    and text) is rendered once as the prompt. What follows on each side is its completion, with the
    character ranges that count for the loss: the assistant's texts and end marks. Equal conversations
    give two empty completions. Repeated rows count once; rows without a ``conv_id`` are left out; marks inside texts are broken up, so
    a text cannot pose as a turn. Other columns are not used.

    Returns ``conv_id``, ``n_shared`` turns, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and ``rejected_mask``.
    """
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    shorter = F.least(F.size("good"), F.size("bad"))
    differs = F.zip_with("good", "bad", lambda a, b: ~a.eqNullSafe(b))
    first = F.coalesce(F.array_position(differs, F.lit(True)).cast("int"), F.lit(0))
    shared = F.when(first > 0, F.least(first - 1, shorter)).otherwise(shorter)
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
    cut = pairs.withColumn("n_shared", shared).select(
        "conv_id", "n_shared", F.slice("good", F.lit(1), F.col("n_shared")).alias("both"), rest("good").alias("good"), rest("bad").alias("bad"))
    return cut.select("conv_id", F.col("n_shared").cast("long").alias("n_shared"), _render(F.col("both")).alias("prompt"),
                      _render(F.col("good")).alias("chosen"), _mask(F.col("good")).alias("chosen_mask"),
                      _render(F.col("bad")).alias("rejected"), _mask(F.col("bad")).alias("rejected_mask"))
