"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import broadcast_if_small
from tidemark.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Rows of one source that are put in order together; larger sources are split.
ROWS_PER_SLICE = 200_000


def word_count(text: Column) -> Column:
    """Whitespace-separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Share the total size of all sources by weight, no source above ``max_epochs`` times its own size.

    ``sources`` has ``source_size`` and ``weight`` (above 0). Sources above their cap are
    clamped to it and the rest is shared again by weight, until none is above.
    Each round is one aggregate over the sources; only three numbers reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    while True:
        over = F.lit(clamped >= 0) & (F.col("weight") * F.lit(level) > cap)
        row = sources.agg(F.count_if(over), F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
                          F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == clamped or not row[2]:
            break
        clamped, level = row[0], (total - row[1]) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), cap).cast("double"))


def mix_sources(docs: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 17,
                rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not
    used. Sources in code point order, null last, get ``weights`` in turn,
    repeating. Every document of a source is taken a whole number of times;
    the remaining part of the target is filled with documents in a seeded
    order, of which the last is taken in part. So a source's taken words equal
    its target rounded to a word. Repeated rows count as documents of their own.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # Names only, one row a source: numbering them needs a total order.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.lit([float(w) for w in weights])
    sources = cut_lineage(sources.withColumn("weight", F.element_at(turn, (place % len(weights) + 1).cast("int"))))
    sources = fill_targets(sources, max_epochs).withColumn("slices", F.ceil(F.col("n") / rows_per_slice))

    # A running total over a seeded order, in two levels: slices of a source, then the rows of a slice.
    rows = sized.join(broadcast_if_small(sources.withColumnRenamed("source", "s")),
                      F.col("source").eqNullSafe(F.col("s"))).drop("s", "n")
    rows = rows.withColumn("slice", F.pmod(F.col("draw"), F.col("slices")))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")) \
        .select(F.col("source").alias("s"), F.col("slice").alias("p"),
                F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start"))
    rows = rows.join(broadcast_if_small(starts), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size"))
    part = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.least(whole * F.col("size") + part, F.floor(F.col("size") * F.lit(float(max_epochs))))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
