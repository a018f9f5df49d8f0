"""Joins with a checked broadcast side, rankings, ordering and repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Largest dictionary, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size has been checked; else leave the join to the planner."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_with_default(df: DataFrame, dim: DataFrame, key: Column, dim_key: str, value: str,
                        default: str = "other", alias: str | None = None,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach ``dim[value]`` to every row of ``df`` by key; keys not found get ``default``.

    ``dim`` must be unique on ``dim_key`` so no row is multiplied. A dictionary
    within ``max_rows`` is broadcast and the big side is not shuffled.
    """
    alias = alias or value
    small = dim.select(F.col(dim_key).alias("_lk_key"), F.col(value).alias("_lk_val"))
    joined = df.withColumn("_lk_key", key).join(broadcast_if_small(small, max_rows), "_lk_key", "left")
    return joined.withColumn(alias, F.coalesce(F.col("_lk_val"), F.lit(default))).drop("_lk_key", "_lk_val")


def lookup_columns(df: DataFrame, dim: DataFrame, key: Column, dim_key: str, values: dict[str, str],
                   default: str = "other", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach several dictionary columns at once (``{output: dim column}``); misses and NULLs get ``default``."""
    small = dim.select(F.col(dim_key).alias("_lk_key"), *[F.col(v).alias(f"_lk_{o}") for o, v in values.items()])
    joined = df.withColumn("_lk_key", key).join(broadcast_if_small(small, max_rows), "_lk_key", "left")
    for out in values:
        joined = joined.withColumn(out, F.coalesce(F.col(f"_lk_{out}"), F.lit(default))).drop(f"_lk_{out}")
    return joined.drop("_lk_key")


def number_rows(df: DataFrame, partition: list, order: list, name: str = "rn") -> DataFrame:
    """Number rows from 1 inside each partition in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def number_rows_spread(df: DataFrame, partition: list[str], order: list, slot: Column, name: str = "rn") -> DataFrame:
    """Number rows 1..n inside each group without sorting a whole group in one task.

    ``slot`` cuts each group into runs along ``order``, for example by hour: rows of a smaller slot come first.
    Rows are numbered inside their run; the sizes of the earlier runs, one small row each, are added.
    Neither the group's keys nor the slot may be NULL.
    """
    rows = df.withColumn("_slot", slot)
    before = Window.partitionBy(*partition).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*partition, "_slot").agg(F.count("*").alias("_n")) \
        .select(*partition, "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return number_rows(rows, [*partition, "_slot"], order, name).join(offsets, [*partition, "_slot"]) \
        .withColumn(name, (F.col(name) + F.col("_offset")).cast("int")).drop("_slot", "_offset")


def top_n_per_group(df: DataFrame, partition: list, order: list, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group; the order must break ties for a stable answer.

    The filter sits right after the window, so Spark plans a per-group limit
    before the shuffle.
    """
    return number_rows(df, partition, order, name).where(F.col(name) <= n)


def ordered_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Rows in a total order with their 1-based position, still in that order.

    The sort is range-partitioned across tasks. The sorted rows are checkpointed
    so that the per-partition row counts (one small row per partition) and the
    final numbering see the same partitions; positions are then partition offset
    plus index inside the partition, with no single-task window.
    """
    sorted_rows = cut_lineage(df.orderBy(*order))
    mid = F.monotonically_increasing_id()
    counts = (sorted_rows.select(F.shiftright(mid, 33).alias("p"))
              .groupBy("p").count().orderBy("p").collect())
    offsets, running = {}, 0
    for row in counts:
        offsets[row["p"]] = running
        running += row["count"]
    if not offsets:
        return sorted_rows.withColumn(name, F.lit(None).cast("int"))
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    pid = F.shiftright(mid, 33)
    index = mid - F.shiftleft(pid, 33)
    return sorted_rows.withColumn(name, (offset_map[pid] + index + 1).cast("int"))
