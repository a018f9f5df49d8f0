"""Paths of devices through time: sessions cut at pauses, and funnels of actions in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, device: str, time: str, page: str, gap_minutes: int = 30) -> DataFrame:
    """Cut each device's events wherever more than ``gap_minutes`` pass without one.

    Events of one device in the same stretch of ``gap_minutes`` are never further apart than that, so they are in one session.
    They are first added up to a row for each stretch, partly before the shuffle, and only those rows are put in order: a
    device with a tenth of all events has no more of them than any other that is always active.

    Returns ``device``, ``session_start``, ``session_end``, ``events`` (repeats count) and ``pages``, the distinct
    non-NULL ones. Rows without a device or a time are left out.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros(time)
    stretches = events.where(F.col(device).isNotNull() & F.col(time).isNotNull()) \
        .groupBy(F.col(device).alias("device"), F.floor(micros / F.lit(gap).cast("decimal(20,0)")).alias("stretch")) \
        .agg(F.min(time).alias("begin"), F.max(time).alias("end"), F.count("*").alias("events"), F.collect_set(page).alias("pages"))
    in_order = Window.partitionBy("device").orderBy("stretch")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(in_order))
    numbered = stretches.withColumn("fresh", F.coalesce((pause > gap).cast("int"), F.lit(1))) \
        .withColumn("session", F.sum("fresh").over(in_order))
    return numbered.groupBy("device", "session").agg(
        F.min("begin").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("long").alias("pages")).drop("session")


def funnel(events: DataFrame, keys: list[str], device: str, time: str, action: Column, stages: list[str]) -> DataFrame:
    """How many devices reach each stage: one row of all stages up to it, each at the time of the one before or later.

    The earliest time at which a device can have reached a stage is all that the next one needs. So each stage is one
    aggregate over its own rows, joined to at most one row for each device and key; a busy device is an ordinary skewed join key.

    ``keys`` are the columns to count by, NULL being a value like any other. Returns them and a count named after each stage,
    for keys with at least one device at the first stage.
    """
    rows = events.where(F.col(device).isNotNull() & F.col(time).isNotNull()) \
        .select(*keys, F.col(device).alias("_device"), F.col(time).alias("_time"), action.alias("_action")).where(F.col("_action").isin(stages))
    by, reached, counts = [*keys, "_device"], None, None
    for stage in stages:
        mine = rows.where(F.col("_action") == stage)
        if reached is not None:
            before = reached.select(*[F.col(c).alias(f"{c}_0") for c in by], F.col("_time").alias("_before"))
            same = [F.col(c).eqNullSafe(F.col(f"{c}_0")) for c in by]
            mine = mine.join(before, [*same, F.col("_time") >= F.col("_before")])
        reached = mine.groupBy(*by).agg(F.min("_time").alias("_time"))
        n = reached.groupBy(*keys).agg(F.count("*").alias(stage))
        if counts is None:
            counts = n
        else:
            n = n.select(*[F.col(c).alias(f"{c}_0") for c in keys], stage)
            counts = counts.join(n, [F.col(c).eqNullSafe(F.col(f"{c}_0")) for c in keys], "left").drop(*[f"{c}_0" for c in keys])
    return counts.select(*keys, *[F.coalesce(s, F.lit(0)).alias(s) for s in stages])


def latest_touch(moments: DataFrame, device: str, time: str, touch: str) -> DataFrame:
    """``moments`` with ``touch`` taken from the device's latest row that has one, the row itself included.

    ``moments`` has one row for each device and time, neither of them NULL. Rows are put in order within an hour of a device, and
    only the last touch of each hour is carried on to later ones, so no task sorts all rows of a busy device.
    """
    rows = moments.withColumn("_hour", F.date_trunc("hour", time))
    hours = rows.groupBy(device, "_hour").agg(F.max_by(touch, F.when(F.col(touch).isNotNull(), F.col(time))).alias("_last"))
    earlier = Window.partitionBy(device).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(device, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(device, "_hour").orderBy(time)
    return rows.join(carried, [device, "_hour"]) \
        .withColumn(touch, F.coalesce(F.last(touch, ignorenulls=True).over(so_far), "_carried")).select(moments.columns)
