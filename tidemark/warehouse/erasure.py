"""Erase listed devices from stored tables, rewriting only the days that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.relational import broadcast_if_small
from tidemark.sinks.files import clear_partitions, is_marked, mark


def _erase(spark: SparkSession, path: str, day: str, listed: DataFrame, device: str, work: str) -> None:
    """Erase the listed devices from one table; a repeat goes on where a stopped run was."""
    schema = spark.read.parquet(path).schema
    if not is_marked(spark, f"{work}/staged"):
        rows = spark.read.schema(schema).parquet(path)
        hit = rows.join(listed.withColumn("_listed", F.lit(True)), device, "left")
        hit.groupBy(day).agg(F.count("_listed").alias("removed")).write.mode("overwrite").parquet(f"{work}/counts")
        touched = _touched(spark, work, day, schema)
        rows.where(_is_one_of(day, touched)).join(listed, device, "left_anti").select(rows.columns).hint("rebalance", day) \
            .write.mode("overwrite").partitionBy(day).parquet(f"{work}/kept")
        mark(spark, f"{work}/staged")
    if not is_marked(spark, f"{work}/replaced"):
        kept = spark.read.schema(schema).parquet(f"{work}/kept")
        kept.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
        left = {r[0] for r in kept.select(day).distinct().collect()}
        empty = [d for d in _touched(spark, work, day, schema) if d not in left]
        clear_partitions(spark, path, T.StructType([f for f in schema if f.name != day]),
                         [f"{day}={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in empty])
        mark(spark, f"{work}/replaced")


def _touched(spark: SparkSession, work: str, day: str, schema: T.StructType) -> list:
    """The days that lose rows, one value for each."""
    counts = spark.read.schema(T.StructType([schema[day], T.StructField("removed", T.LongType())])).parquet(f"{work}/counts")
    return [r[0] for r in counts.where("removed > 0").select(day).collect()]


def _is_one_of(day: str, values: list):
    known = F.col(day).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(day).isNull() & F.lit(None in values))


def erase_devices(spark: SparkSession, tables: dict[str, tuple[str, str]], listed: DataFrame, work: str, device: str = "imei") -> DataFrame:
    """Remove all rows of the devices in ``listed`` from every table, and report each day's rows removed and kept.

    ``tables`` names each table's folder and the column that it is partitioned by. Devices are compared as exact text, and
    rows without one stay. Days without a listed device are not written.

    ``work`` is a folder for this deletion alone. It takes the list, before anything is removed, and the rows that stay of each day
    to be rewritten, before that day is. So a run that stopped anywhere is repeated with the same folder and loses nothing, and
    repeating a finished one changes nothing. It can be deleted once the run is finished.

    Returns ``table_name``, ``day`` (as text), ``removed`` and ``kept``, the rows read from the table afterwards.
    """
    if not is_marked(spark, f"{work}/fixed"):
        listed.where(F.col(device).isNotNull()).select(device).distinct().write.mode("overwrite").parquet(f"{work}/listed")
        mark(spark, f"{work}/fixed")
    fixed, reports = broadcast_if_small(spark.read.parquet(f"{work}/listed")), []
    for name, (path, day) in tables.items():
        _erase(spark, path, day, fixed, device, f"{work}/{name}")
        counts = spark.read.parquet(f"{work}/{name}/counts").select(F.col(day).cast("string").alias("day"), "removed")
        after = spark.read.parquet(path).groupBy(F.col(day).cast("string").alias("d")).agg(F.count("*").alias("kept"))
        reports.append(counts.join(after, F.col("day").eqNullSafe(F.col("d")), "left").select(
            F.lit(name).alias("table_name"), "day", "removed", F.coalesce("kept", F.lit(0)).alias("kept")))
    return reduce(DataFrame.union, reports)
