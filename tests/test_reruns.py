"""Re-runs replace their whole slice, and streams count rows of days long past."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import activity, profiles
from tidemark.session import scratch_path
from tidemark.sources.tables import APP_LOG_SCHEMA
from tidemark.warehouse import tables


def _log(spark, rows):
    """App log rows made up for the test from (device, upload day)."""
    wanted = spark.createDataFrame(rows, "imei string, dt int").withColumn("actiontype", F.lit("view"))
    return wanted.select(*[(F.col(f.name) if f.name in wanted.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in APP_LOG_SCHEMA])


def test_yearly_load_clears_years_without_rows(spark):
    root = scratch_path(spark, "yearly_rerun")
    rows = spark.createDataFrame([("1", "2019-05-01 00:00:00"), ("2", "2020-05-01 00:00:00")], "id string, create_time string") \
        .select("*", *[F.lit("1").alias(c) for c in ("nick", "level", "score")])
    load = lambda some, day: {r.id for r in profiles.load_yearly(spark, profiles.cleanse_profiles(some, day), root, day).collect()}
    assert load(rows, "20250301") == load(rows, "20250302") == {1, 2}
    assert load(rows.where("id = '2'"), "20250302") == {2}
    assert spark.read.parquet(root).where("run_day = DATE '2025-03-01'").count() == 2


def test_backfill_clears_days_without_activity(spark):
    path, log = scratch_path(spark, "backfill_rerun"), [("a", 20250301), ("a", 20250302), ("b", 20250303)]
    run = lambda rows, begin, end: [r.stat_date.day for r in activity.backfill_retention(
        spark, _log(spark, rows), begin, end, path).orderBy("stat_date").collect()]
    assert run(log, "2025-03-01", "2025-03-04") == [1, 2, 3]
    assert run(log[::2], "2025-03-02", "2025-03-03") == []
    assert {r.stat_date for r in spark.read.parquet(path).collect()} == {dt.date(2025, 3, 1), dt.date(2025, 3, 3)}


def test_update_and_relocation_keep_partitions(spark):
    root, table = scratch_path(spark, "partitioned_update"), "partitioned_update_test"
    rows = spark.createDataFrame([(1, 10, "x"), (2, 20, "it's"), (3, 30, None)], "k int, v int, day string")
    tables.load_partitioned(spark, rows, table, ["day"], f"{root}/first")
    tables.update_by_key(spark, table, spark.createDataFrame([(2, 21)], "k int, v int"), ["k"], ["v"], root)
    wanted = {(1, 10, "x"), (2, 21, "it's"), (3, 30, None)}
    assert {tuple(r) for r in spark.table(table).collect()} == wanted
    tables.relocate_table(spark, table, f"{root}/moved")
    assert {tuple(r) for r in spark.table(table).collect()} == wanted
    assert all("/moved/" in f for f in spark.table(table).inputFiles())
