"""Physical plans: pushdown and pruning reach the scan, dictionaries are broadcast, bucketed joins do not shuffle."""

import os

from pyspark.sql import functions as F

from tidemark.plans import activity, snapshots, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_filter_pushed_and_only_needed_columns_read(spark, data_dir):
    plan = _plan(activity.daily_retention_report(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(actiontype,view)" in plan
    assert "ReadSchema: struct<imei:string,actiontype:string,dt:int>" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucketed_join_has_no_shuffle(spark, data_dir):
    df = warehouse.bucketed_join(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_top_n_uses_group_limit_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), "id")
    from tidemark.operators.relational import top_n_per_group
    plan = _plan(top_n_per_group(df, ["g"], [F.col("id").desc()], 3))
    assert "WindowGroupLimit" in plan


def test_reading_one_partition_prunes_the_others(spark, data_dir):
    from tidemark.session import fresh_name, scratch_path
    from tidemark.warehouse import tables
    logs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "app_logs.parquet"))
    name = fresh_name("logs_by_day")
    tables.load_partitioned(spark, logs, name, ["dt"], scratch_path(spark, name))
    day = tables.read_partition(spark, name, {"dt": 20250310})
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt" in plan and "= 20250310)]" in plan
    assert day.count() == logs.where("dt = 20250310").count()


def test_numbering_a_busy_device_needs_no_global_sort(spark, data_dir):
    assert "rangepartitioning" not in _plan(activity.number_events_per_device(spark, os.path.join(data_dir, "sf0.01")))


def test_day_of_a_snapshot_roll_reaches_the_scan(spark, data_dir):
    logs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "app_logs.parquet"))
    assert "EqualTo(dt,20250310)" in _plan(snapshots.active_on(logs, "20250310"))


def test_bucketed_table_has_one_file_per_bucket(spark):
    from tidemark.session import fresh_name, scratch_path
    from tidemark.warehouse import tables
    name = fresh_name("bucketed")
    saved = tables.save_bucketed(spark.range(0, 5000, 1, 12), name, 8, ["id"], scratch_path(spark, name))
    assert saved.count() == 5000 and len(saved.inputFiles()) == 8


def test_large_bucket_is_written_by_several_tasks(spark):
    """One device has every row; its bucket must not be the work of a single task."""
    from tidemark.session import fresh_name, scratch_path
    from tidemark.warehouse import tables
    name, size = fresh_name("bucketed"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows, before = spark.range(0, 200_000, 1, 8).selectExpr("1 AS device", "id", "uuid() AS text"), spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        saved = tables.save_bucketed(rows, name, 4, ["device"], scratch_path(spark, name), sort_by=["id"])
    finally:
        spark.conf.set(size, before)
    files = saved.inputFiles()
    assert len(files) > 1 and len({f.split("_")[-1] for f in files}) == 1
    assert saved.count() == 200_000
