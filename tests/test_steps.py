"""Required behaviour of writers and table jobs beyond their rows: layout, versions, refusals."""

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.plans import warehouse
from tidemark.session import fresh_name, scratch_path
from tidemark.sinks import files
from tidemark.warehouse import tables


def _base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_clustered_files_sorted_and_cookie_confined(spark, data_dir):
    clicks = spark.read.parquet(f"{_base(data_dir)}/web_clicks.parquet").select("cookieid", "clicktimestamp")
    path = scratch_path(spark, "clustered_test")
    files.write_clustered(clicks, path, "cookieid", "clicktimestamp", partitions=8)
    back = spark.read.parquet(path).withColumn("f", F.input_file_name())
    per_cookie = back.groupBy("cookieid").agg(F.count_distinct("f").alias("n")).where("n > 1").count()
    assert per_cookie == 0
    for f in [r.f for r in back.select("f").distinct().collect()]:
        ts = [r.clicktimestamp for r in spark.read.parquet(f).collect()]
        key = [(t is not None, t) for t in ts]
        assert key == sorted(key)


def test_bucketed_table_recorded_and_device_in_one_bucket(spark, data_dir):
    warehouse.bucketed_table(spark, _base(data_dir))
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("app_logs_bucketed")][-1]
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert desc["Num Buckets"] == "16" and "imei" in desc["Bucket Columns"]
    rows = spark.table(name).withColumn("b", F.regexp_extract(F.input_file_name(), r"_(\d{5})", 1))
    assert rows.where(F.col("imei").isNotNull()).groupBy("imei").agg(F.count_distinct("b").alias("n")) \
        .where("n > 1").count() == 0


def test_compaction_bounds_file_count_and_keeps_rows(spark, data_dir):
    clicks = spark.read.parquet(f"{_base(data_dir)}/web_clicks.parquet").select("cookieid", "url")
    src, dst = scratch_path(spark, "small"), scratch_path(spark, "compacted")
    clicks.repartition(200).write.parquet(src)
    target = 64 * 1024
    out = files.compact_files(spark, src, dst, target_bytes=target)
    n_files = out.select(F.input_file_name()).distinct().count()
    assert n_files <= math.ceil(files.folder_bytes(spark, src) / target) + 1
    assert out.count() == clicks.count()
    assert spark.read.parquet(src).count() == clicks.count()


def test_two_appends_then_overwrite(spark, data_dir):
    q = warehouse.daily_event_counts(spark.read.parquet(f"{_base(data_dir)}/app_logs.parquet"))
    name = fresh_name("counts")
    spark.sql(f"CREATE TABLE {name} (devices BIGINT, events BIGINT, dt INT) USING parquet "
              f"LOCATION '{scratch_path(spark, name)}'")
    tables.insert_by_name(q, name)
    tables.insert_by_name(q, name)
    assert spark.table(name).count() == 2 * q.count()
    tables.insert_by_name(q, name, overwrite=True, dynamic=False)
    assert spark.table(name).count() == q.count()


def test_create_table_as_refuses_existing(spark, data_dir):
    q = spark.read.parquet(f"{_base(data_dir)}/channel_dict.parquet")
    name = fresh_name("ctas")
    tables.create_table_as(q, name, scratch_path(spark, name))
    with pytest.raises(AnalysisException):
        tables.create_table_as(q, name, scratch_path(spark, name))


def test_view_survives_new_session_and_drop_keeps_source(spark, data_dir):
    view = warehouse.device_activity_view(spark, _base(data_dir))
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("device_activity")][-1]
    assert spark.newSession().table(name).count() == view.count()
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE {name}").collect()}
    assert all(comments[c] for c in warehouse.VIEW_COMMENTS)
    spark.sql(f"DROP VIEW {name}")
    assert spark.read.parquet(f"{_base(data_dir)}/app_logs.parquet").count() > 0


def test_export_replaces_directory(spark, data_dir):
    path = scratch_path(spark, "export_test")
    spark.createDataFrame([("stale",)], "value string").write.text(path)
    logs = spark.read.parquet(f"{_base(data_dir)}/app_logs.parquet")
    back = warehouse.export_daily_counts(spark, logs, path)
    assert back.where(F.col("dt").isNull()).count() == 0
    assert back.count() == logs.select("dt").distinct().count()


def test_version_switch_leaves_old_files(spark, data_dir):
    usage = spark.read.parquet(f"{_base(data_dir)}/usage_daily.parquet")
    name = fresh_name("usage")
    root = scratch_path(spark, name)
    tables.create_table_as(usage, name, f"{root}/v-initial")
    tables.switch_to_new_version(spark, name, spark.table(name).where("seq % 2 = 0"), root)
    assert spark.read.parquet(f"{root}/v-initial").count() == usage.count()
    assert spark.table(name).count() == usage.where("seq % 2 = 0").count()


def test_update_by_key_overwrites_only_matched_measures(spark):
    target = spark.createDataFrame([(1, "a", 10, 0.5), (2, "b", 20, 0.25), (3, "c", 30, None)],
                                   "k int, label string, n bigint, rate double")
    updates = spark.createDataFrame([(2, 99, None), (3, 31, 0.75), (4, 40, 1.0)], "k int, n bigint, rate double")
    name = fresh_name("report")
    root = scratch_path(spark, name)
    tables.create_table_as(target, name, f"{root}/v-initial")
    out = tables.update_by_key(spark, name, updates, ["k"], ["n", "rate"], root)
    assert sorted(map(tuple, out.collect())) == [(1, "a", 10, 0.5), (2, "b", 99, None), (3, "c", 31, 0.75)]
    assert spark.read.parquet(f"{root}/v-initial").count() == 3


def test_accumulate_counters_adds_absent_keys_as_zero(spark):
    current = spark.createDataFrame([("k1", 2), ("k2", 5)], "metric_key string, value bigint")
    deltas = spark.createDataFrame([("k2", 1), ("k3", 4)], "metric_key string, value bigint")
    name = fresh_name("counters")
    root = scratch_path(spark, name)
    tables.create_table_as(current, name, f"{root}/v-initial")
    out = tables.accumulate_counters(spark, name, deltas, "metric_key", "value", root)
    assert sorted(map(tuple, out.collect())) == [("k1", 2), ("k2", 6), ("k3", 4)]


def test_snapshot_chain_ignores_activity_outside_its_days(spark):
    from tidemark.operators.retention import snapshot_history
    known = spark.createDataFrame([("a", "20250201", "20250101"), ("b", "20250202", "20250102")], "imei string, actiondate string, newdate string")
    active = spark.createDataFrame([("a", "20250303"), ("c", "20250228"), ("c", "20250302"), ("c", "20250302"), ("d", "20250309")],
                                   "imei string, day string")
    got = sorted(map(tuple, snapshot_history(known, active, ["20250303", "20250301", "20250302"]).collect()))
    assert got == [
        ("a", "20250201", "20250101", "20250301"), ("a", "20250201", "20250101", "20250302"), ("a", "20250303", "20250101", "20250303"),
        ("b", "20250202", "20250102", "20250301"), ("b", "20250202", "20250102", "20250302"), ("b", "20250202", "20250102", "20250303"),
        ("c", "20250302", "20250302", "20250302"), ("c", "20250302", "20250302", "20250303")]
