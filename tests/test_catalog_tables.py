"""Documented tables, archived partitions, headered files and JSON text with something after its object."""

import os

import pytest
from pyspark.sql import types as T

from tests.oracle import assert_matches, duck_connect
from tidemark.plans import snapshots
from tidemark.session import scratch_path
from tidemark.warehouse import tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_documented_tables_match_sql(spark, data_dir, sf):
    base = os.path.join(data_dir, sf)
    assert_matches(snapshots.documented_snapshot_tables(spark, base), duck_connect(base), snapshots.DOCUMENTED_SNAPSHOT_TABLES_SQL)


def test_creating_documented_tables_twice_changes_nothing(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS documented_twice")
    for _ in range(2):
        tables.create_documented_table(spark, "documented_twice.a", {"k": "it's a key", "day": "a day"}, ["day"])
        tables.create_table_like(spark, "documented_twice.b", "documented_twice.a")
        if not spark.table("documented_twice.a").count():
            tables.insert_by_name(spark.createDataFrame([("x", "1"), (None, "1")], "k string, day string"), "documented_twice.a")
    filled = {(r["table_name"], r["column_name"]): (r["comment"], r["partitioned"], r["filled"])
              for t in "ab" for r in tables.describe_fill(spark, f"documented_twice.{t}").collect()}
    assert filled == {("a", "k"): ("it's a key", False, 1), ("a", "day"): ("a day", True, 2), ("b", "k"): ("it's a key", False, 0), ("b", "day"): ("a day", True, 0)}


def test_archived_partitions_are_read_from_the_archive(spark):
    root, table = scratch_path(spark, "archive_test"), "archive_test"
    rows = spark.createDataFrame([(k, d) for k in range(5) for d in (1, 2, 10)], "k int, dt int")
    tables.load_partitioned(spark, rows, table, ["dt"], f"{root}/table")
    assert tables.archive_partitions(spark, table, 10, f"{root}/archive") == ["dt=1", "dt=2"]
    assert tables.archive_partitions(spark, table, 10, f"{root}/archive") == []
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, rows.collect()))
    inside = lambda where: {"/archive/" in f for f in spark.table(table).where(where).inputFiles()}
    assert inside("dt < 10") == {True} and inside("dt = 10") == {False}
