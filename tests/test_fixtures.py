"""Small hand-built cases with odd rows, edge values and laws between jobs."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions import cleanse, dates, text
from tidemark.functions.hashing import murmur3_32
from tidemark.operators import relational, retention
from tidemark.plans import activity, snapshots
from tidemark.session import scratch_path


def _d(day):
    return dt.date(2024, 1, day)


def test_retention_fixture_with_a_gap_day(spark):
    rows = [(_d(1), u) for u in "abc"] + [(_d(2), "a"), (_d(2), "d"), (_d(3), "b"), (_d(3), "d"), (_d(4), "d"),
                                         (_d(6), "a"), (_d(6), "e"), (_d(6), "e")]
    days = spark.createDataFrame(rows, "day date, device string").distinct()
    got = {r["stat_date"].day: tuple(r)[1:] for r in retention.daily_retention(days).collect()}
    assert got[1] == (3, 3, 0, 0, None, None)
    assert got[2][:4] == (2, 1, 1, 1) and got[2][4] == pytest.approx(1 / 3) and got[2][5] == pytest.approx(1 / 3)
    assert got[3] == (2, 0, 1, 1, 0.5, 1.0)
    assert got[4] == (1, 0, 1, 0, 0.5, None)
    assert got[6] == (2, 1, 0, 0, None, None)
    assert 5 not in got


def test_number_coercion_and_dimension_cleaning(spark):
    df = spark.createDataFrame([("+1",), (" 1",), ("1.0",), ("2147483648",), ("",), (None,), ("-",), ("Null",),
                                ("a,b",), (" ",)], "s string")
    rows = df.select("s", cleanse.coerce_number("s", "int", -1).alias("n"),
                     cleanse.clean_dimension("s").alias("d"), cleanse.clean_dimension("s", True).alias("d2")).collect()
    got = {r.s: (r.n, r.d, r.d2) for r in rows}
    assert got["+1"][0] == 1 and all(got[k][0] == -1 for k in [" 1", "1.0", "2147483648", "", None])
    assert got[None][1] == got[""][1] == got["-"][1] == got["Null"][1] == "other"
    assert got["a,b"][1:] == ("a,b", "other") and got[" "][1] == " "


def test_time_cleaning_uses_24_hours_and_sentinel(spark):
    df = spark.createDataFrame([("2018-02-22",), ("2018-07-03 17:34:16.0",), ("2019-02-30 10:00:00",), (None,)], "t string")
    got = [r.c for r in df.select(cleanse.clean_time("t").alias("c")).collect()]
    assert got[0] == got[2] == got[3] == dt.datetime(2222, 2, 2)
    assert got[1] == dt.datetime(2018, 7, 3, 17, 34, 16)


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("20180301", "20180404", "20180231")], "a string, b string, c string")
    r = df.select(dates.shift_day_key("a", 1).alias("prev"), dates.epoch_millis_of_day("b").alias("ms"),
                  dates.day_of_key("c").alias("bad"), dates.week_start(F.lit(dt.date(2018, 8, 26))).alias("w"),
                  dates.month_end(F.lit(dt.date(2020, 2, 3))).alias("m"),
                  dates.bucket_label(F.lit(dt.datetime(2018, 8, 15, 14, 39, 59))).alias("b10")).first()
    assert (r.prev, r.ms, r.bad, r.w, r.m, r.b10) == ("20180228", 1522800000000, None, dt.date(2018, 8, 20),
                                                      dt.date(2020, 2, 29), "201808151430")


def test_characters_by_code_point(spark):
    # Made-up nicknames for the test, including an astral character and empty text.
    df = spark.createDataFrame([("1", "ab\U0001F600"), ("2", ""), ("3", None), ("4", " a")], "id string, nick string")
    rows = text.explode_chars(df, "nick", ["id"], repeat=3).orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.ch, r.tripled) for r in rows] == [
        ("1", 1, "a", "aaa"), ("1", 2, "b", "bbb"), ("1", 3, "\U0001F600", "\U0001F600" * 3),
        ("4", 1, " ", "   "), ("4", 2, "a", "aaa")]


def test_lookup_with_default_broadcasts_checked_dictionary(spark):
    df = spark.range(6).select(F.when(F.col("id") > 0, F.col("id") % 3).alias("shop"), "id")
    dim = spark.createDataFrame([(0, "north"), (2, None)], "k long, name string")
    out = relational.lookup_with_default(df, dim, F.col("shop"), "k", "name")
    named = {r.id: r.name for r in out.collect()}
    assert len(named) == 6 and named[3] == "north" and {named[k] for k in (0, 1, 4)} == {"other"}
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_top_n_keeps_first_rows_per_group(spark):
    # Group 0 has one row, group 1 ties on the first order column, group 2 has a NULL that sorts last.
    df = spark.createDataFrame([(0, -8, 0), (1, 6, 2), (1, 6, 1), (1, 6, 3), (2, None, 0), (2, -1, 0), (2, -2, 0)], "g int, v int, t int")
    out = relational.top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("t").asc()], 2).collect()
    assert sorted((r.g, r.v, r.t) for r in out) == [(0, -8, 0), (1, 6, 1), (1, 6, 2), (2, -2, 0), (2, -1, 0)]


def test_murmur3_matches_spark_for_whole_words(spark):
    words = ["abcd", "12345678", "zzzz"]
    spark_hash = [r.h for r in spark.createDataFrame([(w,) for w in words], "w string")
                  .select(F.hash("w").alias("h")).collect()]
    assert list(murmur3_32(pd.Series(words, dtype=object), 42)) == spark_hash


def test_sample_bucket_is_repeatable_and_exact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first = activity.sample_device_bucket(spark, base).collect()
    assert sorted(first) == sorted(activity.sample_device_bucket(spark, base).collect())
    logs = pd.read_parquet(os.path.join(base, "app_logs.parquet"), columns=["imei"]).dropna()
    expected = int(((murmur3_32(logs["imei"].astype(object), 42).astype("int64") % 32) == 3).sum())
    assert len(first) == expected


def test_snapshot_day_by_day_equals_one_pass(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    logs = spark.read.parquet(f"{base}/app_logs.parquet")
    days = sorted(str(r.dt) for r in logs.select("dt").distinct().collect())[:6]
    logs = logs.where(F.col("dt").cast("string").isin(days))
    rolled = scratch_path(spark, "roll")
    snapshots.write_snapshot_days(spark.read.parquet(f"{base}/user_snapshot.parquet"), rolled)
    for d in days:
        last = snapshots.roll_day(spark, rolled, logs, d)
    chained = scratch_path(spark, "chain")
    snapshots.write_snapshot_days(spark.read.parquet(f"{base}/user_snapshot.parquet"), chained)
    one_pass = snapshots.chain_snapshots(spark, chained, logs, days)
    last_rows = sorted(map(tuple, last.collect()))
    assert last_rows == sorted(map(tuple, one_pass.collect()))
    again = snapshots.roll_day(spark, rolled, logs, days[-1])
    assert sorted(map(tuple, again.collect())) == last_rows


def test_engagement_report_small_case(spark, tmp_path):
    from tidemark.sources.tables import APP_LOG_SCHEMA
    names = APP_LOG_SCHEMA.fieldNames()

    def row(imei, action, dt_, p4=None):
        r = {c: None for c in names}
        r.update(imei=imei, actiontype=action, dt=dt_, p4=p4)
        return tuple(r[c] for c in names)

    rows = [row("a", "view", 20250301), row("a", " View ", 20250301), row("a", "view", 20250301),
            row("a", "pay", 20250301, "2.5"), row("b", "view", 20250301), row("a", "click", 20250302),
            row(None, "view", 20250301)]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, APP_LOG_SCHEMA).write.parquet(str(folder / "app_logs.parquet"))
    got = {(r.day.day, r.action): r for r in activity.engagement_report(spark, str(folder)).collect()}
    view = got[(1, "view")]
    assert (view.participants, view.active_devices, view.completed, view.threshold_users) == (2, 2, 1, 1)
    assert view.completion_rate == 0.5 and got[(1, "pay")].amount_total == 2.5
    assert got[(2, "click")].retained == 0


def test_spread_numbering_splits_a_hot_group(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", 5, 1), ("cold", 5, 2), ("other", 1, 1)]
    df = spark.createDataFrame(rows, "k string, v int, tie int").repartition(6)
    out = relational.number_rows_spread(df, ["k"], [F.col("v").asc(), F.col("tie").asc()], F.floor(F.col("v") / 10))
    got = out.groupBy("k").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count("*").alias("n"),
                               F.count_distinct("rn").alias("d")).collect()
    assert {r.k: (r.lo, r.hi, r.n, r.d) for r in got} == {"hot": (1, 3000, 3000, 3000), "cold": (1, 2, 2, 2),
                                                       "other": (1, 1, 1, 1)}
    first = out.where("k = 'hot' AND rn = 1").first()
    assert (first.v, first.tie) == (0, 0)
    ordered = [r.tie for r in out.where("k = 'hot'").orderBy("rn").collect()]
    expected = [t for _, t in sorted((t % 97, t) for t in range(3000))]
    assert ordered == expected


def test_yearly_tables_are_named_by_year_and_rerun_keeps_one_copy(spark, data_dir):
    from tidemark.plans import profiles
    base = os.path.join(data_dir, "sf0.01")
    rows = profiles.cleanse_profiles(spark.read.parquet(f"{base}/profile_export.parquet"), "20250301")
    root = scratch_path(spark, "yearly_test")
    first = profiles.load_yearly(spark, rows, root, "20250301", prefix="profiles_test").count()
    again = profiles.load_yearly(spark, rows, root, "20250301", prefix="profiles_test").count()
    assert first == again == rows.count()
    years = [r.year for r in rows.select("year").distinct().collect()]
    total = sum(spark.table(f"profiles_test_{y}").count() for y in years)
    assert total == first


def test_ordered_positions_across_many_partitions(spark):
    df = spark.range(20000).select((F.col("id") * 7919 % 20000).alias("v")).repartition(13)
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = relational.ordered_positions(df, [F.col("v").desc()])
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)
    assert [r.pos for r in rows] == list(range(1, 20001))
    assert [r.v for r in rows] == list(range(19999, -1, -1))


def test_profile_cleansing_fixture(spark):
    from tidemark.plans import profiles
    rows = spark.createDataFrame([("1", "2018-02-22", "n1", "1", "2"), ("a", "2018-07-03 17:34:16.0", "n2", None, "x"),
                                  ("3", "2018-07-03 17:34:16.0", None, "2147483648", " 5")],
                                 "id string, create_time string, nick string, level string, score string")
    got = [tuple(r) for r in profiles.cleanse_profiles(rows, "20180404").orderBy("nick").collect()]
    sentinel, t = dt.datetime(2222, 2, 2), dt.datetime(2018, 7, 3, 17, 34, 16)
    assert sorted(got, key=lambda r: r[1]) == sorted([
        (dt.date(2018, 4, 4), 1, sentinel, "n1", 1, 2, 2222),
        (dt.date(2018, 4, 4), -1, t, "n2", -1, -1, 2018),
        (dt.date(2018, 4, 4), 3, t, "", -1, -1, 2018)], key=lambda r: r[1])


def test_generator_repeats_other_columns(spark):
    df = spark.range(4).select(F.expr("repeat('z', int(id))").alias("word"), "id", (F.col("id") * 10).alias("tens"))
    rows = text.explode_chars(df, "word", ["id", "tens"]).collect()
    assert sorted((r.id, r.tens, r.ch) for r in rows) == [(k, 10 * k, "z") for k in range(4) for _ in range(k)]


def test_day_reformat_and_today(spark):
    r = spark.range(1).select(dates.reformat_day(F.lit("20180301")).alias("a"),
                              dates.reformat_day(F.lit("20180231")).alias("b"),
                              dates.reformat_day(F.lit("2018-03-01"), "yyyy-MM-dd", "yyyyMMdd").alias("c"),
                              dates.today_key(1).alias("y"), F.current_date().alias("t")).first()
    assert (r.a, r.b, r.c) == ("2018-03-01", None, "20180301")
    assert r.y == (r.t - dt.timedelta(days=1)).strftime("%Y%m%d")


def test_time_cleaning_with_zone_format_reads_whole_text(spark):
    df = spark.createDataFrame([("2024-12-31 20:30 -0530",)], "t string")
    got = df.select(cleanse.clean_time("t", "yyyy-MM-dd HH:mm Z", cut=None).alias("c")).first().c
    assert got == dt.datetime(2025, 1, 1, 2, 0)


def test_prefix_codes_are_upper_case(spark):
    words = ["lamps", "Oven parts", "USB"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r.c for r in df.select(text.prefix_code("w").alias("c")).collect()] == ["LAM", "OVE", "USB"]


def test_composite_key_keeps_null_parts_apart(spark):
    df = spark.createDataFrame([(1, None, 2), (1, None, 3), (None, 1, 5), (1, 1, 7), (None, None, 11)], "a int, b int, v int")
    got = {tuple(r.k): r.s for r in df.groupBy(F.struct("a", "b").alias("k")).agg(F.sum("v").alias("s")).collect()}
    assert got == {(1, None): 5, (None, 1): 5, (1, 1): 7, (None, None): 11}
