"""The cumulative device snapshot: rolling it forward, and joining it to logs and report input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import day_of_key, epoch_millis_of_day, shift_day_key, week_start
from tidemark.operators.retention import roll_snapshot, snapshot_history
from tidemark.session import cut_lineage, fresh_name, scratch_path, use_utc
from tidemark.sources.tables import read_table
from tidemark.warehouse import tables

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("imei", T.StringType()), T.StructField("actiondate", T.StringType()),
    T.StructField("newdate", T.StringType()), T.StructField("dt", T.StringType()),
])


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


# ---------------------------------------------------------------- joins against the snapshot

def snapshot_known_usage(spark: SparkSession, base: str) -> DataFrame:
    """Report-input rows of users present in the snapshot, each at most once (left semi join)."""
    usage = _read(spark, base, "usage_daily")
    snap = _read(spark, base, "user_snapshot").select("imei")
    return usage.join(snap, "imei", "left_semi").select("seq", "imei", "product_id", "stat_date")


SNAPSHOT_KNOWN_USAGE_SQL = """
SELECT seq, imei, product_id, stat_date FROM usage_daily u
WHERE EXISTS (SELECT 1 FROM user_snapshot s WHERE s.imei = u.imei)
"""


def inner_then_left_chain(spark: SparkSession, base: str) -> DataFrame:
    """Report-input rows of snapshot users with each user's total log events attached where present."""
    usage = _read(spark, base, "usage_daily").select("seq", "imei")
    snap = _read(spark, base, "user_snapshot").select("imei", "newdate")
    totals = _read(spark, base, "app_logs").where(F.col("imei").isNotNull()) \
        .groupBy("imei").agg(F.count("*").alias("events"))
    return usage.join(snap, "imei").join(totals, "imei", "left").select("seq", "imei", "newdate", "events")


INNER_THEN_LEFT_CHAIN_SQL = """
SELECT u.seq, u.imei, s.newdate, t.events
FROM usage_daily u JOIN user_snapshot s ON s.imei = u.imei
LEFT JOIN (SELECT imei, count(*) AS events FROM app_logs WHERE imei IS NOT NULL GROUP BY imei) t ON t.imei = u.imei
"""


def snapshot_activity_full_join(spark: SparkSession, base: str, day: int = 20250301) -> DataFrame:
    """Devices in the snapshot or active on ``day``, with the snapshot's last active day and a flag."""
    snap = _read(spark, base, "user_snapshot").select("imei", "actiondate")
    active = _read(spark, base, "app_logs").where((F.col("dt") == day) & F.col("imei").isNotNull()) \
        .select("imei").distinct().withColumn("_on", F.lit(True))
    j = snap.join(active, "imei", "full")
    return j.select("imei", "actiondate", F.coalesce("_on", F.lit(False)).alias("active_on_d"))


SNAPSHOT_ACTIVITY_FULL_JOIN_SQL = """
SELECT COALESCE(s.imei, a.imei) AS imei, s.actiondate, a.imei IS NOT NULL AS active_on_d
FROM user_snapshot s
FULL JOIN (SELECT DISTINCT imei FROM app_logs WHERE dt = 20250301 AND imei IS NOT NULL) a ON a.imei = s.imei
"""


def dormant_snapshot_users(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot users with no row at all in the app log (left anti join)."""
    snap = _read(spark, base, "user_snapshot").select("imei", "actiondate", "newdate")
    # De-duplicated first, so a busy device is one row before the anti join's shuffle.
    seen = _read(spark, base, "app_logs").select("imei").where(F.col("imei").isNotNull()).distinct()
    return snap.join(seen, "imei", "left_anti")


DORMANT_SNAPSHOT_USERS_SQL = """
SELECT imei, actiondate, newdate FROM user_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM app_logs l WHERE l.imei = s.imei)
"""


def snapshot_date_fields(spark: SparkSession, base: str) -> DataFrame:
    """Calendar fields from the snapshot's day keys: previous day, epoch ms, days inactive, first week."""
    snap = _read(spark, base, "user_snapshot")
    return snap.select(
        "imei",
        shift_day_key("dt", 1).alias("prev_day"),
        epoch_millis_of_day("actiondate").alias("action_ms"),
        F.datediff(day_of_key("dt"), day_of_key("actiondate")).cast("int").alias("days_inactive"),
        week_start(day_of_key("newdate")).alias("first_week_start"),
    )


SNAPSHOT_DATE_FIELDS_SQL = """
SELECT imei,
       strftime(try_strptime(dt, '%Y%m%d')::DATE - 1, '%Y%m%d') AS prev_day,
       epoch_ms(try_strptime(actiondate, '%Y%m%d')) AS action_ms,
       CAST(try_strptime(dt, '%Y%m%d')::DATE - try_strptime(actiondate, '%Y%m%d')::DATE AS INTEGER) AS days_inactive,
       date_trunc('week', try_strptime(newdate, '%Y%m%d'))::DATE AS first_week_start
FROM user_snapshot
"""


# ---------------------------------------------------------------- rolling the snapshot forward

def activity_day_keys(logs: DataFrame, activity: str = "view", distinct: bool = True) -> DataFrame:
    """(imei, day) of activity rows, the day as ``yyyyMMdd`` text; distinct unless the caller de-duplicates."""
    pairs = logs.where((F.col("actiontype") == activity) & F.col("imei").isNotNull()) \
        .select("imei", F.col("dt").cast("string").alias("day"))
    return pairs.distinct() if distinct else pairs


def active_on(logs: DataFrame, day_key: str) -> DataFrame:
    """Devices active on one day; the day is compared as stored, so the scan skips other days."""
    return activity_day_keys(logs.where(F.col("dt") == int(day_key))).select("imei")


def latest_snapshot_before(snapshot: DataFrame, day_key: str) -> DataFrame:
    """Rows of the latest snapshot day before ``day_key``; empty when there is none."""
    earlier = snapshot.where(F.col("dt") < day_key)
    last = earlier.agg(F.max("dt").alias("m")).first()["m"]
    return earlier.where(F.col("dt") == last) if last is not None else earlier.limit(0)


def write_snapshot_days(df: DataFrame, table_path: str) -> None:
    """Replace the snapshot partitions present in ``df``; other days are left as they are."""
    (df.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(table_path))


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path)


def roll_day(spark: SparkSession, table_path: str, logs: DataFrame, day_key: str) -> DataFrame:
    """Roll the stored snapshot to ``day_key`` and write that one partition; re-running gives the same rows."""
    previous = latest_snapshot_before(read_snapshot(spark, table_path), day_key)
    active = active_on(logs, day_key)
    rolled = cut_lineage(roll_snapshot(previous, active, day_key))
    write_snapshot_days(rolled, table_path)
    return read_snapshot(spark, table_path).where(F.col("dt") == day_key)


def user_snapshot_roll(spark: SparkSession, base: str) -> DataFrame:
    """Roll the device snapshot forward one day: the first upload day of the app log."""
    logs = _read(spark, base, "app_logs")
    table_path = scratch_path(spark, "user_snapshot")
    write_snapshot_days(_read(spark, base, "user_snapshot"), table_path)
    first_day = str(logs.agg(F.min("dt")).first()[0])
    return roll_day(spark, table_path, logs, first_day)


USER_SNAPSHOT_ROLL_SQL = """
WITH d AS (SELECT CAST(min(dt) AS VARCHAR) AS d FROM app_logs),
prev AS (SELECT imei, actiondate, newdate FROM user_snapshot
         WHERE dt = (SELECT max(dt) FROM user_snapshot WHERE dt < (SELECT d FROM d))),
act AS (SELECT DISTINCT imei FROM app_logs
        WHERE CAST(dt AS VARCHAR) = (SELECT d FROM d) AND actiontype = 'view' AND imei IS NOT NULL)
SELECT COALESCE(prev.imei, act.imei) AS imei,
       CASE WHEN act.imei IS NOT NULL THEN (SELECT d FROM d) ELSE prev.actiondate END AS actiondate,
       CASE WHEN prev.imei IS NOT NULL THEN prev.newdate ELSE (SELECT d FROM d) END AS newdate,
       (SELECT d FROM d) AS dt
FROM prev FULL JOIN act ON prev.imei = act.imei
"""


def chain_snapshots(spark: SparkSession, table_path: str, logs: DataFrame, days: list[str]) -> DataFrame:
    """Write one snapshot partition for every day in ``days`` in a single pass; return the last one."""
    days = write_snapshot_chain(spark, table_path, logs, days)
    return read_snapshot(spark, table_path).where(F.col("dt") == days[-1])


def write_snapshot_chain(spark: SparkSession, table_path: str, logs: DataFrame, days: list[str]) -> list[str]:
    """Write the snapshot partition of every day in ``days`` (one job); return the days in order."""
    days = sorted(days)
    # Checkpointed so the write below does not overwrite a path its own input still reads.
    initial = cut_lineage(latest_snapshot_before(read_snapshot(spark, table_path), days[0])
                          .select("imei", "actiondate", "newdate"))
    logs = logs.where(F.col("dt").between(int(days[0]), int(days[-1])))
    history = snapshot_history(initial, activity_day_keys(logs, distinct=False), days)
    write_snapshot_days(history, table_path)
    return days


def user_snapshot_chain(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot after folding the one-day roll over every upload day of the app log."""
    logs = _read(spark, base, "app_logs")
    table_path = scratch_path(spark, "user_snapshot")
    write_snapshot_days(_read(spark, base, "user_snapshot"), table_path)
    days = [str(r["dt"]) for r in logs.select("dt").distinct().collect()]
    return chain_snapshots(spark, table_path, logs, days)


USER_SNAPSHOT_CHAIN_SQL = """
WITH act AS (SELECT imei, CAST(dt AS VARCHAR) AS d FROM app_logs WHERE actiontype = 'view' AND imei IS NOT NULL),
a AS (SELECT imei, min(d) AS first_d, max(d) AS last_d FROM act GROUP BY imei),
s AS (SELECT imei, actiondate, newdate FROM user_snapshot
      WHERE dt = (SELECT max(dt) FROM user_snapshot WHERE dt < (SELECT CAST(min(dt) AS VARCHAR) FROM app_logs)))
SELECT COALESCE(s.imei, a.imei) AS imei, COALESCE(a.last_d, s.actiondate) AS actiondate,
       CASE WHEN s.imei IS NOT NULL THEN s.newdate ELSE a.first_d END AS newdate,
       (SELECT CAST(max(dt) AS VARCHAR) FROM app_logs) AS dt
FROM s FULL JOIN a ON s.imei = a.imei
"""


def snapshot_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per upload day: devices known so far, active that day and first seen that day.

    Read back from the snapshot partitions that the one-pass chain writes.
    """
    logs = _read(spark, base, "app_logs")
    table_path = scratch_path(spark, "user_snapshot")
    write_snapshot_days(_read(spark, base, "user_snapshot"), table_path)
    days = [str(r["dt"]) for r in logs.select("dt").distinct().collect()]
    write_snapshot_chain(spark, table_path, logs, days)
    history = read_snapshot(spark, table_path).where(F.col("dt").isin(days))
    return history.groupBy("dt").agg(
        F.count("*").alias("devices"),
        F.count_if(F.col("actiondate") == F.col("dt")).alias("active_devices"),
        F.count_if(F.col("newdate") == F.col("dt")).alias("new_devices"))


SNAPSHOT_DAILY_COUNTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(dt AS VARCHAR) AS d FROM app_logs),
act AS (SELECT DISTINCT imei, CAST(dt AS VARCHAR) AS d FROM app_logs WHERE actiontype = 'view' AND imei IS NOT NULL),
fa AS (SELECT imei, min(d) AS f FROM act GROUP BY imei),
s AS (SELECT imei FROM user_snapshot
      WHERE dt = (SELECT max(dt) FROM user_snapshot WHERE dt < (SELECT min(d) FROM days))),
entry AS (SELECT COALESCE(s.imei, fa.imei) AS imei, s.imei IS NULL AS fresh, fa.f,
                 CASE WHEN s.imei IS NOT NULL THEN (SELECT min(d) FROM days) ELSE fa.f END AS e
          FROM s FULL JOIN fa ON s.imei = fa.imei)
SELECT days.d AS dt,
       (SELECT count(*) FROM entry WHERE entry.e <= days.d) AS devices,
       (SELECT count(*) FROM act WHERE act.d = days.d) AS active_devices,
       (SELECT count(*) FROM entry WHERE entry.fresh AND entry.f = days.d) AS new_devices
FROM days
"""


SNAPSHOT_COMMENTS = {"imei": "device id", "actiondate": "last active day yyyyMMdd", "newdate": "first seen day yyyyMMdd", "dt": "snapshot day yyyyMMdd"}


def documented_snapshot_tables(spark: SparkSession, base: str) -> DataFrame:
    """A new database with the commented snapshot table and an empty one like it, described column by column."""
    database = fresh_name("snapshots")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, 'database')}'")
    history, staging = f"{database}.user_history", f"{database}.user_staging"
    tables.create_documented_table(spark, history, SNAPSHOT_COMMENTS, ["dt"])
    tables.insert_by_name(_read(spark, base, "user_snapshot"), history)
    tables.create_table_like(spark, staging, history)
    return tables.describe_fill(spark, history).union(tables.describe_fill(spark, staging))


DOCUMENTED_SNAPSHOT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {k} AS position, '{c}' AS column_name, '{comment}' AS comment, {c == 'dt'} AS partitioned, "
    f"{f'count({c})' if table == 'user_history' else 0} AS filled FROM user_snapshot{'' if table == 'user_history' else ' GROUP BY ()'}"
    for table in ("user_history", "user_staging") for k, (c, comment) in enumerate(SNAPSHOT_COMMENTS.items(), 1))
