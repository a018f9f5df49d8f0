"""One profile for each device, from every table that knows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleanse import amount, trimmed_whole_number
from tidemark.plans.activity import app_logs
from tidemark.plans.snapshots import latest_snapshot_before
from tidemark.sources.tables import read_table


def profile_devices(snapshot: DataFrame, logs: DataFrame, usage: DataFrame) -> DataFrame:
    """First and last day, activity, logins, favourite category, spending and page views of each device.

    ``snapshot`` holds the devices known before the first upload of ``logs``; a view on a later day moves a device's last day on,
    or makes it known. Each table is added up to a row for each device before the three are joined.
    """
    logs = logs.where("imei IS NOT NULL")
    viewed = F.when(F.col("actiontype") == "view", F.col("dt").cast("string"))
    paid = F.when(F.col("actiontype") == "pay", amount("p4")).otherwise(0.0)
    # Distinct values are counted one row each, so a busy device is spread by them before it comes together.
    activity = logs.groupBy("imei").agg(
        F.count("*").alias("events"), F.count_distinct("dt").alias("active_days"), F.count_distinct("userid").alias("logins"),
        F.sum(paid).alias("spent"), F.min(viewed).alias("first_view"), F.max(viewed).alias("last_view"))
    favourite = logs.where("cate1 IS NOT NULL").groupBy("imei", "cate1").agg(F.count("*").alias("n")) \
        .groupBy("imei").agg(F.min(F.struct(-F.col("n"), "cate1"))["cate1"].alias("top_category"))
    known = snapshot.where("imei IS NOT NULL").groupBy("imei").agg(F.min("newdate").alias("newdate"), F.max("actiondate").alias("actiondate"))
    views = usage.where("imei IS NOT NULL").groupBy("imei").agg(F.sum(trimmed_whole_number("diaoqi_pv")).alias("page_views"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return activity.join(favourite, "imei", "left").join(known, "imei", "full").join(views, "imei", "full").select(
        "imei", F.coalesce("newdate", "first_view").alias("first_day"), F.coalesce("last_view", "actiondate").alias("last_day"),
        count("events"), count("active_days"), count("logins"), "top_category", F.coalesce("spent", F.lit(0.0)).alias("spent"), count("page_views"))


def device_profile(spark: SparkSession, base: str) -> DataFrame:
    """The profile of every device in the snapshot, the app log or the report input."""
    logs, snapshot = app_logs(spark, base), read_table(spark, base, "user_snapshot")
    first = logs.agg(F.min("dt").cast("string")).first()[0]
    known = latest_snapshot_before(snapshot, first) if first else snapshot
    # A device that only an older snapshot holds still has a profile.
    others = snapshot.select("imei", F.lit(None).cast("string").alias("newdate"), F.lit(None).cast("string").alias("actiondate"))
    return profile_devices(known.select(others.columns).union(others), logs, read_table(spark, base, "usage_daily"))


DEVICE_PROFILE_SQL = """
WITH ids AS (SELECT imei FROM app_logs UNION SELECT imei FROM user_snapshot UNION SELECT imei FROM usage_daily),
s AS (SELECT imei, min(newdate) AS newdate, max(actiondate) AS actiondate FROM user_snapshot
      WHERE dt = (SELECT max(dt) FROM user_snapshot WHERE dt < (SELECT CAST(min(dt) AS VARCHAR) FROM app_logs)) GROUP BY imei),
a AS (SELECT imei, count(*) AS events, count(DISTINCT dt) AS active_days, count(DISTINCT userid) AS logins,
             sum(CASE WHEN actiontype = 'pay' AND regexp_full_match(p4, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(p4 AS DOUBLE) ELSE 0 END) AS spent,
             min(CAST(dt AS VARCHAR)) FILTER (WHERE actiontype = 'view') AS f, max(CAST(dt AS VARCHAR)) FILTER (WHERE actiontype = 'view') AS l
      FROM app_logs GROUP BY imei),
c AS (SELECT imei, cate1, row_number() OVER (PARTITION BY imei ORDER BY count(*) DESC, cate1) AS place
      FROM app_logs WHERE cate1 IS NOT NULL GROUP BY imei, cate1),
u AS (SELECT imei, sum(CASE WHEN regexp_full_match(trim(diaoqi_pv), '[+-]?[0-9]+') THEN TRY_CAST(trim(diaoqi_pv) AS BIGINT) END) AS page_views
      FROM usage_daily GROUP BY imei)
SELECT ids.imei, COALESCE(s.newdate, a.f) AS first_day, COALESCE(a.l, s.actiondate) AS last_day, COALESCE(events, 0) AS events,
       COALESCE(active_days, 0) AS active_days, COALESCE(logins, 0) AS logins, c.cate1 AS top_category,
       COALESCE(spent, 0) AS spent, CAST(COALESCE(page_views, 0) AS BIGINT) AS page_views
FROM ids LEFT JOIN s USING (imei) LEFT JOIN a USING (imei) LEFT JOIN u USING (imei) LEFT JOIN c ON c.imei = ids.imei AND c.place = 1
WHERE ids.imei IS NOT NULL
"""
