"""What devices do over time: visits, the way from viewing to paying, and cohorts that return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleanse import TIME_SENTINEL, amount, event_time
from tidemark.operators.journeys import funnel, latest_touch, sessions
from tidemark.operators.relational import broadcast_if_small
from tidemark.operators.retention import active_device_days
from tidemark.operators.retention import cohort_retention as cohort_triangle
from tidemark.plans.activity import EVENT_TIME_SQL, app_logs, dirty_reason
from tidemark.plans.channels import channel_id
from tidemark.sources.tables import read_table

FUNNEL = ["view", "click", "order", "pay"]


def timed_events(logs: DataFrame) -> DataFrame:
    """Rows of known devices with a readable event time, ``at``; upload days play no part."""
    return logs.where("imei IS NOT NULL").withColumn("at", event_time("timestamp")).where(F.col("at") != F.lit(TIME_SENTINEL).cast("timestamp"))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each device, separated by more than 30 minutes without an event."""
    return sessions(timed_events(app_logs(spark, base)), "imei", "at", "pagetype").withColumnRenamed("device", "imei")


DEVICE_SESSIONS_SQL = f"""
WITH e AS (SELECT imei, pagetype, {EVENT_TIME_SQL} AS moment FROM app_logs WHERE imei IS NOT NULL),
f AS (SELECT *, COALESCE(moment - lag(moment) OVER w > INTERVAL 30 MINUTE, true) AS fresh FROM e
      WHERE moment <> TIMESTAMP '2222-02-02 00:00:00' WINDOW w AS (PARTITION BY imei ORDER BY moment)),
s AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY imei ORDER BY moment) AS session FROM f)
SELECT imei, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events, count(DISTINCT pagetype) AS pages
FROM s GROUP BY imei, session
"""


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per top category, the devices that view, then click, then order, then pay."""
    counts = funnel(timed_events(app_logs(spark, base)), ["cate1"], "imei", "at", F.col("actiontype"), FUNNEL)
    return counts.select("cate1", *[F.col(s).alias(n) for s, n in zip(FUNNEL, ["viewed", "clicked", "ordered", "paid"])],
                         (F.col("pay") / F.col("view")).alias("conversion"))


CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT COALESCE(cate1, '<none>') AS c, imei, actiontype AS a, {EVENT_TIME_SQL} AS moment FROM app_logs WHERE imei IS NOT NULL),
r AS (SELECT * FROM e WHERE moment <> TIMESTAMP '2222-02-02 00:00:00'),
v AS (SELECT c, imei, min(moment) AS t FROM r WHERE a = 'view' GROUP BY c, imei),
k AS (SELECT c, imei, min(moment) AS t FROM r JOIN v USING (c, imei) WHERE a = 'click' AND moment >= v.t GROUP BY c, imei),
o AS (SELECT c, imei, min(moment) AS t FROM r JOIN k USING (c, imei) WHERE a = 'order' AND moment >= k.t GROUP BY c, imei),
p AS (SELECT c, imei, min(moment) AS t FROM r JOIN o USING (c, imei) WHERE a = 'pay' AND moment >= o.t GROUP BY c, imei)
SELECT nullif(v.c, '<none>') AS cate1, count(v.t) AS viewed, count(k.t) AS clicked, count(o.t) AS ordered, count(p.t) AS paid,
       count(p.t) / count(v.t) AS conversion
FROM v LEFT JOIN k USING (c, imei) LEFT JOIN o USING (c, imei) LEFT JOIN p USING (c, imei) GROUP BY v.c
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """For each day's new devices, how many are active again on every later day."""
    return cohort_triangle(active_device_days(app_logs(spark, base)))


COHORT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT imei, strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day FROM app_logs WHERE actiontype = 'view' AND imei IS NOT NULL),
c AS (SELECT imei, min(day) AS cohort_day FROM d GROUP BY imei),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
g AS (SELECT cohort_day, cohort_size, CAST(unnest(range((SELECT max(day) FROM d) - cohort_day + 1)) AS INTEGER) AS days_since FROM n),
a AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, count(*) AS active FROM d JOIN c USING (imei) GROUP BY ALL)
SELECT cohort_day, days_since, cohort_size, COALESCE(active, 0) AS active, COALESCE(active, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_day, days_since)
"""


def attribute_payments(logs: DataFrame, channels: DataFrame) -> DataFrame:
    """Payments, payers and revenue of the channel whose click last brought each paying device.

    Log rows repeated in full count once. A payment without a device, a readable time or an earlier click on a known channel goes to
    the channel NULL, named 'none'. Of clicks at the same time, the smallest channel id counts.
    """
    columns = ["imei", "at", "channel_id", "payments", "amount"]
    usable, at = dirty_reason().isNull(), event_time("timestamp").alias("at")
    clicks = logs.where((F.col("actiontype") == "click") & usable).select("imei", at, channel_id().alias("channel_id")) \
        .join(broadcast_if_small(channels.select("channel_id")), "channel_id", "left_semi") \
        .select("imei", "at", "channel_id", F.lit(0).alias("payments"), F.lit(0.0).alias("amount"))
    pays = logs.where(F.col("actiontype") == "pay").distinct().select(
        "imei", at, F.lit(None).cast("long").alias("channel_id"), F.lit(1).alias("payments"), amount("p4").alias("amount"), usable.alias("usable"))
    totals = [F.sum("payments").alias("payments"), F.sum("amount").alias("amount")]
    moments = clicks.union(pays.where("usable").select(columns)).groupBy("imei", "at").agg(F.min("channel_id").alias("channel_id"), *totals)
    credited = latest_touch(moments, "imei", "at", "channel_id").where("payments > 0").select(columns) \
        .union(pays.where("NOT usable").select(columns))
    # A payer is one row for each channel before payers are counted.
    per_channel = credited.groupBy("channel_id", "imei").agg(*totals).groupBy("channel_id").agg(*totals, F.count("imei").alias("payers"))
    names = broadcast_if_small(channels.select("channel_id", "channel_name"))
    name = F.when(F.col("channel_id").isNull(), "none").otherwise(F.col("channel_name"))
    return per_channel.join(names, "channel_id", "left").select("channel_id", name.alias("channel_name"), "payments", "payers", "amount")


def channel_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every payment of the app log credited to the channel whose click came last before it."""
    return attribute_payments(app_logs(spark, base), read_table(spark, base, "channel_dict"))


CHANNEL_ATTRIBUTION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM app_logs),
e AS (SELECT imei, actiontype, p4, {EVENT_TIME_SQL} AS moment,
             CASE WHEN regexp_full_match(channelid, '[0-9]+') THEN TRY_CAST(channelid AS BIGINT) END AS cid FROM l),
ok AS (SELECT *, lower(COALESCE(imei, '')) NOT IN ('', '-', 'null') AND moment <> TIMESTAMP '2222-02-02 00:00:00' AS usable FROM e),
t AS (SELECT imei, moment, min(cid) AS cid FROM ok WHERE usable AND actiontype = 'click' AND cid IN (SELECT channel_id FROM channel_dict)
      GROUP BY imei, moment),
p AS (SELECT imei, moment, CASE WHEN usable THEN imei END AS payer,
             CASE WHEN regexp_full_match(p4, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(p4 AS DOUBLE) ELSE 0 END AS amount FROM ok WHERE actiontype = 'pay'),
c AS (SELECT p.imei, t.cid, p.amount FROM p ASOF LEFT JOIN t ON p.payer = t.imei AND p.moment >= t.moment)
SELECT c.cid AS channel_id, CASE WHEN c.cid IS NULL THEN 'none' ELSE any_value(d.channel_name) END AS channel_name,
       count(*) AS payments, count(DISTINCT c.imei) AS payers, sum(c.amount) AS amount
FROM c LEFT JOIN channel_dict d ON d.channel_id = c.cid GROUP BY c.cid
"""
