"""Device activity over the app log: retention, rankings, calendar rollups and event-time audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleanse import event_time, has_real_time, is_missing, whole_number, TIME_SENTINEL
from tidemark.functions.dates import day_of_key, month_end, month_start, week_end, week_start
from tidemark.functions.jsonio import parse_object, is_object_text
from tidemark.functions.text import prefix_code
from tidemark.operators.metrics import mean_excluding_max
from tidemark.operators.relational import number_rows, number_rows_spread, ordered_positions, top_n_per_group
from tidemark.operators.retention import RETENTION_COLUMNS, active_device_days, daily_retention
from tidemark.session import cut_lineage, scratch_path, use_utc
from tidemark.sinks.files import clear_partitions
from tidemark.sources.tables import read_table
from pyspark.sql import types as T


def app_logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "app_logs")


# ---------------------------------------------------------------- retention

def retention_of_logs(logs: DataFrame) -> DataFrame:
    """Daily retention of devices whose action is exactly 'view'."""
    return daily_retention(active_device_days(logs)).select(*RETENTION_COLUMNS)


def daily_retention_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day: active devices, new devices and next-day retention of yesterday's active and new ones."""
    return retention_of_logs(app_logs(spark, base))


DAILY_RETENTION_SQL = """
WITH dd AS (
  SELECT DISTINCT strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day, imei
  FROM app_logs WHERE actiontype = 'view' AND imei IS NOT NULL),
f AS (SELECT imei, min(day) AS first_day FROM dd GROUP BY imei),
a AS (SELECT dd.day, dd.imei, f.first_day FROM dd JOIN f USING (imei)),
per AS (
  SELECT a.day, count(*) AS active_users,
         count(*) FILTER (WHERE a.first_day = a.day) AS new_users,
         count(*) FILTER (WHERE y.imei IS NOT NULL) AS retained_active,
         count(*) FILTER (WHERE y.imei IS NOT NULL AND y.first_day = y.day) AS retained_new
  FROM a LEFT JOIN a y ON y.imei = a.imei AND y.day = a.day - 1
  GROUP BY a.day)
SELECT p.day AS stat_date, p.active_users, p.new_users, p.retained_active, p.retained_new,
       CASE WHEN q.active_users > 0 THEN p.retained_active / q.active_users END AS active_retention,
       CASE WHEN q.new_users > 0 THEN p.retained_new / q.new_users END AS new_retention
FROM per p LEFT JOIN per q ON q.day = p.day - 1
"""


def backfill_retention(spark: SparkSession, logs: DataFrame, begin: str, end: str, metrics_path: str) -> DataFrame:
    """Recompute retention for days in [begin, end) and replace exactly those day partitions.

    History before ``begin`` still decides which devices are new. One job covers
    the whole range; days that no longer have activity are emptied, and days outside it stay.
    """
    in_range = (F.col("stat_date") >= F.lit(begin).cast("date")) & (F.col("stat_date") < F.lit(end).cast("date"))
    days = cut_lineage(retention_of_logs(logs.where(F.col("dt") < int(end.replace("-", "")))).where(in_range))
    (days.hint("rebalance", "stat_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("stat_date").parquet(metrics_path))
    schema = T.StructType([
        T.StructField("active_users", T.LongType()), T.StructField("new_users", T.LongType()),
        T.StructField("retained_active", T.LongType()), T.StructField("retained_new", T.LongType()),
        T.StructField("active_retention", T.DoubleType()), T.StructField("new_retention", T.DoubleType()),
        T.StructField("stat_date", T.DateType()),
    ])
    left = spark.read.schema(schema).parquet(metrics_path).where(in_range).select("stat_date").subtract(days.select("stat_date"))
    clear_partitions(spark, metrics_path, T.StructType(schema.fields[:-1]), [f"stat_date={r.stat_date}" for r in left.collect()])
    return spark.read.schema(schema).parquet(metrics_path).where(in_range).select(*RETENTION_COLUMNS)


def backfill_retention_range(spark: SparkSession, base: str, begin: str = "2025-03-05", end: str = "2025-03-20") -> DataFrame:
    """Backfill the retention metrics table for [begin, end) in a fresh table under the scratch folder."""
    return backfill_retention(spark, app_logs(spark, base), begin, end, scratch_path(spark, "retention_metrics"))


BACKFILL_RETENTION_SQL = f"SELECT * FROM ({DAILY_RETENTION_SQL}) r WHERE stat_date >= DATE '2025-03-05' AND stat_date < DATE '2025-03-20'"


# ---------------------------------------------------------------- counts and rankings

def track_count_per_page(spark: SparkSession, base: str) -> DataFrame:
    """Per page type: all rows and rows that carry a tracking payload."""
    return app_logs(spark, base).groupBy("pagetype").agg(
        F.count("*").alias("rows"), F.count("trackurl").alias("tracked"))


TRACK_COUNT_PER_PAGE_SQL = """
SELECT pagetype, count(*) AS rows, count(trackurl) AS tracked FROM app_logs GROUP BY pagetype
"""



def _upload():
    """Upload time read as a whole number; unreadable text is NULL."""
    return whole_number("uploadtime")


HOUR_MILLIS = 3_600_000


def number_events_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Number each device's rows from 1 in upload-time order; a busy device is spread over several tasks."""
    logs = app_logs(spark, base).where(F.col("imei").isNotNull())
    order = [_upload().asc_nulls_last(), F.col("timestamp").asc_nulls_first(), F.col("actiontype").asc_nulls_first(),
             F.col("pagetype").asc_nulls_first(), F.col("uploadtime").asc_nulls_first()]
    out = number_rows_spread(logs.select("imei", "uploadtime", "timestamp", "actiontype", "pagetype"), ["imei"], order,
                             F.coalesce(F.floor(_upload() / HOUR_MILLIS), F.lit(2**63 - 1)))
    return out.select("imei", "uploadtime", "timestamp", "actiontype", "pagetype", F.col("rn").cast("int"))


NUMBER_EVENTS_PER_DEVICE_SQL = """
SELECT imei, uploadtime, timestamp, actiontype, pagetype,
       CAST(row_number() OVER (PARTITION BY imei ORDER BY
         CASE WHEN regexp_full_match(uploadtime, '[+-]?[0-9]+') THEN TRY_CAST(uploadtime AS BIGINT) END ASC NULLS LAST,
         timestamp ASC NULLS FIRST, actiontype ASC NULLS FIRST, pagetype ASC NULLS FIRST,
         uploadtime ASC NULLS FIRST) AS INTEGER) AS rn
FROM app_logs WHERE imei IS NOT NULL
"""


def top_pages_per_channel(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """For each channel code, the ``n`` page types with the most events."""
    counts = app_logs(spark, base).groupBy("p2", "pagetype").agg(F.count("*").alias("events"))
    ranked = top_n_per_group(counts, ["p2"], [F.col("events").desc(), F.col("pagetype").asc_nulls_last()], n)
    return ranked.select("p2", F.col("rank").cast("int"), "pagetype", "events")


TOP_PAGES_PER_CHANNEL_SQL = """
SELECT p2, rank, pagetype, events FROM (
  SELECT p2, pagetype, events,
         CAST(row_number() OVER (PARTITION BY p2 ORDER BY events DESC, pagetype ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT p2, pagetype, count(*) AS events FROM app_logs GROUP BY p2, pagetype) c) r
WHERE rank <= 3
"""


def ordered_channel_report(spark: SparkSession, base: str) -> DataFrame:
    """Channel codes with their event counts, busiest first, numbered in that order."""
    counts = app_logs(spark, base).groupBy("p2").agg(F.count("*").alias("events"))
    out = ordered_positions(counts, [F.col("events").desc(), F.col("p2").asc_nulls_last()])
    return out.select("pos", "p2", "events")


ORDERED_CHANNEL_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, p2 ASC NULLS LAST) AS INTEGER) AS pos, p2, events
FROM (SELECT p2, count(*) AS events FROM app_logs GROUP BY p2) c
"""


def latest_uploads(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently uploaded rows; a distributed top-k, numbered 1..n."""
    order = [_upload().desc_nulls_last(), F.col("imei").asc_nulls_last(), F.col("timestamp").asc_nulls_last(),
             F.col("actiontype").asc_nulls_last(), F.col("uploadtime").asc_nulls_last()]
    top = app_logs(spark, base).select("imei", "uploadtime", "timestamp", "actiontype").orderBy(*order).limit(n)
    numbered = number_rows(top.withColumn("_k", F.lit(0)), ["_k"], order, "pos")
    return numbered.select(F.col("pos").cast("int"), "imei", "uploadtime", "timestamp", "actiontype").orderBy("pos")


LATEST_UPLOADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY
         CASE WHEN regexp_full_match(uploadtime, '[+-]?[0-9]+') THEN TRY_CAST(uploadtime AS BIGINT) END DESC NULLS LAST,
         imei ASC NULLS LAST, timestamp ASC NULLS LAST, actiontype ASC NULLS LAST, uploadtime ASC NULLS LAST) AS INTEGER) AS pos,
       imei, uploadtime, timestamp, actiontype
FROM app_logs QUALIFY pos <= 20
"""


# ---------------------------------------------------------------- calendar rollups

def weekly_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices and rows per Monday-to-Sunday week."""
    logs = app_logs(spark, base).select(week_start(day_of_key("dt")).alias("week_start"), "imei")
    out = logs.groupBy("week_start").agg(F.count_distinct("imei").alias("active_devices"), F.count("*").alias("events"))
    return out.select("week_start", week_end("week_start").alias("week_end"), "active_devices", "events")


WEEKLY_ACTIVE_DEVICES_SQL = """
SELECT date_trunc('week', d)::DATE AS week_start, (date_trunc('week', d)::DATE + 6) AS week_end,
       count(DISTINCT imei) AS active_devices, count(*) AS events
FROM (SELECT strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS d, imei FROM app_logs) x GROUP BY 1, 2
"""


def monthly_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices and rows per calendar month, with the month's first and last day."""
    logs = app_logs(spark, base).select(month_start(day_of_key("dt")).alias("month_start"), "imei")
    out = logs.groupBy("month_start").agg(F.count_distinct("imei").alias("active_devices"), F.count("*").alias("events"))
    return out.select("month_start", month_end("month_start").alias("month_end"), "active_devices", "events")


MONTHLY_ACTIVE_DEVICES_SQL = """
SELECT date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end,
       count(DISTINCT imei) AS active_devices, count(*) AS events
FROM (SELECT strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS d, imei FROM app_logs) x GROUP BY 1, 2
"""


# ---------------------------------------------------------------- durations

def mean_duration_excluding_max(spark: SparkSession, base: str) -> DataFrame:
    """Per channel code: mean stay duration without one copy of the largest value, and pay actions."""
    logs = app_logs(spark, base)
    return logs.groupBy("p2").agg(
        mean_excluding_max(whole_number("p3")).alias("mean_wo_max"),
        F.count_if(F.col("actiontype") == "pay").alias("pay_actions"))


MEAN_DURATION_EXCLUDING_MAX_SQL = """
SELECT p2,
       CASE WHEN count(v) >= 2 THEN (sum(v) - max(v)) / (count(v) - 1) END AS mean_wo_max,
       count(*) FILTER (WHERE actiontype = 'pay') AS pay_actions
FROM (SELECT p2, actiontype,
             CASE WHEN regexp_full_match(p3, '[+-]?[0-9]+') THEN TRY_CAST(p3 AS BIGINT) END AS v FROM app_logs) x
GROUP BY p2
"""


# ---------------------------------------------------------------- event times

def parsed_event_times(logs: DataFrame) -> DataFrame:
    ts = event_time("timestamp")
    return logs.select("timestamp", ts.alias("event_ts"), F.to_date(ts).alias("event_day"), "dt")


def event_time_parse(spark: SparkSession, base: str) -> DataFrame:
    """One timestamp from the mixed event-time text, the far-future sentinel on failure."""
    return parsed_event_times(app_logs(spark, base))


EVENT_TIME_SQL = """CASE WHEN regexp_full_match(timestamp, '[0-9]+') AND length(timestamp) <= 15
         THEN epoch_ms(CAST(timestamp AS BIGINT))
         ELSE COALESCE(try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2222-02-02 00:00:00') END"""

EVENT_TIME_PARSE_SQL = f"""
SELECT timestamp, {EVENT_TIME_SQL} AS event_ts, CAST({EVENT_TIME_SQL} AS DATE) AS event_day, dt FROM app_logs
"""


def late_upload_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per upload day: rows that arrived late, on time, or with unreadable event times."""
    parsed = parsed_event_times(app_logs(spark, base))
    bad = F.col("event_ts") == F.lit(TIME_SENTINEL).cast("timestamp")
    lag = F.datediff(day_of_key("dt"), F.col("event_day"))
    return parsed.groupBy("dt").agg(
        F.count("*").alias("rows"),
        F.count_if(~bad & (lag > 1)).alias("late"),
        F.count_if(bad).alias("bad_time"),
        F.max(F.when(~bad, lag)).cast("int").alias("max_lag_days"),
    )


LATE_UPLOAD_AUDIT_SQL = f"""
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE NOT bad AND lag > 1) AS late,
       count(*) FILTER (WHERE bad) AS bad_time,
       CAST(max(CASE WHEN NOT bad THEN lag END) AS INTEGER) AS max_lag_days
FROM (SELECT dt, ets = TIMESTAMP '2222-02-02 00:00:00' AS bad,
             strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE - CAST(ets AS DATE) AS lag
      FROM (SELECT dt, {EVENT_TIME_SQL} AS ets FROM app_logs) a) b
GROUP BY dt
"""


# ---------------------------------------------------------------- validity

def dirty_reason() -> Column:
    """Why a log row can't be used; NULL for one with a real device and a readable event time."""
    return F.when(is_missing("imei"), F.lit("bad_device")).when(~has_real_time("timestamp"), F.lit("bad_time"))


def classify_rows(logs: DataFrame) -> DataFrame:
    """Mark rows usable, or dirty with a reason."""
    reason = dirty_reason()
    return logs.select("imei", "timestamp", "dt", reason.isNull().alias("valid"), reason.alias("reason"))


def split_valid_logs(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write usable rows and dirty rows (with a reason) to the outputs ``valid=true`` and ``valid=false``, and return both."""
    out_path = out_path or scratch_path(spark, "split_logs")
    classified = classify_rows(app_logs(spark, base))
    classified.write.mode("overwrite").partitionBy("valid").parquet(out_path)
    return spark.read.schema(classified.schema).parquet(out_path).select(*classified.columns)


SPLIT_VALID_LOGS_SQL = """
SELECT imei, timestamp, dt, reason IS NULL AS valid, reason FROM (
  SELECT imei, timestamp, dt,
    CASE WHEN imei IS NULL OR lower(imei) IN ('', '-', 'null') THEN 'bad_device'
         WHEN NOT COALESCE(regexp_full_match(timestamp, '[0-9]+')
                  OR try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_time'
    END AS reason
  FROM app_logs) x
"""


# ---------------------------------------------------------------- embedded tracking JSON

TRACK_URL_SCHEMA = T.StructType([T.StructField("userId", T.StringType()), T.StructField("page", T.StringType())])


def trackurl_fields(spark: SparkSession, base: str) -> DataFrame:
    """User id and page from the embedded tracking JSON; rows without an object payload are dirty."""
    logs = app_logs(spark, base)
    parsed = F.when(is_object_text("trackurl"), parse_object("trackurl", TRACK_URL_SCHEMA, lenient=False))
    ok = parsed.isNotNull()
    return logs.select(
        "imei",
        F.when(ok, F.coalesce(parsed["userId"], F.lit("-"))).alias("user_id"),
        F.when(ok, F.coalesce(parsed["page"], F.lit("-"))).alias("page"),
        (~ok).alias("dirty"),
    )


TRACKURL_FIELDS_SQL = """
SELECT imei,
       CASE WHEN ok THEN COALESCE(json_extract_string(trackurl, '$.userId'), '-') END AS user_id,
       CASE WHEN ok THEN COALESCE(json_extract_string(trackurl, '$.page'), '-') END AS page,
       NOT ok AS dirty
FROM (SELECT imei, trackurl,
             CASE WHEN json_valid(trackurl) THEN json_type(trackurl::JSON) = 'OBJECT' ELSE false END AS ok FROM app_logs) x
"""


def category_prefix_codes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct upper-case three-letter codes of top-level categories."""
    logs = app_logs(spark, base).where(F.col("cate1").isNotNull())
    return logs.select(prefix_code("cate1").alias("code")).distinct()


CATEGORY_PREFIX_CODES_SQL = """
SELECT DISTINCT upper(substr(cate1, 1, 3)) AS code FROM app_logs WHERE cate1 IS NOT NULL
"""


# ---------------------------------------------------------------- repeatable samples

def sample_device_bucket(spark: SparkSession, base: str, n: int = 32, x: int = 3) -> DataFrame:
    """Rows whose device falls in hash bucket ``x`` of ``n`` (standard Murmur3 of the UTF-8 id, seed 42)."""
    from tidemark.functions.hashing import murmur3_bucket

    logs = app_logs(spark, base).where(F.col("imei").isNotNull()).select("imei", "uploadtime", "actiontype", "dt")
    return logs.where(murmur3_bucket("imei", n) == x)


# ---------------------------------------------------------------- engagement

ENGAGEMENT_THRESHOLD = 3


def engagement_report(spark: SparkSession, base: str, threshold: int = ENGAGEMENT_THRESHOLD) -> DataFrame:
    """Per day and action: participants, participation and completion rates, retention, heavy users, amounts.

    * action: ``actiontype`` trimmed and lower-cased; rows without a device or action are left out.
    * participants: distinct devices with the action that day; participation_rate = participants / devices
      active that day with any action.
    * completed / completion_rate: participants who also paid that day.
    * retained / retention_rate: the previous day's participants in the action active again (any action) today. An action
      that only the previous day had gets a row with 0 participants, if any device is active today.
    * threshold_users: participants with at least ``threshold`` rows of the action that day.
    * amount_total: pay amounts (``p4`` read as a number) of the action's rows.

    Everything is computed from one (day, device, action) aggregate, so the raw
    log is shuffled once and the hot device contributes one row per day and action.
    """
    logs = app_logs(spark, base)
    action = F.lower(F.trim("actiontype"))
    per = (logs.where(F.col("imei").isNotNull() & action.isNotNull() & (action != ""))
           .select(day_of_key("dt").alias("day"), "imei", action.alias("action"),
                   F.when(action == "pay", F.trim("p4").try_cast("double")).alias("amount"))
           .groupBy("day", "imei", "action").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
           )
    per = cut_lineage(per)
    device_days = per.select("day", "imei").distinct()
    active = device_days.groupBy("day").agg(F.count("*").alias("active_devices"))
    paid = per.where(F.col("action") == "pay").select("day", "imei", F.lit(True).alias("paid"))
    back = device_days.select(F.date_sub("day", 1).alias("day"), "imei", F.lit(True).alias("returned"))
    flagged = per.join(paid, ["day", "imei"], "left").join(back, ["day", "imei"], "left")
    by_action = flagged.groupBy("day", "action").agg(
        F.count("*").alias("participants"),
        F.count_if(F.col("paid")).alias("completed"),
        F.count_if(F.col("n") >= threshold).alias("threshold_users"),
        F.sum("amount").alias("amount_total"),
        F.count_if(F.col("returned")).alias("_returned_next"),
    )
    previous = by_action.select(F.date_add("day", 1).alias("day"), "action",
                                F.col("participants").alias("_prev_participants"),
                                F.col("_returned_next").alias("retained"))
    out = by_action.join(previous, ["day", "action"], "full").join(active, "day") \
        .fillna(0, ["participants", "completed", "threshold_users"])

    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return out.select(
        "day", "action", "participants", "active_devices", rate("participants", "active_devices").alias("participation_rate"),
        "completed", rate("completed", "participants").alias("completion_rate"),
        F.coalesce("retained", F.lit(0)).alias("retained"), rate("retained", "_prev_participants").alias("retention_rate"),
        "threshold_users", "amount_total")


ENGAGEMENT_REPORT_SQL = """
WITH per AS (
  SELECT strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day, imei, lower(trim(actiontype)) AS action,
         count(*) AS n,
         sum(CASE WHEN lower(trim(actiontype)) = 'pay' THEN TRY_CAST(trim(p4) AS DOUBLE) END) AS amount
  FROM app_logs WHERE imei IS NOT NULL AND actiontype IS NOT NULL AND lower(trim(actiontype)) <> ''
  GROUP BY 1, 2, 3),
dd AS (SELECT DISTINCT day, imei FROM per),
active AS (SELECT day, count(*) AS active_devices FROM dd GROUP BY day),
paid AS (SELECT DISTINCT day, imei FROM per WHERE action = 'pay'),
f AS (SELECT per.*, paid.imei IS NOT NULL AS paid, nx.imei IS NOT NULL AS returned
      FROM per LEFT JOIN paid ON paid.day = per.day AND paid.imei = per.imei
      LEFT JOIN dd nx ON nx.imei = per.imei AND nx.day = per.day + 1),
ba AS (SELECT day, action, count(*) AS participants, count(*) FILTER (WHERE paid) AS completed,
              count(*) FILTER (WHERE n >= 3) AS threshold_users, sum(amount) AS amount_total,
              count(*) FILTER (WHERE returned) AS returned_next
       FROM f GROUP BY day, action)
SELECT day, action, COALESCE(b.participants, 0) AS participants, a.active_devices,
       COALESCE(b.participants, 0) / a.active_devices AS participation_rate,
       COALESCE(b.completed, 0) AS completed, b.completed / b.participants AS completion_rate,
       COALESCE(p.returned_next, 0) AS retained,
       CASE WHEN p.participants > 0 THEN p.returned_next / p.participants END AS retention_rate,
       COALESCE(b.threshold_users, 0) AS threshold_users, b.amount_total
FROM ba b FULL JOIN (SELECT day + 1 AS day, action, participants, returned_next FROM ba) p USING (day, action)
JOIN active a USING (day)
"""
