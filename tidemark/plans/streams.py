"""Streaming jobs over the tracking topic and the app log, run to the end of the available input.

Each job runs twice on the same checkpoint: the second run resumes where the
first stopped and must find nothing new, so the figures show no loss and no
double count across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path, use_utc
from tidemark.sources.tables import APP_LOG_SCHEMA, read_table
from tidemark.streaming import jobs, landing, tracking


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return jobs.read_table_stream(spark, base, "track_messages", tracking.MESSAGE_SCHEMA)


def _run_twice(start) -> None:
    for _ in range(2):
        started = start()
        for query in started if isinstance(started, list) else [started]:
            jobs.run(query)


def bucket_visitor_sets(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the tracking job: records and sorted distinct cookies per user id and bucket."""
    use_utc(spark)
    messages = read_table(spark, base, "track_messages")
    return tracking.bucket_visitor_sets(tracking.parse_records(tracking.message_lines(messages)))


def tracking_metric_keys(spark: SparkSession, base: str) -> DataFrame:
    """Page views, visitors and first-of-day visitors of each user id and 10-minute bucket as rows of a key-value store."""
    use_utc(spark)
    records = tracking.parse_records(tracking.message_lines(read_table(spark, base, "track_messages")))
    return tracking.measure_key_rows(tracking.pv_uv(records), ["pv", "uv", "dayuv"])


def stream_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Streaming PV, UV and first-of-day visitors per user id and 10-minute bucket."""
    use_utc(spark)
    root = scratch_path(spark, "pv_uv")
    _run_twice(lambda: jobs.start_pv_uv(_messages(spark, base), f"{root}/sink", f"{root}/checkpoint"))
    return jobs.pv_uv_result(spark, f"{root}/sink")


def stream_daily_uv(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor once per event day and page, across micro-batches."""
    use_utc(spark)
    root = scratch_path(spark, "daily_uv")
    _run_twice(lambda: jobs.start_daily_uv(_messages(spark, base), f"{root}/sink", f"{root}/checkpoint"))
    return jobs.daily_uv_result(spark, f"{root}/sink")


def land_tracking_stream(spark: SparkSession, base: str) -> DataFrame:
    """Tracking records landed by event day without resent copies, with what each day stored, repeated or missed."""
    use_utc(spark)
    root = scratch_path(spark, "landing")
    _run_twice(lambda: landing.start_landing(_messages(spark, base), f"{root}/sink", f"{root}/checkpoint"))
    return landing.landed_days(spark, f"{root}/sink")


def stream_publish_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Valid tracking records published as keyed messages with normalised JSON, read back."""
    use_utc(spark)
    root = scratch_path(spark, "publish")
    _run_twice(lambda: jobs.start_publish(_messages(spark, base), f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema("key string, value string").json(f"{root}/sink")


def stream_topic_union(spark: SparkSession, base: str) -> DataFrame:
    """Both topics as parallel streams, merged, counted per topic and arrival day."""
    use_utc(spark)
    root = scratch_path(spark, "topics")

    def start():
        streams = [_messages(spark, base).where(F.col("topic") == t) for t in ("track_app", "track_web")]
        return jobs.start_topic_counts(streams, f"{root}/sink", f"{root}/checkpoint")

    _run_twice(start)
    return jobs.latest_complete_result(spark, f"{root}/sink")


def stream_dimension_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Streaming daily PV and UV per product > channel with OS free, with subtotals, from the app log."""
    use_utc(spark)
    root = scratch_path(spark, "dimension_metrics")

    def start():
        logs = jobs.read_table_stream(spark, base, "app_logs", APP_LOG_SCHEMA)
        return jobs.start_dimension_metrics(logs, f"{root}/sink", f"{root}/checkpoint")

    _run_twice(start)
    return jobs.dimension_metrics_result(spark, f"{root}/sink").select(
        "day", "product", "channel", "os", "grouping_id", "pv", "dayuv")


# Counted tracking records (valid, not late) stated in SQL over the message table.
_COUNTED_SQL = """
WITH lines AS (
  SELECT msg_offset, ts, unnest(string_split(value, chr(10))) AS line,
         generate_subscripts(string_split(value, chr(10)), 1) AS line_no
  FROM track_messages WHERE value IS NOT NULL),
p AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END AS is_obj FROM lines),
r AS (
  SELECT msg_offset, ts, line_no, line,
         CASE WHEN is_obj THEN try_strptime(line::JSON->>'time', '%Y-%m-%d %H:%M:%S') END AS time,
         CASE WHEN is_obj THEN line::JSON->>'time' END AS time_text,
         CASE WHEN is_obj THEN line::JSON->>'cookieID' END AS cookie,
         CASE WHEN is_obj THEN (CASE WHEN json_type(line::JSON->'trackUrl') = 'OBJECT' THEN CAST(line::JSON->'trackUrl' AS VARCHAR)
                                     WHEN json_type(line::JSON->'trackUrl') = 'VARCHAR' THEN line::JSON->>'trackUrl' END) END AS url
  FROM p),
u AS (SELECT *, CASE WHEN url IS NOT NULL AND json_valid(url) THEN json_type(url::JSON) = 'OBJECT' ELSE false END AS url_ok FROM r),
v AS (
  SELECT msg_offset, ts, line_no, line, time, time_text, COALESCE(cookie, '-') AS cookie,
         COALESCE(CASE WHEN url_ok THEN url::JSON->>'userId' END, '-') AS user_id,
         COALESCE(CASE WHEN url_ok THEN url::JSON->>'page' END, '-') AS page,
         ts > time + INTERVAL 1 HOUR AS late
  FROM u WHERE time IS NOT NULL AND url_ok),
c AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, time) AS bucket_start FROM v WHERE NOT late)
"""

BUCKET_VISITOR_SETS_SQL = _COUNTED_SQL + """
SELECT user_id, bucket_start, count(*) AS pv, list_sort(list(DISTINCT cookie)) AS cookies FROM c GROUP BY 1, 2
"""

STREAM_PV_UV_SQL = _COUNTED_SQL + """,
pb AS (SELECT user_id, bucket_start, count(*) AS pv, count(DISTINCT cookie) AS uv FROM c GROUP BY 1, 2),
f AS (SELECT user_id, bucket_start, row_number() OVER (
        PARTITION BY user_id, CAST(time AS DATE), cookie ORDER BY time, msg_offset, line_no) AS rn FROM c),
d AS (SELECT user_id, bucket_start, count(*) AS dayuv FROM f WHERE rn = 1 GROUP BY 1, 2)
SELECT pb.user_id, pb.bucket_start, strftime(pb.bucket_start, '%Y%m%d%H%M') AS bucket_label, pb.pv, pb.uv,
       COALESCE(d.dayuv, 0) AS dayuv
FROM pb LEFT JOIN d USING (user_id, bucket_start)
"""

TRACKING_METRIC_KEYS_SQL = f"""
WITH counts AS ({STREAM_PV_UV_SQL}), m AS (UNPIVOT counts ON pv, uv, dayuv INTO NAME measure VALUE value)
SELECT 'uid_' || user_id || '_' || bucket_label || '_' || measure AS metric_key, value FROM m
"""

STREAM_DAILY_UV_SQL = _COUNTED_SQL + """
SELECT CAST(time AS DATE) AS day, page, count(DISTINCT cookie) AS uv FROM c GROUP BY 1, 2
"""

LAND_TRACKING_STREAM_SQL = _COUNTED_SQL + """,
d AS (SELECT *, CAST(time AS DATE) AS day, ts >= date_trunc('day', time) + INTERVAL 2 DAY AS too_late FROM v)
SELECT day, count(DISTINCT line) FILTER (WHERE NOT too_late) AS stored, count(DISTINCT cookie) FILTER (WHERE NOT too_late) AS visitors,
       count(*) FILTER (WHERE NOT too_late) - count(DISTINCT line) FILTER (WHERE NOT too_late) AS copies,
       count(*) FILTER (WHERE too_late) AS late
FROM d GROUP BY day
"""

STREAM_PUBLISH_KEYED_SQL = _COUNTED_SQL.replace("WHERE NOT late", "") + """
SELECT user_id AS key,
       '{"cookieID":' || to_json(cookie) || ',"time":' || to_json(time_text) || ',"userId":' || to_json(user_id) || '}' AS value
FROM v
"""

STREAM_TOPIC_UNION_SQL = """
SELECT topic, CAST(ts AS DATE) AS day, count(*) AS messages, CAST(sum(COALESCE(strlen(value), 0)) AS BIGINT) AS bytes
FROM track_messages GROUP BY 1, 2
"""


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR lower({c}) IN ('', '-', 'null') THEN 'other' ELSE {c} END"


STREAM_DIMENSION_METRICS_SQL = f"""
WITH n AS (SELECT strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day, {_clean('p1')} AS p, {_clean('p2')} AS c,
                  {_clean('os')} AS o, {_clean('imei')} AS d FROM app_logs)
SELECT day, p AS product, c AS channel, o AS os, 0 AS grouping_id, count(*) AS pv, count(DISTINCT d) AS dayuv FROM n GROUP BY day, p, c, o
UNION ALL SELECT day, p, c, 'all', 1, count(*), count(DISTINCT d) FROM n GROUP BY day, p, c
UNION ALL SELECT day, p, 'all', o, 2, count(*), count(DISTINCT d) FROM n GROUP BY day, p, o
UNION ALL SELECT day, p, 'all', 'all', 3, count(*), count(DISTINCT d) FROM n GROUP BY day, p
UNION ALL SELECT day, 'all', 'all', o, 6, count(*), count(DISTINCT d) FROM n GROUP BY day, o
UNION ALL SELECT day, 'all', 'all', 'all', 7, count(*), count(DISTINCT d) FROM n GROUP BY day
"""
