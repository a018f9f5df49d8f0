"""Warehouse loads and table management over the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.sinks import files
from tidemark.sources import delimited
from tidemark.sources.tables import APP_LOG_SCHEMA, WEB_CLICK_PARTITIONS, WEB_CLICK_SCHEMA, read_table
from tidemark.functions.cleanse import trimmed_whole_number
from tidemark.session import fresh_name, scratch_path, use_utc
from tidemark.warehouse import tables


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def load_app_logs(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw app log into a table partitioned by upload day, each row into its own day."""
    logs = _read(spark, base, "app_logs").select(*APP_LOG_SCHEMA.fieldNames())
    table = fresh_name("app_logs")
    return tables.load_partitioned(spark, logs, table, ["dt"], scratch_path(spark, table)) \
        .select(*APP_LOG_SCHEMA.fieldNames())


LOAD_APP_LOGS_SQL = "SELECT * FROM app_logs"


def load_web_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw click log into a table with five partition levels, maps kept as maps."""
    clicks = _read(spark, base, "web_clicks").select(*WEB_CLICK_SCHEMA.fieldNames())
    table = fresh_name("web_clicks")
    return tables.load_partitioned(spark, clicks, table, WEB_CLICK_PARTITIONS, scratch_path(spark, table)) \
        .select(*WEB_CLICK_SCHEMA.fieldNames())


LOAD_WEB_CLICKS_SQL = "SELECT * FROM web_clicks"

ROUNDTRIP_COLUMNS = ["cookieid", "url", "urlparams", "trackurl", "browser", "statdate"]


def delimited_table_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Store the click log as \\001-delimited text with map columns and read it back with its schema."""
    clicks = _read(spark, base, "web_clicks").select(*ROUNDTRIP_COLUMNS)
    path = scratch_path(spark, "web_clicks_text")
    delimited.write_delimited(clicks, path)
    return delimited.read_delimited(spark, path, clicks.schema)


DELIMITED_TABLE_ROUNDTRIP_SQL = """
SELECT cookieid, url,
       CASE WHEN cardinality(urlparams) > 0 THEN urlparams END AS urlparams,
       CASE WHEN cardinality(trackurl) > 0 THEN trackurl END AS trackurl,
       CASE WHEN cardinality(browser) > 0 THEN browser END AS browser, statdate
FROM web_clicks
"""


def bucketed_table(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Store the app log in 16 hash buckets on device, each bucket sorted by upload time."""
    table = fresh_name("app_logs_bucketed")
    logs = _read(spark, base, "app_logs")
    stored = tables.save_bucketed(logs, table, buckets, ["imei"], scratch_path(spark, table), sort_by=["uploadtime"])
    return stored.select("imei", "uploadtime", "actiontype", "dt")


BUCKETED_TABLE_SQL = "SELECT imei, uploadtime, actiontype, dt FROM app_logs"


def bucketed_join(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Daily device activity joined to the snapshot, both bucketed on device: no shuffle for the join."""
    activity = _read(spark, base, "app_logs").where(F.col("imei").isNotNull()).select("imei", "dt").distinct()
    left_name, right_name = fresh_name("device_days"), fresh_name("snapshot_bucketed")
    left = tables.save_bucketed(activity, left_name, buckets, ["imei"], scratch_path(spark, left_name))
    right = tables.save_bucketed(_read(spark, base, "user_snapshot").select("imei", "newdate"), right_name,
                                 buckets, ["imei"], scratch_path(spark, right_name))
    return left.hint("merge").join(right, "imei").select("imei", "dt", "newdate")


BUCKETED_JOIN_SQL = """
SELECT a.imei, a.dt, s.newdate
FROM (SELECT DISTINCT imei, dt FROM app_logs WHERE imei IS NOT NULL) a JOIN user_snapshot s ON s.imei = a.imei
"""


def daily_event_counts(logs: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL devices per upload day."""
    return logs.groupBy("dt").agg(F.count("*").alias("events"), F.count_distinct("imei").alias("devices"))


DAILY_EVENT_COUNTS_SQL = "SELECT dt, count(*) AS events, count(DISTINCT imei) AS devices FROM app_logs GROUP BY dt"


def insert_select(spark: SparkSession, base: str) -> DataFrame:
    """Append the daily counts to a fresh table twice, then replace its contents with them."""
    q = daily_event_counts(_read(spark, base, "app_logs"))
    table = fresh_name("daily_counts")
    spark.sql(f"CREATE TABLE {table} (devices BIGINT, events BIGINT, dt INT) USING parquet "
              f"LOCATION '{scratch_path(spark, table)}'")
    tables.insert_by_name(q, table)
    tables.insert_by_name(q, table)
    tables.insert_by_name(q, table, overwrite=True, dynamic=False)
    return spark.table(table).select("dt", "events", "devices")


def create_table_as(spark: SparkSession, base: str) -> DataFrame:
    """Create a table of rows per upload day and app directly from a query."""
    q = _read(spark, base, "app_logs").groupBy("dt", "appid").agg(F.count("*").alias("events"))
    table = fresh_name("daily_app_events")
    return tables.create_table_as(q, table, scratch_path(spark, table))


CREATE_TABLE_AS_SQL = "SELECT dt, appid, count(*) AS events FROM app_logs GROUP BY dt, appid"


def evolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Add, rename, retype and move columns of the stored report input, writing a new version.

    Plain Parquet tables cannot rename or retype in place, so the new layout is
    written to a new folder and the table is switched to it; the old files are
    never overwritten while they are read.
    """
    table = fresh_name("usage_daily")
    root = scratch_path(spark, table)
    tables.create_table_as(_read(spark, base, "usage_daily"), table, f"{root}/v-initial")
    current = spark.table(table)
    evolved = current.select(
        "stat_date", "seq", "imei", "product_id", "p2", "browser",
        F.col("diaoqi_pv").alias("pv"),
        trimmed_whole_number("vppv").alias("vppv"),
        F.lit(None).cast("string").alias("source"),
    )
    return tables.switch_to_new_version(spark, table, evolved, root)


EVOLVE_COLUMNS_SQL = """
SELECT stat_date, seq, imei, product_id, p2, browser, diaoqi_pv AS pv,
       CASE WHEN regexp_full_match(trim(vppv), '[+-]?[0-9]+') THEN TRY_CAST(trim(vppv) AS BIGINT) END AS vppv,
       CAST(NULL AS VARCHAR) AS source
FROM usage_daily
"""

VIEW_COMMENTS = {
    "dt": "upload day, yyyyMMdd",
    "imei": "device id as written",
    "events": "rows of the device that day",
    "actions": "distinct action types of the device that day",
}


def device_activity_view(spark: SparkSession, base: str) -> DataFrame:
    """A persistent, commented view of daily events per device, queried whole."""
    name = fresh_name("device_activity")
    source = f"parquet.`{base.rstrip('/')}/app_logs.parquet`"
    query = (f"SELECT dt, imei, count(*) AS events, count(DISTINCT actiontype) AS actions "
             f"FROM {source} WHERE imei IS NOT NULL GROUP BY dt, imei")
    return tables.create_view(spark, name, query, VIEW_COMMENTS, "daily events per device")


DEVICE_ACTIVITY_VIEW_SQL = """
SELECT dt, imei, count(*) AS events, count(DISTINCT actiontype) AS actions
FROM app_logs WHERE imei IS NOT NULL GROUP BY dt, imei
"""

EXPORT_SCHEMA = T.StructType([T.StructField("dt", T.IntegerType()), T.StructField("events", T.LongType()),
                              T.StructField("devices", T.LongType())])


def export_daily_counts(spark: SparkSession, logs: DataFrame, path: str) -> DataFrame:
    """Replace the directory with daily event and device counts as tab-separated text; read it back."""
    files.export_directory(spark, daily_event_counts(logs), path, "csv", {"sep": "\t"})
    return spark.read.schema(EXPORT_SCHEMA).option("sep", "\t").csv(path)


def sort_within_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Write the click log distributed by cookie and sorted by click time inside each file; read it back."""
    clicks = _read(spark, base, "web_clicks").select("cookieid", "clicktimestamp", "url", "statdate")
    path = scratch_path(spark, "clicks_by_cookie")
    files.write_clustered(clicks, path, "cookieid", "clicktimestamp")
    return spark.read.parquet(path)


SORT_WITHIN_PARTITIONS_SQL = "SELECT cookieid, clicktimestamp, url, statdate FROM web_clicks"


def write_save_modes(spark: SparkSession, base: str) -> DataFrame:
    """Write the channel dictionary four times with each save mode and count the target after each.

    A fifth write with error-if-exists must fail and leave the target as it was.
    """
    channels = _read(spark, base, "channel_dict")
    target = scratch_path(spark, "save_modes")
    rows = []
    for step, mode in enumerate(files.SAVE_MODES, start=1):
        files.write_with_mode(channels, target, mode)
        rows.append((step, mode, spark.read.parquet(target).count()))
    try:
        files.write_with_mode(channels, target, "errorifexists")
    except AnalysisException:
        if spark.read.parquet(target).count() != rows[-1][2]:
            raise RuntimeError("a refused write changed the target")
    else:
        raise RuntimeError("error-if-exists wrote over an existing target")
    schema = "step int, mode string, row_count bigint"
    return spark.createDataFrame(rows, schema)


WRITE_SAVE_MODES_SQL = """
SELECT * FROM (VALUES (1, 'errorifexists', (SELECT count(*) FROM channel_dict)),
                      (2, 'append', 2 * (SELECT count(*) FROM channel_dict)),
                      (3, 'ignore', 2 * (SELECT count(*) FROM channel_dict)),
                      (4, 'overwrite', (SELECT count(*) FROM channel_dict))) t(step, mode, row_count)
"""
