"""A report by event day that stays right as late uploads arrive, by counting again only the days an upload touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleanse import TIME_SENTINEL, event_time
from tidemark.functions.dates import day_of_key
from tidemark.plans.activity import EVENT_TIME_SQL, app_logs
from tidemark.session import scratch_path

REPORT_SCHEMA = "pv BIGINT, uv BIGINT, late_pv BIGINT, restated_on INT, event_day DATE"
_RECEIVED_SCHEMA = "imei STRING, pv BIGINT, late_pv BIGINT, dt INT, event_day DATE"


def receive_upload(upload: DataFrame, root: str, day: int) -> None:
    """Store what an upload adds: its rows for each event day and device, in a folder that a repeat replaces."""
    time = event_time("timestamp")
    rows = upload.where(time != F.lit(TIME_SENTINEL).cast("timestamp")).select("imei", F.to_date(time).alias("event_day"))
    late = F.count_if(day_of_key(F.lit(day)) > F.col("event_day"))
    rows.groupBy("event_day", "imei").agg(F.count("*").alias("pv"), late.alias("late_pv")) \
        .hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(f"{root}/received/dt={day}")


def restate(spark: SparkSession, root: str, day: int) -> list:
    """Replace the report rows of the event days that the upload of ``day`` holds; return those days."""
    received = spark.read.schema(_RECEIVED_SCHEMA).parquet(f"{root}/received")
    touched = [r["event_day"] for r in received.where(F.col("dt") == day).select("event_day").distinct().collect()]
    if touched:
        # Devices first: one row for each of a day's devices, however many uploads it was in.
        devices = received.where(F.col("event_day").isin(touched) & (F.col("dt") <= day)).groupBy("event_day", "imei") \
            .agg(F.sum("pv").alias("pv"), F.sum("late_pv").alias("late_pv"), F.max("dt").alias("dt"))
        devices.groupBy("event_day").agg(F.sum("pv").alias("pv"), F.count("imei").alias("uv"), F.sum("late_pv").alias("late_pv"),
                                         F.max("dt").alias("restated_on")) \
            .repartition("event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(f"{root}/report")
    return touched


def read_report(spark: SparkSession, root: str) -> DataFrame:
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/report")
    return report.select("event_day", *[c for c in report.columns if c != "event_day"])


def apply_uploads(spark: SparkSession, logs: DataFrame, root: str, days: list[int] | None = None) -> DataFrame:
    """Receive the uploads of ``days`` (all of ``logs`` by default) one after the other and return the report.

    Days are expected in ascending order; the last upload may be applied again and changes nothing.
    """
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("event_day").parquet(f"{root}/report")
    for day in sorted(r["dt"] for r in logs.select("dt").distinct().collect()) if days is None else days:
        receive_upload(logs.where(F.col("dt") == day), root, day)
        restate(spark, root, day)
    return read_report(spark, root)


def restate_event_days(spark: SparkSession, base: str) -> DataFrame:
    """The report by event day after all uploads of the app log."""
    return apply_uploads(spark, app_logs(spark, base), scratch_path(spark, "restated"))


RESTATE_EVENT_DAYS_SQL = f"""
SELECT event_day, count(*) AS pv, count(DISTINCT imei) AS uv,
       count(*) FILTER (WHERE strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE > event_day) AS late_pv, max(dt) AS restated_on
FROM (SELECT dt, imei, CAST({EVENT_TIME_SQL} AS DATE) AS event_day FROM app_logs) x
WHERE event_day <> DATE '2222-02-02' GROUP BY event_day
"""
