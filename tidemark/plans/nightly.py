"""The nightly run: load each upload day, set dirty rows aside, roll the device snapshot forward and report the day.

Every night writes three folders of its own below ``root`` and its report row last, so a day with a row is finished. A run that
was stopped goes on at the first day without one, and does what that day had begun again from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.activity import app_logs, dirty_reason
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

REPORT_SCHEMA = "loaded BIGINT, rejected BIGINT, active_users BIGINT, new_users BIGINT, retained_active BIGINT, retained_new BIGINT, " \
                "active_retention DOUBLE, new_retention DOUBLE, known_users BIGINT, stat_date DATE"


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Usable log rows of all finished nights."""
    return spark.read.parquet(f"{root}/logs").where("state = 'valid'").drop("state", "reason")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dirty log rows, each with its ``reason``."""
    return spark.read.parquet(f"{root}/logs").where("state = 'dirty'").drop("state")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """One row for each finished night."""
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/report")
    return report.select("stat_date", *[c for c in report.columns if c != "stat_date"])


def load_day(logs: DataFrame, root: str, day: int) -> dict:
    """Write the rows of one upload day, dirty ones apart with their reason, and count both in the same pass."""
    seen, reason = Observation(), F.col("reason")
    logs.where(F.col("dt") == day).drop("dt").withColumn("reason", dirty_reason()) \
        .withColumn("state", F.when(reason.isNull(), "valid").otherwise("dirty")) \
        .observe(seen, F.count_if(reason.isNull()).alias("loaded"), F.count_if(reason.isNotNull()).alias("rejected")) \
        .write.mode("overwrite").partitionBy("state").parquet(f"{root}/logs/dt={day}")
    return seen.get


def roll_night(spark: SparkSession, root: str, before: int, day: int) -> dict:
    """Write the snapshot of ``day`` from that of ``before`` and the day's active devices, and count who returned."""
    yesterday = F.date_format(F.date_sub(F.to_date(F.lit(str(day)), "yyyyMMdd"), 1), "yyyyMMdd")
    known = spark.read.schema("imei STRING, actiondate STRING, newdate STRING").parquet(f"{root}/snapshot/dt={before}")
    active = spark.read.parquet(f"{root}/logs/dt={day}").where("state = 'valid' AND actiontype = 'view'").select(F.col("imei").alias("device")).distinct()
    both = known.join(active, F.col("imei") == F.col("device"), "full")
    is_active, is_new = F.col("device").isNotNull(), F.col("imei").isNull()
    was_active, was_new = (F.coalesce(F.col(c) == yesterday, F.lit(False)) for c in ("actiondate", "newdate"))
    seen = Observation()
    both.observe(seen, F.count("*").alias("known_users"), F.count_if(is_active).alias("active_users"), F.count_if(is_active & is_new).alias("new_users"),
                 F.count_if(is_active & was_active).alias("retained_active"), F.count_if(is_active & was_new).alias("retained_new"),
                 F.count_if(was_active).alias("before_active"), F.count_if(was_new).alias("before_new")) \
        .select(F.coalesce("imei", "device").alias("imei"), F.when(is_active, str(day)).otherwise(F.col("actiondate")).alias("actiondate"),
                F.when(is_new, str(day)).otherwise(F.col("newdate")).alias("newdate")) \
        .write.mode("overwrite").parquet(f"{root}/snapshot/dt={day}")
    return seen.get


def run_night(spark: SparkSession, logs: DataFrame, root: str, before: int, day: int) -> None:
    """One day from its raw rows to its report row; running it again gives the same."""
    row = load_day(logs, root, day) | roll_night(spark, root, before, day)
    for name, whole in (("active", "before_active"), ("new", "before_new")):
        total = row.pop(whole)
        row[f"{name}_retention"] = row[f"retained_{name}"] / total if total else None
    names = [part.split()[0] for part in REPORT_SCHEMA.split(", ")[:-1]]
    spark.createDataFrame([tuple(row[n] for n in names)], REPORT_SCHEMA.rsplit(", ", 1)[0]).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/report/stat_date={str(day)[:4]}-{str(day)[4:6]}-{str(day)[6:]}")


def run_nights(spark: SparkSession, logs: DataFrame, snapshot: DataFrame, root: str, again_from: int | None = None,
               at_most: int | None = None) -> DataFrame:
    """Run all upload days of ``logs`` that are not finished, in order, and return the report.

    ``snapshot`` is the stored device snapshot from before the first day. A day builds on the one before, so a day that is
    run again (``again_from``) takes all later ones with it. ``at_most`` bounds the days of this call.
    """
    days = sorted(r["dt"] for r in logs.select("dt").distinct().collect())
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("stat_date").parquet(f"{root}/report")
    done = {r["d"] for r in read_report(spark, root).select(F.date_format("stat_date", "yyyyMMdd").cast("int").alias("d")).collect()}
    if again_from is not None:
        done = {d for d in done if d < again_from}
    first = 0
    if not done:
        last = snapshot.where(F.col("dt") < str(days[0])).agg(F.max("dt")).first()[0] if days else None
        snapshot.where(F.col("dt") == last).select("imei", "actiondate", "newdate").write.mode("overwrite").parquet(f"{root}/snapshot/dt={first}")
    todo = [d for d in days if d not in done and d > max(done, default=first)]
    for before, day in zip([max(done, default=first), *todo], todo[:at_most]):
        run_night(spark, logs, root, before, day)
    return read_report(spark, root)


def nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """The report of all upload days of the app log, run night by night into a new folder."""
    return run_nights(spark, app_logs(spark, base), read_table(spark, base, "user_snapshot"), scratch_path(spark, "nightly"))


NIGHTLY_RUN_SQL = """
WITH logs AS (
  SELECT dt, imei, actiontype, imei IS NOT NULL AND lower(imei) NOT IN ('', '-', 'null')
         AND COALESCE(regexp_full_match(timestamp, '[0-9]+') OR try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid
  FROM app_logs),
days AS (SELECT CAST(dt AS VARCHAR) AS d, strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day,
                count(*) FILTER (WHERE valid) AS loaded, count(*) FILTER (WHERE NOT valid) AS rejected FROM logs GROUP BY dt),
act AS (SELECT DISTINCT CAST(dt AS VARCHAR) AS d, imei FROM logs WHERE valid AND actiontype = 'view'),
seen AS (SELECT imei, actiondate AS d FROM user_snapshot UNION SELECT imei, d FROM act),
began AS (SELECT imei, newdate FROM user_snapshot UNION ALL
          SELECT imei, min(d) FROM act WHERE imei NOT IN (SELECT imei FROM user_snapshot) GROUP BY imei),
-- the snapshot before each day: when each known device was last active
prev AS (SELECT days.d, days.day, seen.imei, max(seen.d) AS last_d FROM days JOIN seen ON seen.d < days.d GROUP BY days.d, days.day, seen.imei),
p AS (SELECT prev.d, prev.imei, strptime(last_d, '%Y%m%d')::DATE = day - 1 AS was_active, strptime(newdate, '%Y%m%d')::DATE = day - 1 AS was_new
      FROM prev JOIN began USING (imei)),
j AS (SELECT COALESCE(p.d, act.d) AS d, p.imei IS NULL AS is_new, act.imei IS NOT NULL AS active, was_active, was_new
      FROM p FULL JOIN act ON p.d = act.d AND p.imei = act.imei),
s AS (SELECT d, count(*) FILTER (WHERE active) AS active_users, count(*) FILTER (WHERE active AND is_new) AS new_users,
             count(*) FILTER (WHERE active AND was_active) AS retained_active, count(*) FILTER (WHERE active AND was_new) AS retained_new,
             count(*) FILTER (WHERE was_active) AS wa, count(*) FILTER (WHERE was_new) AS wn, count(*) AS known_users FROM j GROUP BY d)
SELECT day AS stat_date, loaded, rejected, COALESCE(active_users, 0) AS active_users, COALESCE(new_users, 0) AS new_users,
       COALESCE(retained_active, 0) AS retained_active, COALESCE(retained_new, 0) AS retained_new,
       CASE WHEN wa > 0 THEN retained_active / wa END AS active_retention, CASE WHEN wn > 0 THEN retained_new / wn END AS new_retention,
       COALESCE(known_users, 0) AS known_users
FROM days LEFT JOIN s USING (d)
"""
