"""Land tracking records in a table by event day, each line once, and close every day for good.

A day closes 24 hours after it ends, by the arrival time of messages; the times inside records close nothing. While it is
open, a digest of each stored line and its cookie are kept to tell copies and visitors. Once it is closed, its visitors are a
number and that state is emptied, so what is kept for open days does not grow with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming import tracking
from tidemark.streaming.batches import is_applied, mark_applied, write_batch_part
from tidemark.streaming.jobs import AVAILABLE_NOW

# From the start of a day to the moment at which it closes.
OPEN_FOR = dt.timedelta(days=2)
_STORES = {
    "table": "msg_offset BIGINT, line_no INT, ts TIMESTAMP, time TIMESTAMP, user_id STRING, page STRING, cookie STRING, day DATE, batch_id BIGINT",
    "open": "line_key STRING, cookie STRING, day DATE, batch_id BIGINT",
    "closed": "day DATE, visitors BIGINT, batch_id BIGINT",
    "counts": "day DATE, stored BIGINT, in_time BIGINT, late BIGINT, batch_id BIGINT",
    "late": "msg_offset BIGINT, line_no INT, line STRING, day DATE, batch_id BIGINT",
    "quarantine": "msg_offset BIGINT, line_no INT, line STRING, batch_id BIGINT",
}
_BY_DAY = ("table", "open")


def _partitions(store: str) -> list[str]:
    return ["day", "batch_id"] if store in _BY_DAY else ["batch_id"]


def read_store(spark: SparkSession, root: str, store: str) -> DataFrame:
    """One of the folders below ``root``: ``table`` holds the landed records, ``late`` and ``quarantine`` those set aside."""
    return spark.read.schema(_STORES[store]).parquet(f"{root}/{store}")


def _write(rows: DataFrame, root: str, store: str, batch_id: int) -> None:
    """Write a micro-batch's rows to partitions of its own, which a replay replaces."""
    if store not in _BY_DAY:
        write_batch_part(rows, f"{root}/{store}", batch_id)
        return
    rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*_partitions(store)).parquet(f"{root}/{store}")


def _closes() -> Column:
    return F.col("day").cast("timestamp") + F.lit(OPEN_FOR)


def _empty_closed_days(spark: SparkSession, root: str, before: int) -> None:
    """Empty the state of the days that batches below ``before`` have closed."""
    closed = read_store(spark, root, "closed").where(F.col("batch_id") < before).select("day")
    for row in read_store(spark, root, "open").select("day").distinct().join(closed, "day", "left_semi").collect():
        spark.createDataFrame([], "line_key STRING, cookie STRING, batch_id BIGINT").write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(f"{root}/open/day={row['day']}")


def start_landing(messages: DataFrame, root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Stream tracking messages, in order of arrival, into the stores below ``root``.

    A valid record is too late if its message arrives when its day has closed. Of the others with the same line text the
    first is stored. A record far ahead of its arrival is stored under its own day, which stays open until then.
    Every batch writes partitions of its own and is marked when complete, so a stop at any point neither loses nor repeats records.
    """
    spark = messages.sparkSession
    for store, schema in _STORES.items():
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*_partitions(store)).parquet(f"{root}/{store}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_applied(spark, root, batch_id):
            return
        _empty_closed_days(spark, root, batch_id)
        closed = read_store(spark, root, "closed").where(F.col("batch_id") < batch_id).select("day", F.lit(True).alias("closed"))
        parsed = tracking.parse_records(tracking.message_lines(batch)).withColumn("day", F.to_date("time"))
        late = F.coalesce(F.col("ts") >= _closes(), F.lit(False)) | F.col("closed").isNotNull()
        records = parsed.drop("late").join(closed, "day", "left").withColumn("late", late).persist()
        valid = records.where("valid")
        _write(records.where("NOT valid").select("msg_offset", "line_no", "line"), root, "quarantine", batch_id)
        _write(valid.where("late").select("msg_offset", "line_no", "line", "day"), root, "late", batch_id)

        totals = valid.groupBy("day").agg(F.count_if(~F.col("late")).alias("in_time"), F.count_if("late").alias("late")).persist()
        days = [r["day"] for r in totals.where("in_time > 0").select("day").collect()]
        held = read_store(spark, root, "open").where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("day", "line_key")
        columns = ["msg_offset", "line_no", "ts", "time", "user_id", "page", "cookie"]
        fresh = valid.where("NOT late").groupBy("day", F.sha2("line", 256).alias("line_key")).agg(F.min(F.struct(*columns)).alias("first")) \
            .join(held, ["day", "line_key"], "left_anti").select("day", "line_key", "first.*").persist()
        _write(fresh.select("day", *columns), root, "table", batch_id)
        stored = fresh.groupBy("day").agg(F.count("*").alias("stored"))
        _write(totals.join(stored, "day", "left").select("day", F.coalesce("stored", F.lit(0)).alias("stored"), "in_time", "late"),
               root, "counts", batch_id)
        # Last, since frames kept in memory that read this store are read again once it changes.
        _write(fresh.select("day", "line_key", "cookie"), root, "open", batch_id)

        now = batch.agg(F.max("ts")).select(F.col("max(ts)").alias("now"))
        ended = read_store(spark, root, "open").select("day").distinct().join(F.broadcast(now), _closes() <= F.col("now")).select("day")
        _write(_open_visitors(spark, root).join(ended, "day", "left_semi"), root, "closed", batch_id)
        mark_applied(spark, root, batch_id)
        _empty_closed_days(spark, root, batch_id + 1)
        for held_rows in (fresh, totals, records):
            held_rows.unpersist()

    return messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _open_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cookies of each day that has state; a frequent one is a single row before they are counted."""
    return read_store(spark, root, "open").select("day", "cookie").distinct().groupBy("day").agg(F.count("*").alias("visitors"))


def landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: records stored, their distinct cookies, copies left out, and records that came too late."""
    closed = read_store(spark, root, "closed").select("day", "visitors")
    visitors = closed.union(_open_visitors(spark, root).join(closed, "day", "left_anti"))
    counts = read_store(spark, root, "counts").groupBy("day").agg(*[F.sum(c).alias(c) for c in ("stored", "in_time", "late")])
    return counts.join(visitors, "day", "left").select(
        "day", "stored", F.coalesce("visitors", F.lit(0)).alias("visitors"), (F.col("in_time") - F.col("stored")).alias("copies"), "late")
