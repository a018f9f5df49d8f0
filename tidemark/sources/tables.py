"""Raw tables of the warehouse and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text columns of the raw app log, in stored order; ``dt`` (upload day) follows them.
APP_LOG_TEXT_COLUMNS = [
    "userid", "imei", "channelid", "appid", "clientip", "timestamp", "cate1", "cate2", "cate3",
    "city1", "city2", "pagetype", "actiontype", "trackurl", "ua", "version", "os", "uploadtime",
    "params", "p1", "p2", "p3", "p4",
]

APP_LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in APP_LOG_TEXT_COLUMNS] + [T.StructField("dt", T.IntegerType())]
)

_MAP = T.MapType(T.StringType(), T.StringType())

WEB_CLICK_SCHEMA = T.StructType([
    T.StructField("cookieid", T.StringType()),
    T.StructField("catepath1", T.StringType()),
    T.StructField("catepath2", T.StringType()),
    T.StructField("catepath3", T.StringType()),
    T.StructField("areapath1", T.StringType()),
    T.StructField("clicktag", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlparams", _MAP),
    T.StructField("clicktimestamp", T.StringType()),
    T.StructField("userip", T.StringType()),
    T.StructField("loginuid", T.StringType()),
    T.StructField("pagetype", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("referparams", _MAP),
    T.StructField("trackurl", _MAP),
    T.StructField("useragent", T.StringType()),
    T.StructField("browser", _MAP),
    T.StructField("usertype", T.StringType()),
    T.StructField("expandmessage", _MAP),
    T.StructField("statdate", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("biz", T.StringType()),
    T.StructField("pagetypepartition", T.StringType()),
])

# The five partition levels of the web click table, outermost first.
WEB_CLICK_PARTITIONS = ["statdate", "company", "platform", "biz", "pagetypepartition"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
