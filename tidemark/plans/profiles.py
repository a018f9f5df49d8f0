"""Member export cleansing and load into yearly tables; nickname characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleanse import bound_length, clean_time, coerce_number
from tidemark.functions.text import explode_chars
from tidemark.sinks.files import clear_partitions
from tidemark.session import fresh_name, scratch_path, use_utc
from tidemark.sources.tables import read_table

PROFILE_COLUMNS = ["run_day", "id", "create_time", "nick", "level", "score", "year"]
PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("create_time", T.TimestampType()),
    T.StructField("nick", T.StringType()), T.StructField("level", T.IntegerType()),
    T.StructField("score", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("run_day", T.DateType()),
])


def cleanse_profiles(profiles: DataFrame, run_day: str, nick_limit: int = 64) -> DataFrame:
    """Coerce ids and numbers (-1 when not a whole number of the width), normalise times, bound nicknames."""
    created = clean_time("create_time")
    return profiles.select(
        F.to_date(F.lit(run_day), "yyyyMMdd").alias("run_day"),
        coerce_number("id", "bigint", -1).alias("id"),
        created.alias("create_time"),
        bound_length("nick", nick_limit).alias("nick"),
        coerce_number("level", "int", -1).alias("level"),
        coerce_number("score", "bigint", -1).alias("score"),
        F.year(created).alias("year"),
    )


def load_yearly(spark: SparkSession, rows: DataFrame, root: str, run_day: str, prefix: str | None = None) -> DataFrame:
    """Route rows to one table per year and replace the run day in each; return that run day.

    One write covers every year. Dynamic partition overwrite replaces only the
    (year, run_day) partitions present, and the run day is emptied in years that no
    longer have rows, so a re-run leaves one copy and other run days stay. With ``prefix``, each year folder is registered as the
    catalog table ``<prefix>_<year>``, partitioned by run day.
    """
    (rows.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "run_day").parquet(root))
    day = F.to_date(F.lit(run_day), "yyyyMMdd")
    left = spark.read.schema(PROFILE_SCHEMA).parquet(root).where(F.col("run_day") == day).select("year") \
        .subtract(rows.select("year")).select("year", day.cast("string").alias("day")).collect()
    clear_partitions(spark, root, T.StructType([f for f in PROFILE_SCHEMA if f.name not in ("year", "run_day")]),
                     [f"year={r.year}/run_day={r.day}" for r in left])
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(root)
    if prefix:
        for (year,) in stored.select("year").distinct().collect():
            table = f"{prefix}_{year}"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, create_time TIMESTAMP, nick STRING, "
                      f"level INT, score BIGINT, run_day DATE) USING parquet PARTITIONED BY (run_day) "
                      f"LOCATION '{root}/year={year}'")
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return stored.where(F.col("run_day") == day).select(*PROFILE_COLUMNS)


def cleanse_and_load_profiles(spark: SparkSession, base: str, run_day: str = "20250301") -> DataFrame:
    """Cleanse the member export and load it into yearly tables for the run day."""
    use_utc(spark)
    rows = cleanse_profiles(read_table(spark, base, "profile_export"), run_day)
    return load_yearly(spark, rows, scratch_path(spark, "profiles_by_year"), run_day, prefix=fresh_name("profiles"))


def _num_sql(c: str, t: str) -> str:
    return f"COALESCE(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END, -1)"


_CT = "COALESCE(try_strptime(substr(create_time, 1, 19), '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2222-02-02 00:00:00')"

CLEANSE_AND_LOAD_PROFILES_SQL = f"""
SELECT DATE '2025-03-01' AS run_day, {_num_sql('id', 'BIGINT')} AS id, {_CT} AS create_time,
       CASE WHEN length(nick) <= 64 THEN nick ELSE '' END AS nick,
       CAST({_num_sql('level', 'INTEGER')} AS INTEGER) AS level, {_num_sql('score', 'BIGINT')} AS score,
       CAST(year({_CT}) AS INTEGER) AS year
FROM profile_export
"""


def nick_chars(spark: SparkSession, base: str) -> DataFrame:
    """Member nicknames exploded into one row per character, with the character tripled."""
    profiles = read_table(spark, base, "profile_export")
    return explode_chars(profiles, "nick", ["id"], repeat=3).select("id", "pos", "ch", "tripled")


NICK_CHARS_SQL = """
SELECT id, CAST(pos AS INTEGER) AS pos, substr(nick, CAST(pos AS INTEGER), 1) AS ch,
       repeat(substr(nick, CAST(pos AS INTEGER), 1), 3) AS tripled
FROM (SELECT id, nick, unnest(range(1, length(nick) + 1)) AS pos FROM profile_export WHERE length(nick) > 0) x
"""
