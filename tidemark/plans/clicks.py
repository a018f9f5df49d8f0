"""Web click log reports: subtotalled PV/UV, browser share and login users per cookie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_of_key
from tidemark.operators.metrics import hierarchy_sets, sorted_set, subtotal_pv_uv
from tidemark.session import use_utc
from tidemark.sources.tables import read_table


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "web_clicks")


def _visitor() -> Column:
    """The cookie, when it is neither NULL nor empty."""
    return F.when(F.col("cookieid") != "", F.col("cookieid"))


def web_click_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily web PV and UV per category path (catepath1 > catepath2) with platform free, with subtotals."""
    clicks = _clicks(spark, base).select(
        day_of_key("statdate").alias("day"), _visitor().alias("visitor"),
        *[F.coalesce(F.col(c), F.lit("other")).alias(c) for c in ["catepath1", "catepath2", "platform"]])
    dims = ["catepath1", "catepath2", "platform"]
    out = subtotal_pv_uv(clicks, dims, hierarchy_sets(["catepath1", "catepath2"], ["platform"]), "visitor",
                         keep=["day"])
    return out.select("day", *dims, "grouping_id", "pv", "uv")


WEB_CLICK_REPORT_SQL = """
WITH n AS (SELECT strptime(statdate, '%Y%m%d')::DATE AS day, CASE WHEN cookieid <> '' THEN cookieid END AS v,
                  COALESCE(catepath1, 'other') AS a, COALESCE(catepath2, 'other') AS b, COALESCE(platform, 'other') AS p
           FROM web_clicks)
SELECT day, a AS catepath1, b AS catepath2, p AS platform, 0 AS grouping_id, count(*) AS pv, count(DISTINCT v) AS uv FROM n GROUP BY day, a, b, p
UNION ALL SELECT day, a, b, 'all', 1, count(*), count(DISTINCT v) FROM n GROUP BY day, a, b
UNION ALL SELECT day, a, 'all', p, 2, count(*), count(DISTINCT v) FROM n GROUP BY day, a, p
UNION ALL SELECT day, a, 'all', 'all', 3, count(*), count(DISTINCT v) FROM n GROUP BY day, a
UNION ALL SELECT day, 'all', 'all', p, 6, count(*), count(DISTINCT v) FROM n GROUP BY day, p
UNION ALL SELECT day, 'all', 'all', 'all', 7, count(*), count(DISTINCT v) FROM n GROUP BY day
"""


def browser_share(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and visitors per day and browser name from the browser map ('other' when absent)."""
    clicks = _clicks(spark, base).select(
        "statdate", F.coalesce(F.col("browser")["name"], F.lit("other")).alias("browser_name"),
        _visitor().alias("visitor"))
    return clicks.groupBy("statdate", "browser_name").agg(
        F.count("*").alias("clicks"), F.count_distinct("visitor").alias("visitors"))


BROWSER_SHARE_SQL = """
SELECT statdate, COALESCE(map_extract_value(browser, 'name'), 'other') AS browser_name,
       count(*) AS clicks, count(DISTINCT CASE WHEN cookieid <> '' THEN cookieid END) AS visitors
FROM web_clicks GROUP BY 1, 2
"""


def cookie_login_users(spark: SparkSession, base: str) -> DataFrame:
    """Per cookie: all its clicks and the sorted set of login user ids seen in its tracking map."""
    clicks = _clicks(spark, base).where(F.col("cookieid") != "") \
        .select("cookieid", F.col("trackurl")["userId"].alias("user"))
    per_cookie = clicks.groupBy("cookieid").agg(F.count("*").alias("clicks"), sorted_set("user").alias("users"))
    return per_cookie.where(F.size("users") > 0)


COOKIE_LOGIN_USERS_SQL = """
SELECT cookieid, count(*) AS clicks, list_sort(list(DISTINCT map_extract_value(trackurl, 'userId'))
       FILTER (WHERE map_extract_value(trackurl, 'userId') IS NOT NULL)) AS users
FROM web_clicks WHERE cookieid <> '' GROUP BY cookieid
HAVING count(map_extract_value(trackurl, 'userId')) > 0
"""
