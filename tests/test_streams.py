"""Tracking and app-log streams against the same results stated in SQL over the whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck_connect
from tidemark.plans import streams as R
from tidemark.session import scratch_path
from tidemark.sources.tables import APP_LOG_SCHEMA

CASES = [
    (R.bucket_visitor_sets, R.BUCKET_VISITOR_SETS_SQL),
    (R.stream_pv_uv, R.STREAM_PV_UV_SQL),
    (R.stream_daily_uv, R.STREAM_DAILY_UV_SQL),
    (R.stream_publish_keyed, R.STREAM_PUBLISH_KEYED_SQL),
    (R.stream_topic_union, R.STREAM_TOPIC_UNION_SQL),
    (R.stream_dimension_metrics, R.STREAM_DIMENSION_METRICS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, job, sql):
    base = os.path.join(data_dir, sf)
    assert_matches(job(spark, base), duck_connect(base), sql)


def _several_files(spark, table: str, schema, *columns: str) -> str:
    """A folder with one table of 30 made-up rows in three files."""
    rows, base = spark.range(30).selectExpr(*columns), scratch_path(spark, "several_files")
    rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]) \
        .repartition(3).write.parquet(f"{base}/{table}.parquet")
    return base


def test_dimension_metrics_of_a_table_of_several_files(spark):
    base = _several_files(spark, "app_logs", APP_LOG_SCHEMA, "20250315 AS dt", "string(id) AS imei")
    total = R.stream_dimension_metrics(spark, base).where("grouping_id = 7").first()
    assert (total["pv"], total["dayuv"]) == (30, 30)
