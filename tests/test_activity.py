"""App-log activity jobs against their SQL statements at sf0.01."""

import os

import pytest

from tests.oracle import assert_matches, duck_connect
from tidemark.plans import activity as A
from tidemark.session import scratch_path

CASES = [
    (A.daily_retention_report, A.DAILY_RETENTION_SQL),
    (A.backfill_retention_range, A.BACKFILL_RETENTION_SQL),
    (A.track_count_per_page, A.TRACK_COUNT_PER_PAGE_SQL),
    (A.number_events_per_device, A.NUMBER_EVENTS_PER_DEVICE_SQL),
    (A.top_pages_per_channel, A.TOP_PAGES_PER_CHANNEL_SQL),
    (A.ordered_channel_report, A.ORDERED_CHANNEL_REPORT_SQL),
    (A.latest_uploads, A.LATEST_UPLOADS_SQL),
    (A.weekly_active_devices, A.WEEKLY_ACTIVE_DEVICES_SQL),
    (A.monthly_active_devices, A.MONTHLY_ACTIVE_DEVICES_SQL),
    (A.mean_duration_excluding_max, A.MEAN_DURATION_EXCLUDING_MAX_SQL),
    (A.event_time_parse, A.EVENT_TIME_PARSE_SQL),
    (A.late_upload_audit, A.LATE_UPLOAD_AUDIT_SQL),
    (A.split_valid_logs, A.SPLIT_VALID_LOGS_SQL),
    (A.trackurl_fields, A.TRACKURL_FIELDS_SQL),
    (A.category_prefix_codes, A.CATEGORY_PREFIX_CODES_SQL),
    (A.engagement_report, A.ENGAGEMENT_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, job, sql):
    base = os.path.join(data_dir, sf)
    assert_matches(job(spark, base), duck_connect(base), sql)


def test_ordered_report_comes_out_in_order(spark, data_dir):
    rows = A.ordered_channel_report(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    events = [r["events"] for r in rows]
    assert events == sorted(events, reverse=True)


def test_engagement_counts_those_who_return_for_another_action(spark):
    # Made-up log rows: d1 clicks on the first day and only views on the second.
    schema = "dt int, imei string, actiontype string, p4 string"
    base = scratch_path(spark, "engagement")
    spark.createDataFrame([(20250301, "d1", "click", None), (20250302, "d1", "view", None)], schema).write.parquet(f"{base}/app_logs.parquet")
    rows = A.engagement_report(spark, base).collect()
    got = sorted((r.day.day, r.action, r.participants, r.retained, r.retention_rate) for r in rows)
    assert got == [(1, "click", 1, 0, None), (2, "click", 0, 1, 1.0), (2, "view", 1, 0, None)]
