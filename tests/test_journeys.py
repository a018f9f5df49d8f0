"""Sessions, funnels, cohorts and tracking keys against SQL and against plain Python on small rows made up here."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck_connect
from tidemark.operators.journeys import funnel, sessions
from tidemark.plans import journeys, nightly, restatement, streams
from tidemark.session import scratch_path

JOBS = [(journeys.device_sessions, journeys.DEVICE_SESSIONS_SQL), (journeys.conversion_funnel, journeys.CONVERSION_FUNNEL_SQL),
        (journeys.cohort_retention, journeys.COHORT_RETENTION_SQL), (streams.tracking_metric_keys, streams.TRACKING_METRIC_KEYS_SQL),
        (nightly.nightly_run, nightly.NIGHTLY_RUN_SQL), (restatement.restate_event_days, restatement.RESTATE_EVENT_DAYS_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, data_dir, sf, job, sql):
    base = os.path.join(data_dir, sf)
    assert_matches(job(spark, base), duck_connect(base), sql)


@pytest.fixture(scope="module")
def events():
    """Rows in no order with many equal times, an eleventh of them of one device, some before 1970."""
    r = random.Random(11)
    start, rows = dt.datetime(1969, 12, 31, 22), []
    for _ in range(1500):
        device = "busy" if r.random() < 0.1 else r.choice(["a", "b", "c", None, "d"])
        at = start + dt.timedelta(minutes=r.choice([0, 10, 30]) * r.randint(0, 300)) if r.random() < 0.98 else None
        rows.append((device, at, r.choice(["x", "y", None]), r.choice(["view", "click", "order", "pay", "share"])))
    return rows + [("ends", start + dt.timedelta(minutes=m), "x", "view") for m in (0, 30, 61, 61, 90)]


def test_sessions_match_a_plain_scan(spark, events):
    want = set()
    for device in {e[0] for e in events} - {None}:
        mine, current = sorted((e[1], e[2]) for e in [(d, t, p or "") for d, t, p, _ in events if t] if e[0] == device), []
        for k, (at, page) in enumerate(mine):
            current.append((at, page))
            if k + 1 == len(mine) or mine[k + 1][0] - at > dt.timedelta(minutes=30):
                want.add((device, current[0][0], at, len(current), len({p for _, p in current if p})))
                current = []
    table = spark.createDataFrame(events, "who string, at timestamp, page string, what string").repartition(3)
    got = sessions(table, "who", "at", "page").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert len([w for w in want if w[0] == "ends"]) == 2


def test_funnel_matches_a_plain_scan(spark, events):
    stages = ["view", "click", "order", "pay"]
    want = {}
    for page in ("x", "y", None):
        reached = [0] * 4
        for device in {e[0] for e in events} - {None}:
            least = dt.datetime.min
            for k, stage in enumerate(stages):
                times = [t for d, t, p, a in events if (d, p, a) == (device, page, stage) and t and t >= least]
                if not times:
                    break
                least = min(times)
                reached[k] += 1
        want[page] = reached
    table = spark.createDataFrame(events, "who string, at timestamp, page string, what string").repartition(3)
    got = {r["page"]: list(r[1:]) for r in funnel(table, ["page"], "who", "at", F.col("what"), stages).collect()}
    assert got == want


def _logs(spark, rows):
    """App log rows made up for the test from (device, event time, upload day)."""
    return spark.createDataFrame(rows, "imei string, timestamp string, dt int").withColumn("actiontype", F.lit("view"))


def _files(spark, path):
    return {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()}


def test_nights_resume_and_repeat(spark):
    logs = _logs(spark, [("a", "2025-03-01 10:00:00", 20250301), ("-", "2025-03-01 10:00:00", 20250301), ("b", "x", 20250301),
                         ("a", "2025-03-02 10:00:00", 20250302), ("c", "2025-03-02 10:00:00", 20250302), (None, "1", 20250303), ("c", "2025-03-04", 20250304)])
    known = spark.createDataFrame([("a", "20250228", "20240101", "20250228"), ("z", "20250228", "20250228", "20250228")],
                                  "imei string, actiondate string, newdate string, dt string")
    root, whole = scratch_path(spark, "nights"), scratch_path(spark, "nights")
    rows = lambda report: sorted(tuple(r) for r in report.collect())
    want = rows(nightly.run_nights(spark, logs, known, whole))
    assert [r[1:7] + r[9:] for r in want] == [(1, 2, 1, 0, 1, 0, 2), (1 + 1, 0, 2, 1, 1, 0, 3), (0, 1, 0, 0, 0, 0, 3), (0, 1, 0, 0, 0, 0, 3)]
    assert len(rows(nightly.run_nights(spark, logs, known, root, at_most=2))) == 2
    done = _files(spark, root)
    assert rows(nightly.run_nights(spark, logs, known, root)) == want and done <= _files(spark, root)
    finished = _files(spark, root)
    assert rows(nightly.run_nights(spark, logs, known, root)) == want and _files(spark, root) == finished
    assert rows(nightly.run_nights(spark, logs, known, root, again_from=20250304)) == want
    assert {(r["imei"], r["reason"]) for r in nightly.read_quarantine(spark, root).collect()} >= {("-", "bad_device"), ("b", "bad_time"), (None, "bad_device")}
    assert nightly.read_loaded(spark, root).count() == 3


def test_uploads_leave_other_days_alone(spark):
    logs = _logs(spark, [("a", "2025-03-01 10:00:00", 20250301), ("b", "2025-03-02 01:00:00", 20250302), (None, "2025-03-02 01:00:00", 20250302),
                         ("a", "2025-03-01 12:00:00", 20250303), ("c", "undefined", 20250303)])
    root = scratch_path(spark, "uploads")
    restatement.apply_uploads(spark, logs, root, [20250301, 20250302])
    second = {f for f in _files(spark, f"{root}/report") if "2025-03-02" in f}
    for _ in range(2):
        report = restatement.apply_uploads(spark, logs, root, [20250303]).collect()
        assert {(r["event_day"].day, *r[1:]) for r in report} == {(1, 2, 1, 1, 20250303), (2, 2, 1, 0, 20250302)}
        assert second and second <= _files(spark, f"{root}/report")
