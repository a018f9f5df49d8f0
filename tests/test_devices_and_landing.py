"""Attribution, device profiles, landed streams and erasure, against SQL and on small rows made up here."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck_connect
from tidemark.operators.journeys import latest_touch
from tidemark.plans import devices, journeys, streams
from tidemark.session import scratch_path
from tidemark.sinks.files import is_marked
from tidemark.warehouse import erasure

JOBS = [(journeys.channel_attribution, journeys.CHANNEL_ATTRIBUTION_SQL, "amount"), (devices.device_profile, devices.DEVICE_PROFILE_SQL, "spent"),
        (streams.land_tracking_stream, streams.LAND_TRACKING_STREAM_SQL, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, money", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, data_dir, sf, job, sql, money):
    base, got = os.path.join(data_dir, sf), job(spark, os.path.join(data_dir, sf))
    if money:  # sums of doubles depend on their order in the last digits
        got, sql = got.withColumn(money, F.round(money, 4)), f"SELECT * REPLACE (round({money}, 4) AS {money}) FROM ({sql}) x"
    assert_matches(got, duck_connect(base), sql)


def test_latest_touch_matches_a_plain_scan(spark):
    r, start = random.Random(2), dt.datetime(2025, 3, 1)
    rows = {(r.choice("aab"), start + dt.timedelta(minutes=r.randint(0, 6000))): r.choice([None, None, 1, 2, 3]) for _ in range(600)}
    table = spark.createDataFrame([(d, t, c) for (d, t), c in rows.items()], "device STRING, at TIMESTAMP, channel INT")
    want, last = {}, {}
    for (device, at), channel in sorted(rows.items()):
        last[device] = channel or last.get(device)
        want[device, at] = last[device]
    assert {(x["device"], x["at"]): x["channel"] for x in latest_touch(table, "device", "at", "channel").collect()} == want


def _message(offset: int, arrival: str, time: str, cookie: str) -> tuple:
    """A made-up tracking message."""
    value = f'{{"cookieID":"{cookie}","time":"{time}","trackUrl":{{"page":"home"}}}}' if time else "ping"
    return offset, "track_app", 0, None, value, dt.datetime.fromisoformat(arrival)


def test_erasure_goes_on_after_a_stop(spark, monkeypatch):
    rows = [("a", 1, 1), ("b", 2, 1), ("b", 2, 1), (None, 3, 1), ("a", 4, 2), ("b", 5, 3), ("A", 6, 3)]
    root, shape = scratch_path(spark, "erasure-test"), "imei STRING, n INT, dt INT"
    spark.createDataFrame(rows, shape).coalesce(1).write.partitionBy("dt").parquet(f"{root}/t")
    files = lambda: {f for f in spark.read.parquet(f"{root}/t").inputFiles() if "dt=3" in f}
    before, tables = files(), {"t": (f"{root}/t", "dt")}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(erasure, "clear_partitions", stop)
        erasure.erase_devices(spark, tables, spark.createDataFrame([("a",), ("a",), (None,)], "imei STRING"), f"{root}/work")
    assert is_marked(spark, f"{root}/work/t/staged") and not is_marked(spark, f"{root}/work/t/replaced")
    for _ in range(2):  # the list given later plays no part, as it was fixed before anything was removed
        report = erasure.erase_devices(spark, tables, spark.createDataFrame([("b",)], "imei STRING"), f"{root}/work")
        assert sorted(tuple(r) for r in report.collect()) == [("t", "1", 1, 3), ("t", "2", 1, 0), ("t", "3", 0, 2)]
    left = spark.read.schema(shape).parquet(f"{root}/t").collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in spark.createDataFrame([r for r in rows if r[0] != "a"], shape).collect())
    assert files() == before
    again = erasure.erase_devices(spark, tables, spark.createDataFrame([("a",)], "imei STRING"), f"{root}/again")
    assert {r["removed"] for r in again.collect()} == {0}
