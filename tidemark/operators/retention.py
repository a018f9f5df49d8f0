"""Daily active devices, new devices and next-day retention; the cumulative device snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import day_of_key

RETENTION_COLUMNS = [
    "stat_date", "active_users", "new_users", "retained_active", "retained_new",
    "active_retention", "new_retention",
]


def active_device_days(logs: DataFrame, activity: str = "view", device: str = "imei",
                       action: str = "actiontype", day_key: str = "dt") -> DataFrame:
    """(day, device) of activity rows, repeats included; the action must equal ``activity`` exactly."""
    return (logs.where((F.col(action) == activity) & F.col(device).isNotNull())
            .select(day_of_key(day_key).alias("day"), F.col(device).alias("device")))


def daily_retention(device_days: DataFrame) -> DataFrame:
    """Per day with activity: active and new devices and the share of yesterday's that returned.

    ``device_days`` holds (day, device) pairs; repeats do not matter. Each device
    keeps the sorted set of its active days (one shuffle, partially aggregated,
    at most one entry per calendar day, so a busy device stays small). From that
    array every active day knows whether it is the device's first, and whether
    the device was active, and new, the day before. Each day then counts twice
    in one aggregation: for itself, and as yesterday's population of the next
    day, so no self-join is needed. Rates belong to the day of return and are
    NULL when the previous calendar day had no active (or no new) devices.
    """
    per_device = device_days.groupBy("device").agg(F.array_sort(F.collect_set("day")).alias("days"))

    def day_rows(d, i):
        is_new = i == 0
        back = F.coalesce(F.get(F.col("days"), i - 1) == F.date_sub(d, 1), F.lit(False))
        back_new = back & (i == 1)
        return F.array(
            F.struct(d.alias("d"), F.lit(True).alias("own"), is_new.alias("is_new"), back.alias("back"),
                     back_new.alias("back_new")),
            F.struct(F.date_add(d, 1).alias("d"), F.lit(False).alias("own"), is_new.alias("is_new"),
                     back.alias("back"), back_new.alias("back_new")),
        )

    both = per_device.select(F.explode(F.flatten(F.transform("days", day_rows))).alias("r")).select("r.*")
    own = F.col("own")
    per_day = both.groupBy("d").agg(
        F.count_if(own).alias("active_users"),
        F.count_if(own & F.col("is_new")).alias("new_users"),
        F.count_if(own & F.col("back")).alias("retained_active"),
        F.count_if(own & F.col("back_new")).alias("retained_new"),
        F.count_if(~own).alias("prev_active"),
        F.count_if(~own & F.col("is_new")).alias("prev_new"),
    ).where(F.col("active_users") > 0)
    return per_day.select(
        F.col("d").alias("stat_date"),
        "active_users", "new_users", "retained_active", "retained_new",
        F.when(F.col("prev_active") > 0, F.col("retained_active") / F.col("prev_active")).alias("active_retention"),
        F.when(F.col("prev_new") > 0, F.col("retained_new") / F.col("prev_new")).alias("new_retention"),
    )


def cohort_retention(device_days: DataFrame) -> DataFrame:
    """For the devices first active on each day, how many are active again on every later day.

    ``device_days`` holds (day, device) pairs; repeats do not matter. Every cohort has a row for each number of days
    up to the last active day of all, zero or not. Devices keep the set of their days, as in :func:`daily_retention`,
    and the triangle is filled from the counts of each cohort, which are as few as its days.
    """
    last = device_days.agg(F.max("day")).first()[0]
    per_device = device_days.groupBy("device").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    counts = per_device.select("cohort_day", F.explode("days").alias("day")) \
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("since")).agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("cohort_day").agg(F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("active"))
    since = F.sequence(F.lit(0), F.date_diff(F.lit(last), F.col("cohort_day")))
    rows = cohorts.select("cohort_day", F.explode(since).alias("days_since"), "active")
    size, active = F.col("active")[F.lit(0)], F.coalesce(F.try_element_at("active", F.col("days_since")), F.lit(0))
    return rows.select("cohort_day", "days_since", size.alias("cohort_size"), active.alias("active"), (active / size).alias("retention"))


def roll_snapshot(previous: DataFrame, active_devices: DataFrame, day_key: str) -> DataFrame:
    """Roll ``(imei, actiondate, newdate)`` forward to day ``day_key`` (``yyyyMMdd`` text).

    One full outer join: a device active today gets today as its last active
    day; a device not seen before gets today as its first day.
    """
    prev = previous.select("imei", "actiondate", "newdate", F.lit(True).alias("_known"))
    act = active_devices.select("imei", F.lit(True).alias("_active"))
    j = prev.join(act, "imei", "full")
    return j.select(
        "imei",
        F.when(F.col("_active"), F.lit(day_key)).otherwise(F.col("actiondate")).alias("actiondate"),
        F.when(F.col("_known"), F.col("newdate")).otherwise(F.lit(day_key)).alias("newdate"),
        F.lit(day_key).alias("dt"),
    )


def snapshot_history(initial: DataFrame, device_day_keys: DataFrame, days: list[str]) -> DataFrame:
    """Every day's snapshot in one pass, equal to rolling ``initial`` day by day over ``days``.

    ``device_day_keys`` holds (imei, day) activity pairs as ``yyyyMMdd`` text;
    repeats do not matter, and activity on other days is left out. Each device keeps the sorted set of its active
    days (bounded by the number of days). Each of them is the last active day until the next one, so
    the work grows with the rows returned.
    """
    days = sorted(days)
    all_days = F.array(*[F.lit(d) for d in days])
    places = device_day_keys.sparkSession.range(1).select(F.posexplode(all_days).alias("_place", "day"))
    active = device_day_keys.join(F.broadcast(places), "day") \
        .groupBy("imei").agg(F.array_sort(F.collect_set("_place")).alias("_active"))
    init = initial.select("imei", F.col("actiondate").alias("_a0"), F.col("newdate").alias("_n0"), F.lit(True).alias("_known"))
    first = F.get("_active", F.lit(0))
    # -1 stands for the stored last active day of a known device, until it is active again.
    begins = F.when(F.col("_active").isNull(), F.array(F.lit(-1))) \
        .when(F.col("_known") & (first > 0), F.concat(F.array(F.lit(-1)), "_active")).otherwise(F.col("_active"))
    devices = init.join(active, "imei", "full").withColumn("_begins", begins)
    runs = F.transform("_begins", lambda begin, i: F.struct(
        begin.alias("begin"), F.coalesce(F.get("_begins", i + 1), F.lit(len(days))).alias("end")))
    listed = devices.select("imei", "_a0", "_n0", "_known", first.alias("_first"), F.explode(runs).alias("_run")) \
        .select("*", F.explode(F.sequence(F.greatest("_run.begin", F.lit(0)), F.col("_run.end") - 1)).alias("_place"))
    return listed.select(
        "imei",
        F.when(F.col("_run.begin") < 0, F.col("_a0")).otherwise(F.get(all_days, F.col("_run.begin"))).alias("actiondate"),
        F.when(F.col("_known"), F.col("_n0")).otherwise(F.get(all_days, F.col("_first"))).alias("newdate"),
        F.get(all_days, F.col("_place")).alias("dt"),
    )
