"""Jobs that publish and keep results over many runs, against plain versions over the same rows."""

import collections
import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from roadstats.operators import jams
from roadstats.operators.history import earliest_deliveries, event_history
from roadstats.operators.rollup import hourly_rollup
from roadstats.plans import daily
from roadstats.plans.storage import table_name
from roadstats.schemas import EVENT, HOURLY, ROAD
from roadstats.session import fresh_dir
from roadstats.sources.tables import read_events, read_roads
from roadstats.streaming.live_map import LiveMapStream
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def utc(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def event(event_id, road, ts, speed, ingest, count=1):
    return (event_id, "api", "Town", "North", road, ts, speed, count, 41.0, 29.0, ingest)


# ------------------------------------------------------------------- schema


# --------------------------------------------------------------------- jams


def brute_jams(hours, places):
    def metres(a, b):
        (la, oa), (lb, ob) = places[a], places[b]
        la, oa, lb, ob = map(math.radians, (la, oa, lb, ob))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    left, out = dict(hours), []
    while left:
        jam, todo = {}, [next(iter(left))]
        while todo:
            road, hour = todo.pop()
            if (road, hour) not in left:
                continue
            jam[road, hour] = left.pop((road, hour))
            todo += [k for k in left if abs(k[1] - hour) <= dt.timedelta(hours=1) and metres(k[0], road) <= 2000]
        start = min(h for _, h in jam)
        out.append((start, min(r for r, h in jam if h == start), max(h for _, h in jam),
                    len({r for r, _ in jam}), len(jam), sum(jam.values())))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_jams_match_a_plain_search(spark, data_root, folder):
    known = read_roads(spark, f"{data_root}/{folder}")
    # A higher limit than usual, so that jams reach over many roads and hours.
    hourly = hourly_rollup(read_events(spark, f"{data_root}/{folder}"))
    places = {r.road_id: (r.latitude, r.longitude) for r in known.collect()}
    hours = {(r.road_id, r.hour_ts): r.vehicle_count for r in hourly.where("avg_speed < 40 and not isnan(avg_speed)").collect()
             if r.road_id in places}
    got = jams.congestion_jams(hourly, known, threshold=40.0)
    assert_same_rows(got.collect(), brute_jams(hours, places))
    assert max(r.roads for r in got.collect()) > 1


def test_no_congestion_means_no_jams(spark):
    roads = spark.createDataFrame([("A", "a", 41.0, 29.0)], ROAD)
    assert jams.congestion_jams(spark.createDataFrame([], HOURLY), roads).count() == 0


# ----------------------------------------------------------------- live map


def test_live_map_keeps_latest_readings_over_restarts(spark):
    """The readings are made up for this test and arrive in two parts, out of order."""
    roads = spark.createDataFrame([(r, r, 41.0, 29.0) for r in "ABCD"], ROAD)
    inbox, late = fresh_dir(spark, "inbox"), "2026-03-05T12:00:00Z"
    parts = [
        [event("1", "A", "2026-03-05T10:00:00Z", 50.0, late), event("2", "B", "2026-03-03T10:00:00Z", 5.0, late),
         event("3", "C", "2026-03-05T09:00:00Z", 30.0, late), event("4", "C", "2026-03-05T09:00:00Z", 10.0, late)],
        [event("5", "A", "2026-03-05T09:00:00Z", 9.0, late), event("1", "A", "2026-03-05T10:00:00Z", 50.0, late),
         event("6", "A", "2026-03-05T13:00:00Z", 9.0, late), event("7", "C", "2026-03-05T11:00:00Z", float("nan"), late),
         event("8", "C", "2026-03-05T11:00:00Z", -1.0, late), event("9", "d", "2026-03-05T11:00:00Z", 7.0, late)],
    ]
    job = LiveMapStream(spark, roads, fresh_dir(spark, "live"))
    assert {r.status for r in job.current().collect()} == {"silent"}
    for part in parts:
        spark.createDataFrame(part, EVENT).coalesce(1).write.mode("append").parquet(inbox)
        job.start(spark.readStream.schema(EVENT).parquet(inbox), available_now=True).awaitTermination()
    assert_same_rows(job.current().collect(), [
        ("A", utc(5, 10), 50.0, "flowing"), ("B", utc(3, 10), 5.0, "silent"),
        ("C", utc(5, 9), 10.0, "congested"), ("D", None, None, "silent"),
    ])
    features = json.load(open(job.document.removeprefix("file:"), encoding="ascii"))["features"]
    assert [f["properties"]["road_id"] for f in features] == list("ABCD")
    assert features[0]["properties"]["last_seen"] == "2026-03-05T10:00:00Z"


# ----------------------------------------------------------- feeds to the map


# --------------------------------------------------------------- daily runs


def test_daily_runs_resume_and_equal_one_rollup(spark):
    """The deliveries are made up: a repeat on a later day, an event with a better speed too late, an odd road."""
    events = spark.createDataFrame([
        event("1", "A", "2026-03-02T10:10:00Z", 50.0, "2026-03-02T10:11:00Z"),
        event("2", "A", "2026-03-02T10:20:00Z", None, "2026-03-02T10:21:00Z", None),
        event("1", "A", "2026-03-02T10:10:00Z", 10.0, "2026-03-03T10:11:00Z"),
        event("3", None, "2026-03-02T10:20:00Z", 20.0, "2026-03-04T10:21:00Z"),
        event("4", "A", "2026-03-02T10:30:00Z", 30.0, "2026-03-04T10:21:00Z"),
        event("5", "A", "2026-03-02T10:30:00Z", 30.0, "unknown"),
        event("6", None, "2026-03-02T10:20:00Z", float("nan"), "2026-03-05T10:21:00Z"),
    ], EVENT)
    job = daily.DailyRefresh(spark, fresh_dir(spark, "test-daily"))
    job.catch_up(events.where("ingest_ts < '2026-03-03'"))
    os.rename(f"{job.root}/log/run_date=2026-03-02", f"{job.root}/stopped")  # as if the run had stopped before its log
    for _ in range(2):
        job.catch_up(events)
    log = job.log().select("run_date", "new_events", "new_hours", "updated_hours", "stored_hours")
    assert_same_rows(log.collect(), [("2026-03-02", 2, 1, 0, 1), ("2026-03-04", 2, 1, 1, 2), ("2026-03-05", 1, 0, 1, 2)])
    taken = earliest_deliveries(events).where("ingest_time is not null")
    assert_same_rows(job.hourly().collect(), hourly_rollup(taken).collect())
    assert spark.read.parquet(f"{job.root}/quarantine").count() == 1


def test_daily_runs_take_every_event_once(spark, odd):
    root, events = fresh_dir(spark, "test-daily-odd"), read_events(spark, odd)
    log = daily.run_daily_refresh_runs(spark, odd, root).collect()
    known = event_history(events).where("ingest_time is not null")
    per_day = known.groupBy(F.to_date("ingest_time").cast("string")).count()
    assert_same_rows([(r.run_date, r.new_events) for r in log], per_day.collect())
    hourly = daily.DailyRefresh(spark, root).hourly()
    assert_same_rows(hourly.collect(), hourly_rollup(earliest_deliveries(events).where("ingest_time is not null")).collect())
    assert max(log, key=lambda r: r.run_date).stored_hours == hourly.count()


# ------------------------------------------------------------ database sync
