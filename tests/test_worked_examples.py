"""Reports, checks and joins over a few made-up rows, with results worked out by hand."""

from datetime import datetime

from roadstats.operators import analytics, maintenance, roads
from roadstats.schemas import EVENT, HOURLY, ROAD
from tests.helpers import assert_same_rows

NAN = float("nan")
#: 2 March 2026 is a Monday.
MONDAY = "2026-03-02"
EIGHT = datetime(2026, 3, 2, 8)
NINE = datetime(2026, 3, 2, 9)


def _event(road, ts, speed=50.0, count=1, **more):
    return {"event_id": "e", "source": "api", "region": "North", "road_id": road, "ts": ts, "speed_kmh": speed, "vehicle_count": count, "ingest_ts": ts, **more}


def _events(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in EVENT.fields) for r in rows], EVENT)


def _hourly(spark, *rows):
    return spark.createDataFrame(list(rows), HOURLY)


def test_daily_top_congested_roads(spark):
    at = f"{MONDAY}T08:10:00Z"
    rows = [_event(f"R{i:02}", at, 0.0, i) for i in range(1, 11)] + [_event(r, at, 0.0, 10) for r in ("T2", "T1")]
    rows += [_event("N", at, NAN, 1), _event("Z", at, None, 99), _event(None, at, 0.0, 99)]
    expected = [("N", NAN), ("R10", 10.0), ("T1", 10.0), ("T2", 10.0), *((f"R{i:02}", float(i)) for i in range(9, 3, -1))]
    assert_same_rows(
        analytics.daily_top_congested_roads(_events(spark, *rows)).collect(),
        [(MONDAY, rank, *e) for rank, e in enumerate(expected, 1)],
    )


def test_road_peak_hours_take_the_earliest_of_equal_hours(spark):
    speeds = {"17:00": [30.0], "08:00": [20.0, 40.0], "03:00": [90.0], "05:00": [NAN, None]}
    rows = [_event("A", f"{MONDAY}T{t}:00Z", s) for t, some in speeds.items() for s in some]
    events = _events(spark, *rows, _event("B", f"{MONDAY}T05:00:00Z", NAN))
    assert_same_rows(analytics.road_peak_hours(events).collect(), [("A", 8, 30.0, 90.0)])


def test_weekly_speed_change_counts_both_ends(spark):
    a = {"03-15T23:59:59": 999.0, "03-16T00:00:00": 40.0, "03-22T23:59:59": 60.0, "03-23T00:00:00": 30.0, "03-29T23:30:00": 50.0, "03-30T00:00:00": 999.0}
    rows = [_event("A", f"2026-{t}Z", s) for t, s in a.items()]
    rows += [_event("B", "2026-03-16T00:00:00Z"), _event("C", "2026-03-16T00:00:00Z"), _event("C", "2026-03-23T00:00:00Z", NAN)]
    assert_same_rows(analytics.weekly_speed_change(_events(spark, *rows)).collect(), [("A", 50.0, 40.0, -10.0)])


def test_source_speed_agreement_compares_names_exactly(spark):
    events = _events(
        spark,
        _event("A", f"{MONDAY}T08:00:00Z", 50.0),
        _event("A", f"{MONDAY}T08:59:59Z", 70.0),
        _event("A", f"{MONDAY}T08:30:00Z", 40.0, source="sensor"),
        _event("A", f"{MONDAY}T08:30:00Z", NAN, source="sensor"),
        _event("A", f"{MONDAY}T09:00:00Z"),
        _event("A", f"{MONDAY}T09:00:00Z", source="Sensor"),
    )
    assert_same_rows(analytics.source_speed_agreement(events).collect(), [("A", EIGHT, 60.0, 40.0, 20.0)])


def test_ingest_delays(spark):
    late = lambda road, ingest, **more: _event(road, f"{MONDAY}T08:30:00Z", ingest_ts=f"{MONDAY}T{ingest}Z", **more)
    delays = _events(
        spark, late("A", "08:30:00"), late("A", "09:29:59"), late("A", "09:30:00"), late("A", "08:29:00"),
        late("A", "08:30:10", source=None), _event("A", "no time"),
    )
    assert_same_rows(
        analytics.ingest_latency_by_source(delays).collect(), [("api", 4, 0.0, 1, 3600.0), (None, 1, 10.0, 0, 10.0)]
    )
    arrivals = _events(spark, late("A", "09:59:59"), late("A", "10:00:00"), late("A", "11:00:00"), late("B", "09:59:59"), late(None, "11:00:00"))
    assert_same_rows(analytics.late_arrival_hours(arrivals).collect(), [("A", EIGHT, 3, 2, datetime(2026, 3, 2, 11))])


def test_speed_anomalies_need_ten_rows_and_more_than_ten_kmh(spark):
    at = f"{MONDAY}T08:30:00Z"
    groups = {"A": [50.0] * 9 + [61.0], "B": [50.0] * 9 + [60.0], "C": [50.0] * 8 + [100.0]}
    rows = [_event(road, at, s, event_id=f"{road}{i}") for road, speeds in groups.items() for i, s in enumerate(speeds)]
    found = analytics.speed_anomaly_flags(_events(spark, *rows, _event("C", at, NAN))).collect()
    assert_same_rows(found, [("A9", "A", at, 61.0, 50.0, 0.0)])


def test_joins_match_road_ids_exactly(spark):
    known = spark.createDataFrame([("A", "first", 41.0, 29.0), ("B", None, 42.0, 30.0), ("D-1", "last", 43.0, 31.0)], ROAD)
    a = [("A", EIGHT, 10.0, 1, None), ("A", EIGHT, 10.0, 1, None), ("A", NINE, 40.0, 1, NAN)]
    others = [(" A", EIGHT, 1.0, 1, 1.0), ("a", EIGHT, 1.0, 1, 1.0), (None, EIGHT, 1.0, 1, 1.0)]
    hourly = _hourly(spark, *a, *others, ("B", EIGHT, None, 1, None))
    joined = [("A", "first", 41.0, 29.0, *r[1:]) for r in a] + [("B", None, 42.0, 30.0, EIGHT, None, 1, None)]
    assert_same_rows(roads.road_stats_join(hourly, known).collect(), joined)
    assert_same_rows(roads.orphan_stats(hourly, known).collect(), others)
    assert_same_rows(roads.road_summary(hourly, known).collect(), [("A", 41.0, 29.0, 20.0, NAN), ("B", 42.0, 30.0, None, None)])
    events = _events(spark, _event("A", "no time"), _event("d-1", f"{MONDAY}T08:00:00Z"), _event("d-1", None), _event(None, None, event_id="x"))
    assert_same_rows(roads.silent_roads(known, events).collect(), [("B", None, 42.0, 30.0), ("D-1", "last", 43.0, 31.0)])
    assert_same_rows(roads.orphan_events(events, known).collect(), [("d-1", 2, 1), (None, 1, 1)])


def test_hours_without_data_and_reconciliation(spark):
    known = spark.createDataFrame([("A", "a", 41.0, 29.0), ("B", "b", 42.0, 30.0)], ROAD)
    times = ["03-01T23:59:59", "03-02T00:00:00", "03-02T00:30:00", "03-29T23:59:59", "03-30T00:00:00"]
    events = _events(spark, *(_event("A", f"2026-{t}Z") for t in times), _event("b", f"{MONDAY}T00:00:00Z"))
    missing = roads.missing_road_hours(known, events, "2026-03-02 00:00", "2026-03-29 23:00")
    assert_same_rows(missing.collect(), [("A", 2, 670), ("B", 0, 672)])

    last = datetime(2026, 3, 2, 10)
    stored = _hourly(spark, ("A", EIGHT, 10.0, 1, 1.0), ("A", EIGHT, None, 1, 1.0), ("B", last, 5.0, 1, 1.0), (None, EIGHT, 1.0, 1, 1.0), ("A", datetime(2026, 3, 2, 11), 1.0, 1, 1.0))
    events = _events(spark, _event("A", f"{MONDAY}T08:00:00Z", 12.0, 3), _event("C", f"{MONDAY}T08:00:00Z", None, None), _event(None, f"{MONDAY}T08:00:00Z"))
    found = maintenance.hourly_reconciliation(stored, events, f"{MONDAY} 08:00", f"{MONDAY} 10:00")
    assert_same_rows(
        found.collect(),
        [("A", EIGHT, "both", 2, 10.0, 12.0, 3), ("B", last, "stored_only", 1, 5.0, None, None), ("C", EIGHT, "computed_only", 0, None, None, 0)],
    )


def test_late_events_replace_the_hours_they_touch(spark):
    old, new = "2026-03-19T23:59:59Z", "2026-03-20T00:00:00Z"
    events = _events(
        spark,
        _event("A", f"{MONDAY}T08:00:00Z", 10.0, 4, ingest_ts=old),
        _event("A", f"{MONDAY}T08:30:00Z", 20.0, 4, ingest_ts=new),
        _event("A", f"{MONDAY}T09:00:00Z", ingest_ts=old),
        _event(None, f"{MONDAY}T09:00:00Z", ingest_ts=new),
    )
    kept = [("A", NINE, 1.0, 1, 1.0), ("A", NINE, 1.0, 1, 1.0), (None, NINE, 1.0, 1, 1.0)]
    stored = _hourly(spark, *kept, ("A", EIGHT, 1.0, 1, 1.0), ("A", EIGHT, 2.0, 1, 1.0))
    touched = maintenance.touched_keys(events, "2026-03-20 00:00")
    assert_same_rows(maintenance.upsert_late_events(stored, events, touched).collect(), [*kept, ("A", EIGHT, 15.0, 8, 0.5)])
