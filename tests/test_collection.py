"""Collecting, recovering, matching and storing readings, on rows worked out by hand."""

import json
import math

import pytest
from roadstats.operators.history import event_history
from roadstats.operators.matching import match_unknown_roads
from roadstats.operators.rollup import hourly_rollup
from roadstats.schemas import EVENT, FEED_RECORDING, ROAD
from roadstats.sources.feed_fetch import replay_fetch
from roadstats.sources.tables import read_events, read_roads


def reading(**changes):
    """A made-up valid reading with some keys changed; None drops a key."""
    base = {
        "id": "0a1b2c3d-0000-4000-8000-000000000001", "source": "api", "city": "X", "region": " North ", "roadId": "D-1",
        "timestamp": "2026-03-09T16:44:23Z", "speedKmh": 40.5, "vehicleCount": 3, "lat": 41.0, "lon": 29.0,
        "ingestTs": "2026-03-09T16:44:30Z",
    }
    return {k: v for k, v in (base | changes).items() if v is not None}


def event(event_id="e", road_id="D-1", ts="2026-03-09T10:00:00Z", speed=10.0, count=1, lat=41.0, lon=29.0, ingest=None):
    return (event_id, "api", "X", "North", road_id, ts, speed, count, lat, lon, ingest or ts)


def recordings(spark, answers):
    """Made-up answers: (endpoint, attempt, connect_ms, read_ms, status)."""
    rows = [(i, "api", e, a, None, c, r, s, f"body {i}") for i, (e, a, c, r, s) in enumerate(answers)]
    return spark.createDataFrame(rows, FEED_RECORDING)


def test_replay_keeps_the_answer_that_fetching_keeps(spark):
    answers = [
        ("first good", 1, 5, 5, 200), ("first good", 2, 5, 5, 200),
        ("late then good", 1, 10_001, 5, 200), ("late then good", 2, 5, 30_001, 200), ("late then good", 3, 10_000, 30_000, 200),
        ("client error", 1, 5, 5, 404), ("client error", 2, 5, 5, 200),
        ("fifth", 1, 5, 5, 500), ("fifth", 2, 5, 5, None), ("fifth", 3, 5, 5, 500), ("fifth", 4, 5, 5, 503), ("fifth", 5, 5, 5, 200),
        ("silent", 1, 5, 5, 500), ("silent", 2, 5, 99_999, 200),
    ]
    kept = {r.endpoint: (r.response_id, r.status, r.body) for r in replay_fetch(recordings(spark, answers)).collect()}
    assert kept == {
        "first good": (0, 200, "body 0"),
        "late then good": (4, 200, "body 4"),
        "client error": (5, 404, "body 5"),
        "fifth": (10, 503, "body 10"),
        "silent": (13, None, None),
    }


def test_history_keeps_the_earliest_delivery(spark):
    rows = [
        event("a", speed=1.0, ingest="2026-03-09T12:00:00+03:00"), event("a", speed=2.0, ingest="2026-03-09T10:00:00Z"),
        event("b", speed=math.nan), event("b", speed=None), event("b", speed=5.0),
        event("c", speed=3.0, ingest="junk"), event("c", speed=4.0, ingest="2026-03-20"),
        event("d", ts="junk"), event("A", ts="2026-03-09T23:30:00.1234567-01:00", ingest="junk"),
    ]
    kept = {r.event_id: r for r in event_history(spark.createDataFrame(rows + rows, EVENT)).collect()}
    assert set(kept) == {"a", "b", "c", "A"}
    assert kept["a"].speed_kmh == 1.0 and kept["b"].speed_kmh is None and kept["c"].speed_kmh == 4.0
    assert kept["A"].dt == "2026-03-10" and kept["A"].ingest_time is None and kept["A"].event_time.microsecond == 123456


def test_matching_prefers_the_code_then_the_nearest_road(spark):
    roads = spark.createDataFrame(
        [("D-1", "a", 41.0, 29.0), ("d-1 ", "b", 0.0, 0.0), ("B", "c", 41.01, 29.0), ("A", "d", 41.01, 29.0), ("W", "e", 10.0, 179.999), ("P", "f", 89.999, 0.0)], ROAD
    )
    rows = [
        event("known", "D-1"), event("code", "\td-1"), event("tie", "x", lat=41.0101), event("far", "x", lat=41.0047),
        event("none", None, lat=None), event("null", None), event("line", "x", lat=10.0, lon=-179.999), event("pole", "x", lat=89.999, lon=180.0),
        event("off", "x", lat=91.0), event("blank", " ", lat=math.nan),
    ]
    found = {r.event_id: (r.matched_road_id, r.method) for r in match_unknown_roads(spark.createDataFrame(rows, EVENT), roads).collect()}
    assert found == {
        "code": ("D-1", "code"), "tie": ("A", "position"), "far": (None, "none"), "none": (None, "none"), "null": ("D-1", "position"),
        "line": ("W", "position"), "pole": ("P", "position"), "off": (None, "none"), "blank": (None, "none"),
    }


def test_matching_by_position_finds_what_brute_force_finds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    known = {r.road_id: (r.latitude, r.longitude) for r in read_roads(spark, data_dir).collect()}
    events = read_events(spark, data_dir)
    places = {}
    for r in events.where("latitude between -90 and 90 and longitude between -180 and 180").collect():
        places.setdefault(r.event_id, set()).add((r.latitude, r.longitude))
    rows = match_unknown_roads(events, read_roads(spark, data_dir)).collect()
    assert len(rows) == sum(r.road_id not in known for r in events.select("road_id").collect())

    def metres(a, b):
        (p, q), (u, v) = [[math.radians(x) for x in point] for point in (a, b)]
        cosine = math.sin(p) * math.sin(u) + math.cos(p) * math.cos(u) * math.cos(q - v)
        return 6_371_000 * math.acos(min(1.0, cosine))

    for r in rows:
        if r.method != "code":
            near = [min((metres(place, at), road) for road, at in known.items()) for place in places.get(r.event_id, ())]
            near = [x for x in near if x[0] <= 500]
            assert (r.method == "none") if not near else any(abs(r.distance_m - m) < 1 for m, _ in near)
