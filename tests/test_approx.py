"""Approximate summaries against exact brute-force answers and their error bounds."""

import collections
import math

import pytest

from roadstats.functions.timeparse import parse_instant, utc_dt
from roadstats.operators import approx
from roadstats.sources.tables import read_events

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_within_one_percent_of_rank(spark, data_root, folder):
    events = read_events(spark, f"{data_root}/{folder}")
    speeds = collections.defaultdict(list)
    for r in events.select("road_id", "speed_kmh").collect():
        if r.road_id is not None and r.speed_kmh is not None and not math.isnan(r.speed_kmh):
            speeds[r.road_id].append(r.speed_kmh)
    got = approx.speed_percentiles_approx(events).collect()
    assert {r.road_id for r in got} == set(speeds)
    for r in got:
        xs = sorted(speeds[r.road_id])
        n = len(xs)
        assert r.n == n
        for q, value in ((0.5, r.p50_speed), (0.85, r.p85_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and ranks[-1] >= target - 0.01 * n and ranks[0] <= target + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_roads_within_five_percent(spark, data_root, folder):
    events = read_events(spark, f"{data_root}/{folder}")
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in events.select("road_id", utc_dt(parse_instant("ts")).alias("dt")).collect():
        if r.dt is not None:
            counts[r.dt] += 1
            if r.road_id is not None:
                exact[r.dt].add(r.road_id)
    got = {r.dt: r for r in approx.distinct_roads_approx(events).collect()}
    assert set(got) == set(counts)
    for dt, r in got.items():
        assert r.events == counts[dt]
        truth = len(exact[dt])
        assert abs(r.roads_estimate - truth) <= max(1, 0.05 * truth)


@pytest.mark.parametrize("folder", FOLDERS)
def test_busiest_roads_bounds(spark, data_root, folder):
    events = read_events(spark, f"{data_root}/{folder}")
    rows = events.select("road_id").collect()
    n = len(rows)
    c = collections.Counter(r.road_id for r in rows if r.road_id is not None)
    got = approx.busiest_roads_approx(events).collect()
    assert len(got) == min(20, len(c))
    c20 = sorted(c.values(), reverse=True)[min(20, len(c)) - 1]
    names = {r.road_id for r in got}
    for r in got:
        assert abs(r.est_events - c[r.road_id]) <= 0.001 * n
        assert c[r.road_id] >= c20 - 0.002 * n
    for road, count in c.items():
        if count > c20 + 0.002 * n:
            assert road in names
