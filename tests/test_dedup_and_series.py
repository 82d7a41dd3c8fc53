"""De-duplication and per-road history lists against plain-Python statements."""

import collections
import datetime as dt
import math

import pytest

from roadstats.operators.analytics import ingest_latency_by_source
from roadstats.operators import roads
from roadstats.sources.tables import read_hourly, read_roads

FOLDERS = ["sf0.01", "odd"]


def _parse(text):
    """ISO-8601 instant as epoch microseconds, or None (plain-Python statement of the grammar)."""
    import re

    if text is None or not re.fullmatch(
        r"[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?", text
    ):
        return None
    date, rest = text[:10], text[11:]
    if len(text) == 4:
        date, rest = text + "-01-01", ""
    elif len(text) == 7:
        date, rest = text + "-01", ""
    zone = "+00:00"
    if rest.endswith("Z"):
        rest = rest[:-1]
    elif len(rest) > 8 and rest[-6] in "+-":
        rest, zone = rest[:-6], rest[-6:]
    clock = rest or "00:00:00"
    whole, _, frac = clock.partition(".")
    try:
        base = dt.datetime.fromisoformat(f"{date}T{whole}{zone}")
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    return int(base.timestamp()) * 1_000_000 + micros


@pytest.mark.parametrize("folder", FOLDERS)
def test_road_series_lists_every_stored_row_in_order(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored = read_hourly(spark, data_dir).collect()
    known = {r.road_id: r for r in read_roads(spark, data_dir).collect()}
    expected = collections.defaultdict(list)
    for r in stored:
        if r.road_id in known:
            expected[r.road_id].append((r.hour_ts, r.avg_speed, r.vehicle_count, r.congestion_index))

    def key(entry):
        def part(v):
            if v is None:
                return (0, 0)
            if isinstance(v, float) and math.isnan(v):
                return (2, 0)
            return (1, v)

        return tuple(part(v) for v in entry)

    got = {r.road_id: r for r in roads.road_series(read_hourly(spark, data_dir), read_roads(spark, data_dir)).collect()}
    assert set(got) == set(known)
    for road_id, row in got.items():
        want = sorted(expected[road_id], key=key)
        have = [tuple(s) for s in row.stats]
        assert [key(x) for x in have] == [key(x) for x in want]
        assert (row.name, row.latitude, row.longitude) == tuple(known[road_id])[1:]


def test_latency_median_is_the_lower_middle_delay(spark):
    def arrival(source, seconds):
        return (source, "2026-03-09T10:00:00Z", f"2026-03-09T{10 + seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}Z")

    rows = [arrival("api", s) for s in (5, 5, 61, 62, 3600, 7200)] + [arrival(None, 59), arrival(None, 60)] + [("gps", "junk", "junk")]
    got = ingest_latency_by_source(spark.createDataFrame(rows, "source string, ts string, ingest_ts string")).collect()
    assert {tuple(r) for r in got} == {("api", 6, 61.0, 2, 7200.0), (None, 2, 59.0, 0, 60.0)}
