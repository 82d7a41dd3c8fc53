"""Staged rewrites, landing, database round trips and the refresh job."""

import json
import os

import pytest
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.operators import maintenance, roads
from roadstats.operators.events import raw_view
from roadstats.operators.rollup import hourly_rollup
from roadstats.plans import maintenance as mjobs
from roadstats.plans import reports as R
from roadstats.plans import storage
from roadstats.schemas import EVENT, EVENT_COLUMNS
from roadstats.session import fresh_dir
from roadstats.sources.dated import current_version
from roadstats.sources.tables import (
    read_events,
    read_feed_responses,
    read_hourly,
    read_road_retirements,
    read_road_updates,
    read_roads,
)
from tests.helpers import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "run,sql",
    [
        (mjobs.run_hour_range_backfill, maintenance.HOUR_RANGE_BACKFILL_SQL),
        (mjobs.run_hourly_upsert_late_events, maintenance.HOURLY_UPSERT_LATE_EVENTS_SQL),
        (mjobs.run_hourly_reconciliation, maintenance.HOURLY_RECONCILIATION_SQL),
    ],
    ids=["backfill", "upsert", "reconciliation"],
)
def test_maintenance_matches_duckdb(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(run(spark, data_dir).collect(), duck(data_dir).execute(sql).fetchall())


def test_backfill_and_upsert_reruns_change_nothing(spark, sf001):
    root = fresh_dir(spark, "test-rerun")
    events = read_events(spark, sf001)
    table = mjobs.stage_hourly_copy(spark, read_hourly(spark, sf001), root)
    first = mjobs.backfill_hour_range(spark, table, events, R.OVERLAP_START, R.OVERLAP_END, root).collect()
    second = mjobs.backfill_hour_range(spark, table, events, R.OVERLAP_START, R.OVERLAP_END, root).collect()
    assert_same_rows(first, second)
    once = mjobs.upsert_late_events(spark, table, events, mjobs.LATE_EVENT_CUTOFF, root).collect()
    twice = mjobs.upsert_late_events(spark, table, events, mjobs.LATE_EVENT_CUTOFF, root).collect()
    assert_same_rows(once, twice)


def test_backfill_writes_only_its_dates(spark):
    rows = [("A", f"2025-01-{d:02} {h:02}:00:00", 15.0, 10, 0.6) for d in range(8, 14) for h in (7, 8)]
    schema = "road_id string, hour_ts string, avg_speed double, vehicle_count long, congestion_index double"
    hourly = spark.createDataFrame([*rows, ("B", None, 1.0, 1, 0.5)], schema).withColumn("hour_ts", F.to_timestamp("hour_ts"))
    root = fresh_dir(spark, "test-dates")
    table = mjobs.stage_hourly_copy(spark, hourly, root)
    reader = spark.table(table)
    events = spark.createDataFrame([], EVENT).select(*EVENT_COLUMNS)
    out = mjobs.backfill_hour_range(spark, table, events, "2025-01-10 08:00", "2025-01-11 23:00", root)
    gone = {"2025-01-10 08:00:00", "2025-01-11 07:00:00", "2025-01-11 08:00:00"}
    assert sorted(str(r.hour_ts) for r in out.collect()) == sorted([r[1] for r in rows if r[1] not in gone] + ["None"])
    assert reader.count() == len(rows) + 1
    version = current_version(spark, table).removeprefix("file:")
    assert {f for f in os.listdir(f"{version}/rows") if f.startswith("dt=")} == {"dt=2025-01-10"}


def test_backfill_removes_range_even_without_fresh_rows(spark):
    # Five valid hourly rows; both range ends are inclusive, so three go.
    hourly = spark.createDataFrame(
        [
            ("A", "2025-01-10 08:00:00", 15.0, 10, 0.625),
            ("A", "2025-01-10 09:00:00", 20.0, 42, 2.0),
            ("A", "2025-01-11 08:00:00", 0.0, 5, 5.0),
            ("B", "2025-01-10 08:00:00", 59.0, 30, 0.5),
            ("B", "2025-01-10 22:00:00", 9.0, 0, 0.0),
        ],
        "road_id string, hour_ts string, avg_speed double, vehicle_count long, congestion_index double",
    ).withColumn("hour_ts", F.to_timestamp("hour_ts"))
    events = spark.createDataFrame([], EVENT)
    out = maintenance.replace_hour_range(hourly, events, "2025-01-10 08:00", "2025-01-10 09:00").collect()
    assert sorted((r.road_id, str(r.hour_ts)) for r in out) == [
        ("A", "2025-01-11 08:00:00"), ("B", "2025-01-10 22:00:00")
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_deletion_cascade(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = mjobs.run_road_deletion_cascade(spark, data_dir).collect()
    retired = {r.road_id for r in read_road_retirements(spark, data_dir).collect()} & {
        r.road_id for r in read_roads(spark, data_dir).collect()
    }
    stored = read_hourly(spark, data_dir).collect()
    expected = [r for r in stored if r.road_id not in retired]
    assert_same_rows(out, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_seed_roads_appends_only_new_ids_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    root = fresh_dir(spark, "test-seed")
    table = mjobs.stage_copy(spark, read_roads(spark, data_dir), "roads", root)
    existing = {r.road_id for r in spark.table(table).collect()}
    incoming = read_road_updates(spark, data_dir)
    appended = mjobs.seed_roads(spark, table, incoming, root).collect()
    new_ids = {r.road_id for r in incoming.collect() if r.road_id is not None} - existing
    assert sorted(r.road_id for r in appended) == sorted(new_ids)
    assert spark.table(table).count() == len(existing) + len(new_ids)
    assert mjobs.seed_roads(spark, table, incoming, root).count() == 0
    before = {r.road_id: r for r in read_roads(spark, data_dir).collect()}
    for r in spark.table(table).collect():
        if r.road_id in before:
            assert r == before[r.road_id]


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_landing_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    # Two days of events plus every row whose time does not parse keep the
    # number of partition folders (and the test's run time) small.
    events = read_events(spark, data_dir).where(
        F.col("ts").startswith("2026-03-09") | F.col("ts").startswith("2026-03-14")
        | tp.parse_instant("ts").isNull()
    )
    root = fresh_dir(spark, "test-landing")
    table = f"raw_{folder.replace('.', '')}_test"
    landed = storage.land_raw_events(spark, events, root, table)
    expected = raw_view(events).select(*EVENT_COLUMNS, "dt", "hour", "region_key").collect()
    assert_same_rows(landed.select(*EVENT_COLUMNS, "dt", "hour", "region_key").collect(), expected)
    quarantined = spark.read.json(f"{root}/quarantine/unparseable_ts").count()
    assert quarantined + len(expected) == events.count()
    assert all(len(r.hour) == 2 for r in landed.select("hour").distinct().collect())


def test_map_export_writes_one_valid_ascii_file(spark, sf001):
    path = f"{fresh_dir(spark, 'test-map')}/roads.geojson"
    hourly, known = read_hourly(spark, sf001), read_roads(spark, sf001)
    storage.export_road_map(spark, hourly.limit(0), known, path)
    features = storage.export_road_map(spark, hourly, known, path)
    text = open(path.replace("file:", ""), encoding="ascii").read().strip()
    assert len(json.loads(text)["features"]) == features.count()


def test_catalog_setup_declares_partitioning(spark, sf001):
    out = storage.run_catalog_setup(spark, sf001).collect()
    parts = sorted(r.column_name for r in out if r.table_name == "raw_events" and r.is_partition)
    assert parts == ["dt", "hour", "region_key"]
    assert {r.table_name for r in out} == {"raw_events", "roads", "hourly_stats"}


def test_landed_feed_table_reads_back_by_name(spark, odd):
    root = fresh_dir(spark, "test-ingest-name")
    responses = read_feed_responses(spark, odd)
    by_path = storage.ingest_feed_batch(spark, responses, root, "landed_by_name_test")
    by_name = spark.table("landed_by_name_test").select(*by_path.columns)
    assert_same_rows(by_name.collect(), by_path.collect())
