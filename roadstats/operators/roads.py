"""Operators that relate events and hourly figures to the road dimension.

Road ids match by exact text: no trimming or case folding. The road table is
a dimension; Spark broadcasts it when its measured size is under the
broadcast threshold and falls back to a shuffled join beyond it, so no job
assumes a size for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.operators.events import RAW_EVENTS_SQL
from roadstats.operators.rollup import known_road_rollup
from roadstats.schemas import HOURLY_COLUMNS, ROAD_COLUMNS


def road_stats_join(hourly: DataFrame, roads: DataFrame) -> DataFrame:
    """Each stored row of a known road with the road's name and position."""
    return hourly.join(roads.select(*ROAD_COLUMNS), "road_id", "inner").select(
        "road_id", "name", "latitude", "longitude",
        "hour_ts", "avg_speed", "vehicle_count", "congestion_index",
    )


def orphan_stats(hourly: DataFrame, roads: DataFrame) -> DataFrame:
    """Stored rows naming no known road (null road ids included)."""
    return hourly.select(*HOURLY_COLUMNS).join(roads.select("road_id"), "road_id", "left_anti")


def road_summary(hourly: DataFrame, roads: DataFrame) -> DataFrame:
    """All-time mean speed and mean index per known road, with its coordinates.

    Aggregating before the join is exact because road ids are unique in the
    road table, and it shrinks the join input to one row per road.
    """
    per_road = hourly.where(F.col("road_id").isNotNull()).groupBy("road_id").agg(
        F.avg("avg_speed").alias("avg_speed"),
        F.avg("congestion_index").alias("congestion_index"),
    )
    return roads.select("road_id", "latitude", "longitude").join(per_road, "road_id", "inner")


def road_series(hourly: DataFrame, roads: DataFrame) -> DataFrame:
    """One row per road with its stored hourly rows as a time-ordered list.

    The list holds one entry per stored row of the road, so its length is
    bounded by the road's hours (plus repeats), not by event volume.
    """
    entry = F.struct("hour_ts", "avg_speed", "vehicle_count", "congestion_index")
    series = (
        hourly.where(F.col("road_id").isNotNull())
        .groupBy("road_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("stats"))
    )
    empty = F.array().cast(
        "array<struct<hour_ts:timestamp,avg_speed:double,vehicle_count:bigint,congestion_index:double>>"
    )
    return (
        roads.select(*ROAD_COLUMNS)
        .join(series, "road_id", "left")
        .select(*ROAD_COLUMNS, F.coalesce("stats", empty).alias("stats"))
    )


def silent_roads(roads: DataFrame, events: DataFrame) -> DataFrame:
    """Known roads that no event row names."""
    heard = events.select("road_id").where(F.col("road_id").isNotNull()).distinct()
    return roads.select(*ROAD_COLUMNS).join(heard, "road_id", "left_anti")


def orphan_events(events: DataFrame, roads: DataFrame) -> DataFrame:
    """Event road codes unknown to the road table, with event and event-id counts."""
    orphans = events.select("road_id", "event_id").join(
        roads.select("road_id"), "road_id", "left_anti"
    )
    return orphans.groupBy("road_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("event_ids"),
    )


def insert_missing(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming roads whose id is new: one row per distinct new id.

    Existing roads are never updated. When several incoming rows share a new
    id, the lowest (name, latitude, longitude) triple is taken so reruns agree.
    """
    new_rows = incoming.where(F.col("road_id").isNotNull()).join(
        existing.select("road_id"), "road_id", "left_anti"
    )
    return (
        new_rows.groupBy("road_id")
        .agg(F.min(F.struct("name", "latitude", "longitude")).alias("r"))
        .select("road_id", "r.name", "r.latitude", "r.longitude")
    )


def retired_road_ids(roads: DataFrame, retirements: DataFrame) -> DataFrame:
    """Ids of known roads named by a retirement request (unknown ids match nothing)."""
    requested = retirements.select("road_id").where(F.col("road_id").isNotNull()).distinct()
    return roads.select("road_id").join(requested, "road_id", "left_semi")


def delete_roads(
    roads: DataFrame, hourly: DataFrame, retirements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Roads and hourly rows left after removing retired roads and their rows."""
    retired = retired_road_ids(roads, retirements)
    kept_roads = roads.join(retired, "road_id", "left_anti")
    kept_hourly = hourly.select(*HOURLY_COLUMNS).join(retired, "road_id", "left_anti")
    return kept_roads, kept_hourly


def _hour_count(start: str, end: str) -> int:
    from datetime import datetime

    fmt = "%Y-%m-%d %H:%M"
    span = datetime.strptime(end, fmt) - datetime.strptime(start, fmt)
    return int(span.total_seconds() // 3600) + 1


def road_hour_grid(roads: DataFrame, start: str, end: str) -> DataFrame:
    """Every road times every whole UTC hour of a closed range.

    Each road row generates its own hours with ``sequence``, so the grid is
    produced in parallel per road partition without a cross join. Fails when
    the road table is empty.
    """
    if roads.select("road_id").isEmpty():
        raise ValueError("road_hour_grid: the road table is empty")
    hours = F.sequence(
        tp.hour_literal(start), tp.hour_literal(end), F.expr("INTERVAL 1 HOUR")
    )
    return roads.select("road_id", F.explode(hours).alias("hour_ts"))


def missing_road_hours(
    roads: DataFrame, events: DataFrame, start: str, end: str
) -> DataFrame:
    """Hours of a closed range with and without rollup data, per known road.

    Only the rollup rows inside the range are counted per road; the grid
    itself is never materialised.
    """
    total = _hour_count(start, end)
    in_range = known_road_rollup(events).where(
        F.col("hour_ts").between(tp.hour_literal(start), tp.hour_literal(end))
    )
    covered = in_range.groupBy("road_id").agg(F.count(F.lit(1)).alias("hours_with_data"))
    return (
        roads.select("road_id")
        .join(covered, "road_id", "left")
        .select(
            "road_id",
            F.coalesce("hours_with_data", F.lit(0).cast("long")).alias("hours_with_data"),
        )
        .withColumn("hours_without_data", F.lit(total).cast("long") - F.col("hours_with_data"))
    )


# DuckDB statements of the road joins, used to cross-check the Spark plans.
_HOURLY_UTC = """hourly AS (
  SELECT road_id, make_timestamp(epoch_us(hour_ts)) AS hour_ts, avg_speed, vehicle_count, congestion_index
  FROM hourly_stats
)"""

ROAD_STATS_JOIN_SQL = f"""WITH {_HOURLY_UTC}
SELECT h.road_id, r.name, r.latitude, r.longitude, h.hour_ts, h.avg_speed, h.vehicle_count, h.congestion_index
FROM hourly h JOIN roads r ON h.road_id = r.road_id"""

ORPHAN_STATS_SQL = f"""WITH {_HOURLY_UTC}
SELECT * FROM hourly h WHERE NOT EXISTS (SELECT 1 FROM roads r WHERE r.road_id = h.road_id)"""

ROAD_SUMMARY_SQL = """SELECT r.road_id, r.latitude, r.longitude,
       avg(h.avg_speed) AS avg_speed, avg(h.congestion_index) AS congestion_index
FROM roads r JOIN hourly_stats h ON h.road_id = r.road_id
GROUP BY r.road_id, r.latitude, r.longitude"""

SILENT_ROADS_SQL = """SELECT road_id, name, latitude, longitude FROM roads r
WHERE NOT EXISTS (SELECT 1 FROM road_events e WHERE e.road_id = r.road_id)"""

ORPHAN_EVENTS_SQL = """SELECT road_id, count(*) AS events, count(DISTINCT event_id) AS event_ids
FROM road_events e WHERE NOT EXISTS (SELECT 1 FROM roads r WHERE r.road_id = e.road_id)
GROUP BY road_id"""

ROAD_HOUR_GRID_SQL = """SELECT r.road_id, g.hour_ts FROM roads r,
  (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-29 23:00:00',
                                 INTERVAL 1 HOUR)) AS hour_ts) g"""

MISSING_ROAD_HOURS_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """, cells AS (
  SELECT DISTINCT road_id, hour_ts FROM raw_events
  WHERE hour_ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-29 23:00:00'
)
SELECT r.road_id, count(c.hour_ts) AS hours_with_data, 672 - count(c.hour_ts) AS hours_without_data
FROM roads r LEFT JOIN cells c ON c.road_id = r.road_id GROUP BY r.road_id"""
)
