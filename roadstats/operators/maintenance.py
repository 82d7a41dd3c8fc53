"""Pure operators behind the hourly-table maintenance jobs.

Each returns the next content of the part of the hourly table it is given; the
jobs in ``roadstats.plans.maintenance`` stage that and switch to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.operators.events import RAW_EVENTS_SQL
from roadstats.operators.rollup import hourly_rollup
from roadstats.schemas import HOURLY_COLUMNS

KEYS = ["road_id", "hour_ts"]


def replace_hour_range(existing: DataFrame, events: DataFrame, start: str, end: str) -> DataFrame:
    """Stored rows outside [start, end] plus a fresh rollup of the range.

    Every stored row inside the range goes, for every road, including roads
    with no fresh rows. The event scan is restricted to the range on the
    parsed hour before aggregating.
    """
    lo, hi = tp.hour_literal(start), tp.hour_literal(end)
    kept = existing.select(*HOURLY_COLUMNS).where(
        F.col("hour_ts").isNull() | ~F.col("hour_ts").between(lo, hi)
    )
    fresh = hourly_rollup(events).where(F.col("hour_ts").between(lo, hi))
    return kept.unionByName(fresh.select(*HOURLY_COLUMNS))


def touched_keys(events: DataFrame, cutoff: str) -> DataFrame:
    """(road_id, hour_ts) of events with a known road, parseable time and ingest at or after ``cutoff``."""
    ingest = tp.parse_instant("ingest_ts")
    event_time = tp.parse_instant("ts")
    return (
        events.where(F.col("road_id").isNotNull())
        .select("road_id", tp.hour_start(event_time).alias("hour_ts"), ingest.alias("ingest_time"))
        .where(F.col("hour_ts").isNotNull() & (F.col("ingest_time") >= tp.hour_literal(cutoff)))
        .select(*KEYS)
        .distinct()
    )


def upsert_late_events(existing: DataFrame, events: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace stored rows of the ``touched`` road-hours with fresh figures.

    Fresh figures are recomputed from all events of the touched keys only:
    events are keyed by road and hour first and semi-joined with the touched
    keys, so the aggregation reads just the affected road-hours.
    """
    event_time = tp.parse_instant("ts")
    keyed = events.withColumn("_hour", tp.hour_start(event_time)).join(
        touched.withColumnRenamed("hour_ts", "_hour"), ["road_id", "_hour"], "left_semi"
    ).drop("_hour")
    fresh = hourly_rollup(keyed)
    kept = existing.select(*HOURLY_COLUMNS).join(touched, KEYS, "left_anti")
    return kept.unionByName(fresh.select(*HOURLY_COLUMNS))


def hourly_reconciliation(hourly: DataFrame, events: DataFrame, start: str, end: str) -> DataFrame:
    """Stored against freshly computed figures, key by key, over [start, end]."""
    lo, hi = tp.hour_literal(start), tp.hour_literal(end)
    stored = (
        hourly.where(F.col("road_id").isNotNull() & F.col("hour_ts").between(lo, hi))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.avg("avg_speed").alias("stored_speed"))
    )
    computed = (
        hourly_rollup(events.where(F.col("road_id").isNotNull()))
        .where(F.col("hour_ts").between(lo, hi))
        .select(
            *KEYS,
            F.col("avg_speed").alias("computed_speed"),
            F.col("vehicle_count").alias("computed_count"),
            F.lit(True).alias("_computed"),
        )
    )
    joined = stored.join(computed, KEYS, "full_outer")
    status = (
        F.when(F.col("stored_rows").isNotNull() & F.col("_computed").isNotNull(), F.lit("both"))
        .when(F.col("stored_rows").isNotNull(), F.lit("stored_only"))
        .otherwise(F.lit("computed_only"))
    )
    return joined.select(
        *KEYS,
        status.alias("status"),
        F.coalesce("stored_rows", F.lit(0).cast("long")).alias("stored_rows"),
        "stored_speed",
        "computed_speed",
        "computed_count",
    )


# DuckDB statements of the maintenance results, used to cross-check the Spark plans.
_FRESH_ROLLUP = (
    "WITH "
    + RAW_EVENTS_SQL
    + """, rollup AS (
  SELECT road_id, hour_ts, avg_speed, vehicle_count,
         vehicle_count / nullif(avg_speed + 1, 0) AS congestion_index
  FROM (SELECT road_id, hour_ts, avg(speed_kmh) AS avg_speed,
               CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicle_count
        FROM raw_events GROUP BY road_id, hour_ts)
), hourly AS (
  SELECT road_id, make_timestamp(epoch_us(hour_ts)) AS hour_ts, avg_speed, vehicle_count, congestion_index
  FROM hourly_stats
)"""
)

HOUR_RANGE_BACKFILL_SQL = (
    _FRESH_ROLLUP
    + """
SELECT * FROM hourly
WHERE NOT (hour_ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-15 23:00:00')
UNION ALL
SELECT * FROM rollup
WHERE hour_ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-15 23:00:00'"""
)

HOURLY_UPSERT_LATE_EVENTS_SQL = (
    _FRESH_ROLLUP
    + """, touched AS (
  SELECT DISTINCT road_id, hour_ts FROM raw_events
  WHERE road_id IS NOT NULL AND ingest_us >= epoch_us(TIMESTAMPTZ '2026-03-20 00:00:00+00')
)
SELECT h.* FROM hourly h
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.road_id = h.road_id AND t.hour_ts = h.hour_ts)
UNION ALL
SELECT r.* FROM rollup r JOIN touched t ON t.road_id = r.road_id AND t.hour_ts = r.hour_ts"""
)

HOURLY_RECONCILIATION_SQL = (
    _FRESH_ROLLUP
    + """, s AS (
  SELECT road_id, hour_ts, count(*) AS stored_rows, avg(avg_speed) AS stored_speed FROM hourly
  WHERE road_id IS NOT NULL
    AND hour_ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-15 23:00:00'
  GROUP BY road_id, hour_ts
), c AS (
  SELECT road_id, hour_ts, avg_speed AS computed_speed, vehicle_count AS computed_count FROM rollup
  WHERE road_id IS NOT NULL
    AND hour_ts BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-15 23:00:00'
)
SELECT coalesce(s.road_id, c.road_id) AS road_id, coalesce(s.hour_ts, c.hour_ts) AS hour_ts,
       CASE WHEN s.road_id IS NOT NULL AND c.road_id IS NOT NULL THEN 'both'
            WHEN s.road_id IS NOT NULL THEN 'stored_only' ELSE 'computed_only' END AS status,
       coalesce(s.stored_rows, 0) AS stored_rows, s.stored_speed, c.computed_speed, c.computed_count
FROM s FULL OUTER JOIN c ON s.road_id = c.road_id AND s.hour_ts = c.hour_ts"""
)
