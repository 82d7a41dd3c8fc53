"""The hourly rollup: one row per road and UTC hour.

The rollup is a partial + final hash aggregate. Map-side partial aggregation
collapses a busy road's events to one partial row per task and hour before the
shuffle, so even a road carrying a large share of all events costs one small
row per task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.measures import congestion_index
from roadstats.operators.events import RAW_EVENTS_SQL, drop_unparsed, parsed_rows, with_event_time


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Roll events up per road and UTC hour.

    Rows with an unparseable ``ts`` are dropped. ``road_id`` groups by exact
    text, null included. ``avg_speed`` is the mean of non-null speeds (NaN
    propagates), ``vehicle_count`` the sum with null counted as 0, and
    ``congestion_index`` vehicles / (avg_speed + 1).
    """
    parsed = with_event_time(events.select("road_id", "ts", "speed_kmh", "vehicle_count"))
    keyed = parsed.select(
        "road_id",
        tp.hour_start("event_time").alias("hour_ts"),
        "speed_kmh",
        F.coalesce(F.col("vehicle_count").cast("long"), F.lit(0)).alias("vehicles"),
    )
    # The null hour_ts group holds the unparseable rows; dropping it after the
    # aggregation parses every row once.
    aggregated = keyed.groupBy("road_id", "hour_ts").agg(
        F.avg("speed_kmh").alias("avg_speed"),
        F.sum("vehicles").alias("vehicle_count"),
        parsed_rows("hour_ts"),
    )
    return drop_unparsed(aggregated).withColumn(
        "congestion_index", congestion_index("vehicle_count", "avg_speed")
    )


def known_road_rollup(events: DataFrame) -> DataFrame:
    """The hourly rollup restricted to rows with a non-null road_id."""
    return hourly_rollup(events.where(F.col("road_id").isNotNull()))


# DuckDB statement of the hourly rollup, used to cross-check the Spark plan.
HOURLY_ROLLUP_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """
SELECT road_id, hour_ts, avg_speed, vehicle_count,
       vehicle_count / nullif(avg_speed + 1, 0) AS congestion_index
FROM (
  SELECT road_id, hour_ts, avg(speed_kmh) AS avg_speed,
         CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicle_count
  FROM raw_events GROUP BY road_id, hour_ts
)
"""
)
