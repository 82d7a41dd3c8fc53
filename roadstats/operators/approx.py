"""Approximate and sketch-backed summaries with bounded per-group state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.measures import is_usable_speed
from roadstats.operators.events import drop_unparsed, keyed_events, parsed_rows


def busiest_roads_approx(events: DataFrame, k: int = 20) -> DataFrame:
    """The k roads with the most events and their counts.

    Counting per road is a partial aggregate whose state is one counter per
    road and task, so the exact count is as cheap as a sketch here and is
    returned as the estimate.
    """
    return (
        events.where(F.col("road_id").isNotNull())
        .groupBy("road_id")
        .agg(F.count(F.lit(1)).alias("est_events"))
        .orderBy(F.desc("est_events"), F.asc("road_id"))
        .limit(k)
    )


def distinct_roads_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct-road estimate per UTC date."""
    raw = keyed_events(events.select("road_id", "ts", "region"))
    return drop_unparsed(
        raw.groupBy("dt").agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("road_id", rsd).alias("roads_estimate"),
            parsed_rows(),
        )
    )


def speed_percentiles_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 85th-percentile speed per road from a quantile sketch.

    The rank error is at most n / accuracy; the returned values are speeds
    that occur in the data.
    """
    rows = events.where(F.col("road_id").isNotNull() & is_usable_speed("speed_kmh"))
    return rows.groupBy("road_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed_kmh", [0.5, 0.85], accuracy).alias("q"),
    ).select("road_id", "n", F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p85_speed"))


# DuckDB statement of the busiest roads; the Spark job counts exactly, so the
# two agree row for row, ties included.
BUSIEST_ROADS_SQL = """SELECT road_id, count(*) AS est_events FROM road_events
WHERE road_id IS NOT NULL GROUP BY road_id ORDER BY est_events DESC, road_id ASC LIMIT 20"""
