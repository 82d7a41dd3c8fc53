"""Traffic jams: congested hours of nearby roads, joined through space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.measures import CONGESTION_THRESHOLD_KMH, is_congested
from roadstats.operators.components import components
from roadstats.operators.matching import cube_of, distance_m
from roadstats.sources.staged import written


def nearby_roads(roads: DataFrame, within_m: float) -> DataFrame:
    """(road_id, near_road_id) for every two roads at most ``within_m`` apart, the smaller id first.

    Such points lie in the same or in adjoining cubes of that width, so a road
    is compared with the roads of 27 cubes only.
    """
    c = F.col
    axes = ["_x", "_y", "_z"]
    placed = roads.select("road_id", "latitude", "longitude").withColumns(
        dict(zip(axes, cube_of(c("latitude"), c("longitude"), within_m)))
    )
    around = placed
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(c(axis) - 1, c(axis) + 1)))
    others = placed.select(*axes, c("road_id").alias("near_road_id"), c("latitude").alias("_lat"), c("longitude").alias("_lon"))
    near = distance_m(c("latitude"), c("longitude"), c("_lat"), c("_lon")) <= within_m
    return around.join(others, axes).where((c("road_id") < c("near_road_id")) & near).select("road_id", "near_road_id")


def congestion_jams(
    hourly: DataFrame, roads: DataFrame, within_m: float = 2000.0, threshold: float = CONGESTION_THRESHOLD_KMH
) -> DataFrame:
    """One row per jam: a largest set of congested road-hours that are linked.

    Two congested road-hours of known roads are linked when they are at most an
    hour apart and their roads at most ``within_m``. ``hourly`` has one row per
    road and hour.

    The unbroken congested hours of a road are linked anyway and form one
    node, named by its first hour and its road, so the graph has far fewer
    nodes than there are road-hours. The smallest node of a jam then names the
    jam by its first hour and the first road in that hour.
    """
    c, hour = F.col, F.expr("interval 1 hour")
    congested = hourly.where(is_congested("avg_speed", threshold)).join(roads.select("road_id"), "road_id", "left_semi")
    in_order = Window.partitionBy("road_id").orderBy("hour_ts")
    starts = F.coalesce(c("hour_ts") - hour > F.lag("hour_ts").over(in_order), F.lit(True))
    stretches = congested.select("road_id", "hour_ts", "vehicle_count", F.when(starts, c("hour_ts")).alias("_start"))
    start = F.last("_start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    hours = written(
        stretches.select(
            "road_id", "hour_ts", "vehicle_count", F.struct(start.alias("start_hour"), c("road_id").alias("first_road")).alias("node")
        ),
        "congested-hours",
    )
    times = F.array(c("hour_ts") - hour, c("hour_ts"), c("hour_ts") + hour)
    reach = hours.join(nearby_roads(roads, within_m), "road_id").select(
        c("node").alias("a"), c("near_road_id").alias("road_id"), F.explode(times).alias("hour_ts")
    )
    links = reach.join(hours, ["road_id", "hour_ts"]).select("a", c("node").alias("b"))
    joined = hours.join(components(links), "node", "left").withColumn("jam", F.coalesce("component", "node"))
    return (
        joined.groupBy("jam", "road_id")
        .agg(F.max("hour_ts").alias("end_hour"), F.count(F.lit(1)).alias("n"), F.sum("vehicle_count").alias("vehicles"))
        .groupBy("jam")
        .agg(
            F.max("end_hour").alias("end_hour"),
            F.count(F.lit(1)).alias("roads"),
            F.sum("n").alias("road_hours"),
            F.sum("vehicles").alias("vehicle_count"),
        )
        .select("jam.start_hour", "jam.first_road", "end_hour", "roads", "road_hours", "vehicle_count")
    )
