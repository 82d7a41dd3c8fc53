"""Known roads for readings whose road code is unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.text import region_key

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube_of(lat: Column, lon: Column, side_m: float) -> list[Column]:
    """Indexes of the cube in space, ``side_m`` wide, that holds a point of the globe."""
    a, b = F.radians(lat), F.radians(lon)
    axes = [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]
    return [F.floor(axis * EARTH_RADIUS_M / side_m) for axis in axes]


def match_unknown_roads(events: DataFrame, roads: DataFrame, within_m: float = 500.0) -> DataFrame:
    """Every event whose road_id is null or no known road's, with the road it probably means.

    ``method`` is 'code' when a road has the same code apart from case and
    edge spaces, 'position' when the nearest road is at most ``within_m``
    away, and 'none' otherwise. Ties go to the smallest road_id.

    Points at most ``within_m`` apart lie in the same or in adjoining cubes of
    that width, also at the poles and the date line. Each road is therefore
    listed in the 27 cubes around it, and an event looks only into its own.
    """
    c = F.col
    unknown = events.select("event_id", "road_id", "latitude", "longitude").join(
        roads.select("road_id"), "road_id", "left_anti"
    )
    by_code = (
        roads.groupBy(region_key("road_id").alias("_code")).agg(F.min("road_id").alias("_by_code"))
        .where(c("_code").isNotNull())
    )

    axes = ["_x", "_y", "_z"]
    cube = dict(zip(axes, cube_of(c("latitude"), c("longitude"), within_m)))
    nearby = roads.select("road_id", "latitude", "longitude").withColumns(cube)
    for axis in axes:
        nearby = nearby.withColumn(axis, F.explode(F.sequence(c(axis) - 1, c(axis) + 1)))
    cubes = nearby.groupBy(*axes).agg(
        F.collect_list(F.struct("road_id", "latitude", "longitude")).alias("_roads")
    )

    on_globe = c("latitude").between(-90, 90) & c("longitude").between(-180, 180)
    placed = unknown.withColumn("_code", region_key("road_id")).join(by_code, "_code", "left").withColumns(
        {axis: F.when(on_globe & c("_by_code").isNull(), index) for axis, index in cube.items()}
    )
    distances = F.transform("_roads", lambda r: F.struct(
        distance_m(c("latitude"), c("longitude"), r["latitude"], r["longitude"]).alias("m"), r["road_id"].alias("road_id")
    ))
    near = placed.join(cubes, axes, "left").withColumn("_near", F.array_min(distances))
    by_position = c("_by_code").isNull() & F.coalesce(c("_near.m") <= within_m, F.lit(False))
    return near.select(
        "event_id",
        "road_id",
        F.when(by_position, c("_near.road_id")).otherwise(c("_by_code")).alias("matched_road_id"),
        F.when(by_position, "position").when(c("_by_code").isNotNull(), "code").otherwise("none").alias("method"),
        F.when(by_position, c("_near.m")).alias("distance_m"),
    )
