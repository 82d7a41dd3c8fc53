"""A live map: every road's latest speed, kept from arriving events.

The stream's state is one row per known road, however many events arrive. Every
micro-batch writes the state of all roads to ``<root>/roads/batch=<id>`` once
and replaces the map document, so a restart goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.functions import timeparse as tp
from roadstats.functions.measures import is_congested
from roadstats.operators.geo import point_features
from roadstats.sources.geojson_sink import publish_map
from roadstats.sources.staged import exists, write_once


def latest_readings(events: DataFrame, roads: DataFrame) -> DataFrame:
    """(road_id, last_seen, speed_kmh): the latest usable reading of every known road that has one.

    A reading is usable when both times are readable, it does not arrive
    before its own time, and its speed is at least 0. Of readings at the same
    time, the one that arrived last counts, then the slowest.
    """
    timed = events.select(
        "road_id", "speed_kmh", tp.parse_instant("ts").alias("event_time"), tp.parse_instant("ingest_ts").alias("ingest_time")
    )
    usable = (F.col("event_time") <= F.col("ingest_time")) & (F.col("speed_kmh") >= 0) & ~F.isnan("speed_kmh")
    newest = F.max(F.struct("event_time", "ingest_time", (0 - F.col("speed_kmh")).alias("slowness")))
    return (
        timed.where(usable)
        .join(roads.select("road_id"), "road_id", "left_semi")
        .groupBy("road_id")
        .agg(newest.alias("_r"))
        .select("road_id", F.col("_r.event_time").alias("last_seen"), (0 - F.col("_r.slowness")).alias("speed_kmh"))
    )


def road_status(latest: DataFrame, roads: DataFrame, silent_after_hours: int = 24) -> DataFrame:
    """Every road with its latest reading and whether it is silent, congested or flowing."""
    newest = latest.agg(F.max("last_seen").alias("_newest"))
    rows = roads.select("road_id", "latitude", "longitude").join(latest, "road_id", "left").join(F.broadcast(newest))
    heard = F.col("last_seen") >= F.col("_newest") - F.expr(f"interval {silent_after_hours} hours")
    status = F.when(~F.coalesce(heard, F.lit(False)), "silent").when(is_congested("speed_kmh"), "congested").otherwise("flowing")
    return rows.select("road_id", "latitude", "longitude", "last_seen", "speed_kmh", status.alias("status"))


class LiveMapStream:
    """The stream, its folder ``root`` and its map document ``<root>/live.geojson``."""

    def __init__(self, spark: SparkSession, roads: DataFrame, root: str):
        self.spark = spark
        self.roads = roads
        self.root = root.rstrip("/")
        self.document = f"{self.root}/live.geojson"

    def _write_batch(self, latest: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/roads/batch={batch_id}"
        write_once(road_status(latest, self.roads), folder)
        rows = self.spark.read.parquet(folder)
        seen = F.date_format(F.to_utc_timestamp("last_seen", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        properties = [F.col("road_id"), seen.alias("last_seen"), F.col("speed_kmh"), F.col("status")]
        publish_map(point_features(rows, *properties), self.document)

    def start(self, events: DataFrame, available_now: bool = False, trigger_seconds: int = 60) -> StreamingQuery:
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
        return (
            latest_readings(events, self.roads)
            .writeStream.outputMode("complete")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def current(self) -> DataFrame:
        """The state of every road after the last complete batch; before the first, all are silent."""
        columns = ["road_id", "last_seen", "speed_kmh", "status"]
        if not exists(self.spark, f"{self.root}/roads"):
            unheard = self.spark.createDataFrame([], "road_id string, last_seen timestamp, speed_kmh double")
            return road_status(unheard, self.roads).select(*columns)
        batches = self.spark.read.parquet(f"{self.root}/roads")
        last = batches.agg(F.max("batch")).first()[0]
        return batches.where(F.col("batch") == last).select(*columns)
