"""An hourly table kept up to date by one run per day of arrivals.

Everything lies under one folder that the caller names, and a run adds to it:

- ``events/run_date=<date>``: the events that the run took, each id once ever
- ``hours/run_date=<date>``: what they add to the sums of their road-hours
- ``log/run_date=<date>``: what the run did

A folder gets its name once it is complete, and what it holds follows from the
events and from earlier runs alone. So a run may stop anywhere and start again,
or be repeated, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.measures import congestion_index
from roadstats.operators.history import earliest_deliveries
from roadstats.schemas import HOURLY_COLUMNS
from roadstats.session import fresh_dir
from roadstats.sources.staged import exists, write_once
from roadstats.sources.tables import read_events

RUN = "run_date"
EVENTS = f"event_id string, road_id string, hour_ts timestamp, speed_kmh double, vehicle_count int, {RUN} string"
HOURS = f"road_id string, hour_ts timestamp, speed_sum double, speeds long, vehicles long, {RUN} string"
LOG = f"{RUN} string, new_events long, new_hours long, updated_hours long, stored_hours long"


class DailyRefresh:
    """The hourly table and the log of its runs, both under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def run(self, arrived: DataFrame, run_date: str) -> None:
        """Add the events that arrived on ``run_date``; runs go in the order of their dates.

        ``arrived`` has all deliveries of that date. Those of events that an
        earlier run took, and those without a usable time, add nothing.
        """
        if exists(self.spark, f"{self.root}/log/{RUN}={run_date}"):
            return
        earlier = F.col(RUN) < run_date
        taken_before = self._stored("events", EVENTS).where(earlier).select(F.col("event_id").alias("_id"))
        events = earliest_deliveries(arrived).withColumn("hour_ts", tp.hour_start("event_time"))
        new = events.join(taken_before, F.col("event_id").eqNullSafe(F.col("_id")), "left_anti")
        write_once(
            new.select("event_id", "road_id", "hour_ts", "speed_kmh", "vehicle_count"), f"{self.root}/events/{RUN}={run_date}"
        )
        taken = self._stored("events", EVENTS).where(F.col(RUN) == run_date)
        sums = taken.groupBy("road_id", "hour_ts").agg(
            F.sum("speed_kmh").alias("speed_sum"),
            F.count("speed_kmh").alias("speeds"),
            F.sum(F.coalesce(F.col("vehicle_count").cast("long"), F.lit(0))).alias("vehicles"),
            F.count(F.lit(1)).alias("events"),
        )
        write_once(sums, f"{self.root}/hours/{RUN}={run_date}")
        write_once(self._logged(run_date), f"{self.root}/log/{RUN}={run_date}")

    def _logged(self, run_date: str) -> DataFrame:
        """The log row of a run; none when it took no event."""
        hours = self._stored("hours", f"{HOURS}, events long")
        added = hours.where(F.col(RUN) == run_date)
        before = hours.where(F.col(RUN) < run_date).select(F.col("road_id").alias("_r"), F.col("hour_ts").alias("_h")).distinct()
        known = added.join(before, F.col("road_id").eqNullSafe(F.col("_r")) & (F.col("hour_ts") == F.col("_h")), "left")
        counts = known.agg(
            F.sum("events").alias("new_events"),
            F.count_if(F.col("_h").isNull()).alias("new_hours"),
            F.count_if(F.col("_h").isNotNull()).alias("updated_hours"),
        ).where("new_events > 0")
        stored = self._stored("log", LOG).where(F.col(RUN) < run_date).agg(F.coalesce(F.sum("new_hours"), F.lit(0)).alias("_before"))
        return counts.join(F.broadcast(stored)).select(
            "new_events", "new_hours", "updated_hours", (F.col("_before") + F.col("new_hours")).alias("stored_hours")
        )

    def catch_up(self, events: DataFrame) -> None:
        """Run every date on which some of ``events`` arrived, in order.

        Events without a readable time of their own or of their arrival go to
        ``<root>/quarantine``.
        """
        arrival = tp.parse_instant("ingest_ts")
        usable = tp.parse_instant("ts").isNotNull() & arrival.isNotNull()
        events.where(~usable).write.mode("overwrite").parquet(f"{self.root}/quarantine")
        arrivals = fresh_dir(self.spark, "arrivals")
        by_date = events.where(usable).withColumn("arrived", tp.utc_dt(arrival))
        by_date.hint("rebalance", "arrived").write.partitionBy("arrived").parquet(arrivals)
        stored = self.spark.read.schema(by_date.schema).parquet(arrivals)
        dates = [r.arrived for r in stored.select("arrived").distinct().orderBy("arrived").collect()]  # one row per date
        for run_date in dates:
            self.run(stored.where(F.col("arrived") == run_date), run_date)

    def hourly(self) -> DataFrame:
        """The stored hourly table: one row per road and UTC hour of all events taken so far."""
        sums = self._stored("hours", HOURS).groupBy("road_id", "hour_ts").agg(
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"), F.sum("vehicles").alias("vehicle_count")
        )
        return sums.withColumn("congestion_index", congestion_index("vehicle_count", "avg_speed")).select(*HOURLY_COLUMNS)

    def log(self) -> DataFrame:
        """One row per run that took events."""
        return self._stored("log", LOG)


def run_daily_refresh_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the days that the hourly table under ``root`` lacks and return the log of all runs."""
    job = DailyRefresh(spark, root or fresh_dir(spark, "daily-refresh"))
    job.catch_up(read_events(spark, data_dir))
    return job.log()
