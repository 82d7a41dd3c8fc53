"""Typed event history: one row per event id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.text import region_key
from roadstats.schemas import EVENT_COLUMNS, EVENT_HISTORY


def earliest_deliveries(events: DataFrame) -> DataFrame:
    """The earliest delivery of every event with a readable time, with its times as instants.

    Deliveries whose ingest time is unreadable count as latest. Ties go to the
    row that sorts first by its columns, so neither the order of the input nor
    exact repeats matter. Each task first keeps its own earliest row of an id,
    so an id delivered very often is not gathered in one place.
    """
    typed = events.select(
        *EVENT_COLUMNS, tp.parse_instant("ts").alias("event_time"), tp.parse_instant("ingest_ts").alias("ingest_time")
    ).where(F.col("event_time").isNotNull())
    earliest = Window.partitionBy("event_id").orderBy(
        F.asc_nulls_last("ingest_time"), *[F.asc_nulls_first(name) for name in EVENT_COLUMNS[1:]]
    )
    return typed.withColumn("_n", F.row_number().over(earliest)).where("_n = 1").drop("_n")


def event_history(events: DataFrame) -> DataFrame:
    """The earliest delivery of every event with a readable time, with typed columns."""
    return earliest_deliveries(events).withColumns(
        {"region_key": region_key("region"), "dt": tp.utc_dt("event_time")}
    ).select(*EVENT_HISTORY.fieldNames())
