"""Maintenance jobs on the curated tables: backfill, late-event upsert, road seeding and removal.

Each job reads the current version of a catalog table, computes what changes
with a pure operator, writes it to a new folder and switches the table to it.
The hourly table is kept by date, so a job rewrites only the dates it touches
(``roadstats.sources.dated``); the road table is rewritten as a whole
(``roadstats.sources.staged``). Reruns over the same input give the same table.

The ``run_*`` functions take ``(spark, data_dir)``: they copy the stored
tables of ``data_dir`` into fresh catalog tables under the session's shared
folder, run the job there and return the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators import maintenance, roads
from roadstats.plans.reports import OVERLAP_END, OVERLAP_START
from roadstats.schemas import HOURLY_COLUMNS, ROAD_COLUMNS
from roadstats.session import fresh_dir
from roadstats.sources.dated import (
    DATE,
    date_key,
    dates_between,
    replace_dates,
    stage_dates,
    switch_dates,
)
from roadstats.sources.staged import replace_table, switch_table, write_version
from roadstats.sources.tables import (
    read_events,
    read_hourly,
    read_road_retirements,
    read_road_updates,
    read_roads,
)

# Hours whose events arrived at or after this instant are recomputed by the upsert.
LATE_EVENT_CUTOFF = "2026-03-20 00:00"


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def backfill_hour_range(
    spark: SparkSession, table: str, events: DataFrame, start: str, end: str, root: str
) -> DataFrame:
    """Replace every road's stored rows in [start, end] with a fresh rollup, as one switch."""
    dates = dates_between(start, end)
    stored = spark.table(table).where(F.col(DATE).isin(dates))
    return replace_dates(spark, table, maintenance.replace_hour_range(stored, events, start, end), root, dates)


def upsert_late_events(
    spark: SparkSession, table: str, events: DataFrame, cutoff: str, root: str
) -> DataFrame:
    """Replace stored rows of road-hours touched by events ingested since ``cutoff``."""
    path = write_version(maintenance.touched_keys(events, cutoff), root, f"{table}_touched")
    touched = spark.read.parquet(path)
    dates = [r[DATE] for r in touched.select(date_key()).distinct().collect()]  # one row per date
    stored = spark.table(table).where(F.col(DATE).isin(dates))
    return replace_dates(spark, table, maintenance.upsert_late_events(stored, events, touched), root, dates)


def retire_roads(
    spark: SparkSession, roads_table: str, hourly_table: str, retirements: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Remove retired roads and all their hourly rows; both rewrites are staged before either switch.

    Only dates that hold rows of a retired road are rewritten. The tables are
    switched one after the other, so for a moment readers may see hourly rows
    of roads that are gone.
    """
    known, hourly = spark.table(roads_table), spark.table(hourly_table)
    retired = roads.retired_road_ids(known, retirements)
    touched = hourly.join(retired, "road_id", "left_semi").select(DATE).distinct()
    dates = [r[DATE] for r in touched.collect()]  # one row per date
    kept_roads, kept_hourly = roads.delete_roads(known, hourly.where(F.col(DATE).isin(dates)), retirements)
    roads_path = write_version(kept_roads, root, roads_table)
    hourly_path = stage_dates(spark, hourly_table, kept_hourly, root, dates)
    switch_table(spark, roads_table, roads_path)
    return spark.table(roads_table), switch_dates(spark, hourly_table, hourly_path)


def seed_roads(spark: SparkSession, roads_table: str, incoming: DataFrame, root: str) -> DataFrame:
    """Append roads whose id is new; existing roads never change. Returns the appended rows."""
    new_rows_path = write_version(
        roads.insert_missing(spark.table(roads_table), incoming), root, f"{roads_table}_appended"
    )
    appended = spark.read.parquet(new_rows_path)
    replace_table(spark, spark.table(roads_table).unionByName(appended), roads_table, root)
    return appended


def stage_copy(spark: SparkSession, df: DataFrame, prefix: str, root: str) -> str:
    """Copy ``df`` into a new catalog table and return its name."""
    table = _name(prefix)
    replace_table(spark, df, table, root)
    return table


def stage_hourly_copy(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Copy hourly figures into a new table kept by date and return its name."""
    table = _name("hourly_stats")
    replace_dates(spark, table, df, root)
    return table


def run_hour_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "hour-range-backfill")
    table = stage_hourly_copy(spark, read_hourly(spark, data_dir), root)
    return backfill_hour_range(
        spark, table, read_events(spark, data_dir), OVERLAP_START, OVERLAP_END, root
    ).select(*HOURLY_COLUMNS)


def run_hourly_upsert_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "hourly-upsert")
    table = stage_hourly_copy(spark, read_hourly(spark, data_dir), root)
    return upsert_late_events(
        spark, table, read_events(spark, data_dir), LATE_EVENT_CUTOFF, root
    ).select(*HOURLY_COLUMNS)


def run_road_deletion_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "road-deletion")
    roads_table = stage_copy(spark, read_roads(spark, data_dir), "roads", root)
    hourly_table = stage_hourly_copy(spark, read_hourly(spark, data_dir), root)
    _, hourly = retire_roads(
        spark, roads_table, hourly_table, read_road_retirements(spark, data_dir), root
    )
    return hourly.select(*HOURLY_COLUMNS)


def run_seed_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "seed-roads")
    roads_table = stage_copy(spark, read_roads(spark, data_dir), "roads", root)
    return seed_roads(spark, roads_table, read_road_updates(spark, data_dir), root).select(
        *ROAD_COLUMNS
    )


def run_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.hourly_reconciliation(
        read_hourly(spark, data_dir), read_events(spark, data_dir), OVERLAP_START, OVERLAP_END
    )
