"""Landing, catalog, database and map-export jobs.

The ``run_*`` functions take ``(spark, data_dir)``, run the job against fresh
folders and tables under the session's shared folder (``spark.checkpoint.dir``
on a cluster) or a process-local database, and return the job's result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.checks import code_list
from roadstats.functions.text import region_key
from roadstats.operators import feeds, geo, quality, reports, roads
from roadstats.operators.rollup import hourly_rollup
from roadstats.schemas import (
    EVENT_COLUMNS,
    HOURLY,
    HOURLY_COLUMNS,
    LANDED_COLUMNS,
    LANDED_READING,
    RAW_EVENT,
    ROAD,
)
from roadstats.session import fresh_dir
from roadstats.sources import geojson_sink, jdbc, raw_store
from roadstats.sources.staged import replace_table
from roadstats.sources.tables import read_events, read_feed_responses, read_hourly, read_roads

RAW_TABLE = "raw_events"
ROADS_TABLE = "roads"
HOURLY_TABLE = "hourly_stats"


def table_name(prefix: str) -> str:
    """A name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ------------------------------------------------------------------ catalog


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, root: str) -> None:
    """Create the raw event, road and hourly tables if they are absent.

    The raw table is JSON text partitioned by dt, hour and region_key; the
    road and hourly tables are Parquet. Constraints that file tables cannot
    enforce are checked by the quality operators instead.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    raw_store.register_partitioned_table(
        spark, f"{database}.{RAW_TABLE}", f"{root}/{RAW_TABLE}", RAW_EVENT, raw_store.RAW_PARTITIONS
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{ROADS_TABLE} ({_ddl(ROAD)}) USING parquet "
        f"LOCATION '{root}/{ROADS_TABLE}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{HOURLY_TABLE} ({_ddl(HOURLY)}) USING parquet "
        f"LOCATION '{root}/{HOURLY_TABLE}'"
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Columns of every table in ``database`` with type and partition flag."""
    rows = [
        (table.name, column.name, column.dataType, bool(column.isPartition))
        for table in spark.catalog.listTables(database)
        for column in spark.catalog.listColumns(f"{database}.{table.name}")
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean"
    )


def run_catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, seed roads and hourly figures from ``data_dir``, describe the result."""
    database = table_name("roadstats")
    root = fresh_dir(spark, "catalog")
    create_tables(spark, database, root)
    read_roads(spark, data_dir).write.insertInto(f"{database}.{ROADS_TABLE}")
    read_hourly(spark, data_dir).write.insertInto(f"{database}.{HOURLY_TABLE}")
    counts = {
        t: spark.table(f"{database}.{t}").count() for t in (RAW_TABLE, ROADS_TABLE, HOURLY_TABLE)
    }
    described = describe_tables(spark, database)
    count_rows = spark.createDataFrame(list(counts.items()), "table_name string, table_rows long")
    return described.join(count_rows, "table_name", "left")


# ------------------------------------------------------------- raw landing


def land_raw_events(spark: SparkSession, events: DataFrame, root: str, table: str) -> DataFrame:
    """Land events as the raw JSON table; quarantine rows with an unparseable ``ts``.

    Rows are written once per occurrence under dt/hour/region_key folders,
    the folder is registered as an external table if absent, and the folders
    written to become visible in it.
    """
    root = root.rstrip("/")
    event_time = tp.parse_instant("ts")
    keyed = events.select(
        *EVENT_COLUMNS,
        tp.utc_dt(event_time).alias("dt"),
        tp.utc_hour_text(event_time).alias("hour"),
        region_key("region").alias("region_key"),
    )
    # Two passes over the source rather than a persisted copy of every event:
    # the quarantine is a small filter, and re-reading columnar input costs
    # less than materialising the whole input on executor disks.
    keyed.where(F.col("dt").isNull()).select(*EVENT_COLUMNS).write.mode("append").json(
        f"{root}/quarantine/unparseable_ts"
    )
    landed = keyed.where(F.col("dt").isNotNull())
    raw_store.write_partitioned_json(landed, f"{root}/{RAW_TABLE}")
    raw_store.register_partitioned_table(spark, table, f"{root}/{RAW_TABLE}")
    raw_store.add_partitions(spark, table, landed)
    return spark.table(table)


def run_raw_events_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the events and report landed rows per partition.

    The table is registered and refreshed by the landing; the counts read the
    same folder by path, which lists it in one recursive pass instead of one
    catalog lookup per partition.
    """
    root = fresh_dir(spark, "raw-landing")
    land_raw_events(spark, read_events(spark, data_dir), root, table_name(RAW_TABLE))
    landed = raw_store.read_raw(spark, f"{root.rstrip('/')}/{RAW_TABLE}")
    return landed.groupBy("dt", "hour", "region_key").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------ feed ingest


def ingest_feed_batch(
    spark: SparkSession, responses: DataFrame, root: str, table: str, only_new: bool = False
) -> DataFrame:
    """Land valid readings, quarantine everything else, register the table and the folders written to.

    With ``only_new``, rows that earlier runs have written under ``root`` are
    left out, so a run may be repeated, also after it stopped halfway.

    Responses are parsed and validated once (persisted), then split three
    ways: landed readings (JSON under dt/hour/region_key), quarantined
    readings with their error codes, and quarantined responses with their
    triage outcome.
    """
    root = root.rstrip("/")

    def new(rows: DataFrame, folder: str, *keys: str) -> DataFrame:
        return raw_store.not_stored(rows, f"{root}/{folder}", keys) if only_new else rows

    checked = feeds.validated_readings(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed = new(feeds.landed_from_checked(checked), "landed", "response_id", "reading_idx")
        raw_store.write_partitioned_json(landed, f"{root}/landed")
        new(feeds.quarantine_from_checked(checked), "quarantine/readings", "response_id", "reading_idx").write.mode(
            "append"
        ).json(f"{root}/quarantine/readings")
        new(feeds.quarantined_responses(responses), "quarantine/responses", "response_id").write.mode("append").json(
            f"{root}/quarantine/responses"
        )
        raw_store.register_partitioned_table(spark, table, f"{root}/landed", LANDED_READING)
        raw_store.add_partitions(spark, table, feeds.landed_from_checked(checked))
    finally:
        checked.unpersist()
    # The registered table and this scan read the same folder; one recursive
    # listing by path is cheaper than one catalog lookup per partition.
    return raw_store.read_raw(spark, f"{root}/landed", LANDED_READING).select(*LANDED_COLUMNS)


def run_feed_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "feed-ingest")
    return ingest_feed_batch(spark, read_feed_responses(spark, data_dir), root, table_name("landed"))


# -------------------------------------------------------------- database


def roundtrip_hourly_jdbc(
    spark: SparkSession, hourly: DataFrame, url: str, table: str, slices: int = 8, options: dict[str, str] | None = None
) -> DataFrame:
    """Replace the database table's rows with ``hourly`` and read them back in slices of hour_ts."""
    rows = jdbc.encode_for(hourly.select(*HOURLY_COLUMNS), url)
    jdbc.write_jdbc(rows, url, table, mode="overwrite", options=options)
    return jdbc.decode_as(jdbc.read_jdbc_sliced(spark, url, table, "hour_ts", slices, options), HOURLY)


def run_hourly_jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    url = jdbc.process_local_url(table_name("roadstats"))
    return roundtrip_hourly_jdbc(
        spark, hourly_rollup(read_events(spark, data_dir)), url, "TRAFFIC_HOURLY_STATS"
    )


def one_file_per_task(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of Parquet files with a task for each, however small they are."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    # A scan puts files together until their sizes and opening costs fill a partition.
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))
    return session.read.parquet(path)


def load_hourly_db(
    spark: SparkSession, hourly: DataFrame, url: str, table: str, batch_size: int = 5000, options: dict[str, str] | None = None
) -> int:
    """Clean stored rows and append them, committing at most ``batch_size`` rows at a time.

    The cleaned rows are written as files of at most ``batch_size`` rows, and
    each file is loaded by one task, which Spark commits as one transaction. So
    a repeated task loads nothing twice. Returns the number of rows loaded.
    """
    path = fresh_dir(spark, "hourly-load")
    quality.clean_hourly(hourly).write.option("maxRecordsPerFile", str(batch_size)).parquet(path)
    staged = one_file_per_task(spark, path)
    jdbc.write_jdbc(jdbc.encode_for(staged, url), url, table, batch_size=batch_size, options=options)
    return staged.count()


def run_hourly_db_load(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    db_table: str = "TRAFFIC_HOURLY_STATS",
    db_options: dict[str, str] | None = None,
) -> DataFrame:
    """Load the stored hourly figures into the table at ``url``, or into a new process-local database."""
    url = url or jdbc.process_local_url(table_name("roadstats"))
    load_hourly_db(spark, read_hourly(spark, data_dir), url, db_table, options=db_options)
    return jdbc.decode_as(jdbc.read_jdbc_sliced(spark, url, db_table, "hour_ts", options=db_options), HOURLY)


# --------------------------------------------------------- refresh job


@dataclass
class RefreshResult:
    written: DataFrame
    rejects: DataFrame
    speed_by_hour: DataFrame
    top_congested: DataFrame
    day_type: DataFrame


def refresh_checks(candidates: DataFrame, known_roads: DataFrame) -> DataFrame:
    """Rollup rows with the reasons they may not enter the curated table."""
    known = known_roads.select("road_id").distinct().withColumn("_known", F.lit(True))
    joined = candidates.join(known, "road_id", "left")
    c = F.col
    checks = [
        (c("road_id").isNull(), "null:road_id"),
        (c("hour_ts").isNull(), "null:hour_ts"),
        (c("avg_speed").isNull(), "null:avg_speed"),
        (c("congestion_index").isNull(), "null:congestion_index"),
        (F.isnan("avg_speed"), "nan:avg_speed"),
        (F.isnan("congestion_index"), "nan:congestion_index"),
        (c("avg_speed") < 0, "negative:avg_speed"),
        (c("congestion_index") < 0, "negative:congestion_index"),
        (c("vehicle_count") < 0, "negative:vehicle_count"),
        (F.char_length("road_id") > quality.ROAD_ID_MAX_LENGTH, "length:road_id"),
        (c("road_id").isNotNull() & c("_known").isNull(), "unknown:road_id"),
    ]
    return joined.select(*HOURLY_COLUMNS, code_list(checks).alias("reasons"))


def replace_curated(
    spark: SparkSession, candidates: DataFrame, known_roads: DataFrame, table: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``table`` by the candidates that pass all checks; returns it and the rejects with reasons."""
    checked = refresh_checks(candidates, known_roads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        curated = replace_table(
            spark, checked.where(F.size("reasons") == 0).select(*HOURLY_COLUMNS), table, root
        )
        rejects_path = f"{root}/rejects/{uuid.uuid4().hex[:8]}"
        checked.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(rejects_path)
    finally:
        checked.unpersist()
    return curated, spark.read.parquet(rejects_path)


def refresh_hourly(
    spark: SparkSession,
    events: DataFrame,
    known_roads: DataFrame,
    database: str,
    root: str,
    url: str,
    db_table: str,
    db_options: dict[str, str] | None = None,
) -> RefreshResult:
    """Recompute the curated hourly table, replace both sinks, then run the curated reports.

    The rollup is computed once, checked, and written as the next Parquet
    version of the curated table; the database table is then replaced from
    that written version, so both sinks hold the same rows, and the reports
    read exactly those rows. A failing step raises and stops the job.
    """
    create_tables(spark, database, root)
    curated, rejects = replace_curated(
        spark, hourly_rollup(events), known_roads, f"{database}.{HOURLY_TABLE}", root
    )
    jdbc.write_jdbc(jdbc.encode_for(curated, url), url, db_table, mode="overwrite", options=db_options)

    def reported(name: str, report: DataFrame) -> DataFrame:
        path = f"{root}/reports/{name}-{uuid.uuid4().hex[:8]}"
        report.coalesce(1).write.parquet(path)
        return spark.read.schema(report.schema).parquet(path)

    return RefreshResult(
        written=curated,
        rejects=rejects,
        speed_by_hour=reported("speed_by_hour", reports.speed_by_hour_curated(curated)),
        top_congested=reported("top_congested", reports.top_congested_roads(curated)),
        day_type=reported("day_type", reports.day_type_curated(curated)),
    )


def run_hourly_refresh_job(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    root: str | None = None,
    url: str | None = None,
    db_table: str = "TRAFFIC_HOURLY_STATS",
    db_options: dict[str, str] | None = None,
) -> DataFrame:
    """Refresh the hourly table of ``database``, whose files lie under ``root``, and the table at ``url``.

    What is not given is made anew for this run.
    """
    result = refresh_hourly(
        spark,
        read_events(spark, data_dir),
        read_roads(spark, data_dir),
        database or table_name("roadstats"),
        root or fresh_dir(spark, "hourly-refresh"),
        url or jdbc.process_local_url(table_name("roadstats")),
        db_table,
        db_options,
    )
    return result.written.select(*HOURLY_COLUMNS)


# -------------------------------------------------------------- map export


def export_road_map(spark: SparkSession, hourly: DataFrame, known_roads: DataFrame, path: str) -> DataFrame:
    """Summarise the hourly figures per road and publish them as the map ``path``."""
    return geojson_sink.publish_map(geo.geojson_features(roads.road_summary(hourly, known_roads)), path)


def run_road_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'road-map')}/roads.geojson"
    return export_road_map(spark, read_hourly(spark, data_dir), read_roads(spark, data_dir), path)
