"""Scans of the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    A declared schema keeps column types fixed (no inference pass over the
    files) while Parquet still prunes columns and pushes filters to the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def roads_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A road dimension from literal (road_id, name, latitude, longitude) rows."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS["roads"])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_events")


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_stats")


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roads")


def read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def read_feed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_recordings")


def read_map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_documents")


def read_road_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_updates")


def read_road_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_retirements")
