"""Declared schemas of every table the jobs read or write; nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One reading after renaming from the feed keys, values as the feeds sent them.
EVENT = _struct(
    ("event_id", StringType()),
    ("source", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("road_id", StringType()),
    ("ts", StringType()),
    ("speed_kmh", DoubleType()),
    ("vehicle_count", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("ingest_ts", StringType()),
)
EVENT_COLUMNS = [f.name for f in EVENT.fields]

# One fetched HTTP response from a feed.
FEED_RESPONSE = _struct(
    ("response_id", LongType()),
    ("feed", StringType()),
    ("endpoint", StringType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# Road dimension: one point per road.
ROAD = _struct(
    ("road_id", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)
ROAD_COLUMNS = [f.name for f in ROAD.fields]

# Curated hourly figures per road.
HOURLY = _struct(
    ("road_id", StringType()),
    ("hour_ts", TimestampType()),
    ("avg_speed", DoubleType()),
    ("vehicle_count", LongType()),
    ("congestion_index", DoubleType()),
)
HOURLY_COLUMNS = [f.name for f in HOURLY.fields]

# Exported map documents.
MAP_DOCUMENT = _struct(
    ("doc_id", LongType()),
    ("exported_at", TimestampType()),
    ("body", StringType()),
)

# Requests to remove roads.
ROAD_RETIREMENT = _struct(
    ("road_id", StringType()),
    ("requested_at", TimestampType()),
)

# Canonical reading landed from a feed response, with its partition values.
LANDED_READING = _struct(
    ("response_id", LongType()),
    ("reading_idx", IntegerType()),
    *[(f.name, f.dataType) for f in EVENT.fields],
    ("dt", StringType()),
    ("hour", StringType()),
    ("region_key", StringType()),
)
LANDED_COLUMNS = [f.name for f in LANDED_READING.fields]

# Raw event table: canonical event plus string partition columns.
RAW_EVENT = _struct(
    *[(f.name, f.dataType) for f in EVENT.fields],
    ("dt", StringType()),
    ("hour", StringType()),
    ("region_key", StringType()),
)

# One recorded answer of a feed endpoint.
FEED_RECORDING = _struct(
    ("response_id", LongType()),
    ("feed", StringType()),
    ("endpoint", StringType()),
    ("attempt", IntegerType()),
    ("fetched_at", TimestampType()),
    ("connect_ms", IntegerType()),
    ("read_ms", IntegerType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# One row per event with typed times.
EVENT_HISTORY = _struct(
    ("event_id", StringType()),
    ("source", StringType()),
    ("city", StringType()),
    ("region_key", StringType()),
    ("road_id", StringType()),
    ("event_time", TimestampType()),
    ("speed_kmh", DoubleType()),
    ("vehicle_count", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("ingest_time", TimestampType()),
    ("dt", StringType()),
)

# Event rows of the relational database.
EVENT_DB = _struct(
    ("road_id", StringType()),
    ("ts", StringType()),
    ("speed_kmh", DoubleType()),
    ("vehicle_count", IntegerType()),
)

TABLE_SCHEMAS = {
    "road_events": EVENT,
    "feed_responses": FEED_RESPONSE,
    "feed_recordings": FEED_RECORDING,
    "roads": ROAD,
    "road_updates": ROAD,
    "hourly_stats": HOURLY,
    "map_documents": MAP_DOCUMENT,
    "road_retirements": ROAD_RETIREMENT,
}
