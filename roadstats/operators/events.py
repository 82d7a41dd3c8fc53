"""Views of road events with parsed event time and partition keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.text import region_key


def with_event_time(events: DataFrame, column: str = "ts", name: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant of ``column`` (null when unparseable)."""
    return events.withColumn(name, tp.parse_instant(column))


def partition_keys(events: DataFrame) -> DataFrame:
    """Raw-table partition values for every event, repeats kept.

    ``dt`` is the UTC date (yyyy-MM-dd) and ``hour`` the two-digit UTC hour of
    the parsed event time, both null when ``ts`` is unparseable; ``region_key``
    is the tidy region.
    """
    parsed = with_event_time(events.select("event_id", "ts", "region"))
    return parsed.select(
        "event_id",
        "ts",
        "region",
        tp.utc_dt("event_time").alias("dt"),
        tp.utc_hour_text("event_time").alias("hour"),
        region_key("region").alias("region_key"),
    )


def keyed_events(events: DataFrame) -> DataFrame:
    """Events with ``event_time`` and raw partition values, unparseable rows kept.

    Aggregations group on these keys and drop the null-time group afterwards
    (``dt``, ``hour`` and ``event_time`` are null exactly when ``ts`` is
    unparseable), which parses each row once instead of once for a filter
    and again for the keys.
    """
    parsed = with_event_time(events)
    return parsed.withColumns(
        {
            "dt": tp.utc_dt("event_time"),
            "hour": tp.utc_hour_text("event_time"),
            "region_key": region_key("region"),
        }
    )


def parsed_rows(key: str = "event_time") -> Column:
    """Aggregate: rows of the group whose parse-derived ``key`` is not null.

    Filtering ``parsed_rows(...) > 0`` after an aggregation drops the group of
    unparseable rows. A filter on the grouping key itself would be pushed
    below the aggregate by the optimizer and parse every row a second time;
    a filter on an aggregate result stays above it.
    """
    return F.count(key).alias(PARSED)


PARSED = "_parsed_rows"


def drop_unparsed(df: DataFrame) -> DataFrame:
    return df.where(F.col(PARSED) > 0).drop(PARSED)


def raw_view(events: DataFrame) -> DataFrame:
    """Events as the raw table holds them.

    Rows with an unparseable ``ts`` are left out, as ingest quarantines them;
    ``event_time`` plus the partition values ``dt``, ``hour`` and
    ``region_key`` are added.
    """
    parsed = with_event_time(events).where(F.col("event_time").isNotNull())
    return parsed.withColumns(
        {
            "dt": tp.utc_dt("event_time"),
            "hour": tp.utc_hour_text("event_time"),
            "region_key": region_key("region"),
        }
    )


# DuckDB forms of the event-time parse and the raw-event view, for
# cross-checking the Spark plans: the same ISO-8601 grammar, rewritten to carry
# an explicit zone, parsed to epoch microseconds and split into UTC fields.
def instant_us_sql(col: str) -> str:
    """DuckDB expression: epoch microseconds of ISO-8601 text, null when unparseable."""
    return rf"""epoch_us(CASE WHEN regexp_full_match({col}, '\d{{4}}(-\d{{2}}(-\d{{2}}([T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?)?)?)?')
      THEN try_cast(
        (CASE length(regexp_extract({col}, '^(\d{{4}}(-\d{{2}}(-\d{{2}})?)?)', 1))
           WHEN 4 THEN {col}[1:4] || '-01-01' WHEN 7 THEN {col}[1:7] || '-01' ELSE {col}[1:10] END)
        || 'T' || coalesce(nullif(regexp_extract({col}, '[T ](\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?)', 1), ''), '00:00:00')
        || coalesce(nullif(regexp_extract({col}, '\d(Z|[+-]\d{{2}}:\d{{2}})$', 1), ''), 'Z')
        AS TIMESTAMPTZ) END)"""


_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]"
REGION_KEY_SQL = (
    rf"nullif(lower(replace(regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g'), 'İ', 'i' || chr(775))), '')"
)

RAW_EVENTS_SQL = f"""
parsed_events AS (
  SELECT e.*, {instant_us_sql("ts")} AS us, {instant_us_sql("ingest_ts")} AS ingest_us
  FROM road_events e
),
raw_events AS (
  SELECT *,
    make_timestamp(us - (us % 3600000000)) AS hour_ts,
    strftime(make_timestamp(us), '%Y-%m-%d') AS dt,
    strftime(make_timestamp(us), '%H') AS hour,
    CAST(((us % 86400000000) // 3600000000) AS INTEGER) AS hod,
    isodow(make_timestamp(us)) AS dow,
    {REGION_KEY_SQL} AS region_key
  FROM parsed_events WHERE us IS NOT NULL
)
"""

PARTITION_KEYS_SQL = f"""
WITH parsed AS (
  SELECT event_id, ts, region, {instant_us_sql("ts")} AS us FROM road_events
)
SELECT event_id, ts, region,
       strftime(make_timestamp(us), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(us), '%H') AS hour,
       {REGION_KEY_SQL} AS region_key
FROM parsed
"""
