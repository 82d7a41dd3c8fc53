"""Traffic analytics built on the rollup and on raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.functions.measures import CONGESTION_THRESHOLD_KMH, is_congested, is_usable_speed
from roadstats.operators.events import RAW_EVENTS_SQL, drop_unparsed, parsed_rows, with_event_time
from roadstats.operators.rollup import known_road_rollup


def daily_top_congested_roads(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k roads with the highest mean hourly congestion index.

    NaN ranks above every number; ties go by road id. The ranking window is
    partitioned by day, so each window task holds one day's roads only.
    """
    daily = (
        known_road_rollup(events)
        .groupBy(tp.utc_dt("hour_ts").alias("dt"), "road_id")
        .agg(F.avg("congestion_index").alias("avg_congestion"))
        .where(F.col("avg_congestion").isNotNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("dt").orderBy(F.desc("avg_congestion"), F.asc("road_id"))
    )
    return (
        daily.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("dt", F.col("rank").cast("int"), "road_id", "avg_congestion")
    )


def _usable(events: DataFrame, *extra: str) -> DataFrame:
    """Rows with a road and a usable speed, with ``event_time`` (null when unparseable)."""
    cols = ["road_id", "ts", "speed_kmh", *extra]
    return with_event_time(
        events.select(*dict.fromkeys(cols)).where(
            F.col("road_id").isNotNull() & is_usable_speed("speed_kmh")
        )
    )


def road_peak_hours(events: DataFrame) -> DataFrame:
    """Per road: the UTC hour of day with the lowest mean speed, that speed, and the best hourly mean."""
    by_hour = drop_unparsed(
        _usable(events)
        .groupBy("road_id", tp.utc_hour("event_time").alias("hod"))
        .agg(F.avg("speed_kmh").alias("speed"), parsed_rows())
    )
    return by_hour.groupBy("road_id").agg(
        F.min(F.struct("speed", "hod")).alias("peak"),
        F.max("speed").alias("free_speed"),
    ).select(
        "road_id",
        F.col("peak.hod").alias("peak_hour"),
        F.col("peak.speed").alias("peak_speed"),
        "free_speed",
    )


def weekly_speed_change(
    events: DataFrame,
    prev_start: str = "2026-03-16 00:00",
    prev_end: str = "2026-03-22 23:00",
    curr_start: str = "2026-03-23 00:00",
    curr_end: str = "2026-03-29 23:00",
) -> DataFrame:
    """Per road, mean hourly speed in one week against the week before."""
    hours = known_road_rollup(events).where(is_usable_speed("avg_speed"))
    h = F.col("hour_ts")
    prev = h.between(tp.hour_literal(prev_start), tp.hour_literal(prev_end))
    curr = h.between(tp.hour_literal(curr_start), tp.hour_literal(curr_end))
    return (
        hours.where(prev | curr)
        .groupBy("road_id")
        .agg(
            F.avg(F.when(prev, F.col("avg_speed"))).alias("prev_speed"),
            F.avg(F.when(curr, F.col("avg_speed"))).alias("curr_speed"),
        )
        .where(F.col("prev_speed").isNotNull() & F.col("curr_speed").isNotNull())
        .withColumn("change", F.col("curr_speed") - F.col("prev_speed"))
    )


def source_speed_agreement(events: DataFrame) -> DataFrame:
    """API against sensor mean speed per road and hour where both reported."""
    raw = _usable(events, "source").where(F.col("source").isin("api", "sensor"))
    return (
        drop_unparsed(
            raw.groupBy("road_id", tp.hour_start("event_time").alias("hour_ts")).agg(
                F.avg(F.when(F.col("source") == "api", F.col("speed_kmh"))).alias("api_speed"),
                F.avg(F.when(F.col("source") == "sensor", F.col("speed_kmh"))).alias("sensor_speed"),
                parsed_rows(),
            )
        )
        .where(F.col("api_speed").isNotNull() & F.col("sensor_speed").isNotNull())
        .withColumn("diff", F.col("api_speed") - F.col("sensor_speed"))
    )


def _delays(events: DataFrame) -> DataFrame:
    event_time = tp.parse_instant("ts")
    ingest_time = tp.parse_instant("ingest_ts")
    delay = (F.unix_micros(ingest_time) - F.unix_micros(event_time)) / F.lit(1_000_000.0)
    return events.select("source", delay.alias("delay")).where(F.col("delay").isNotNull())


def ingest_latency_by_source(events: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Delivery delay per source: count, lower median, late events and worst delay.

    There are few sources, so no source is gathered in one task. Counts per
    minute of delay tell which minute holds the median, and only the delays of
    that minute are then put in order.
    """
    c = F.col
    counts = _delays(events).groupBy("source", "delay").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("minute", F.floor(c("delay") / 60))
    minutes = counts.groupBy("source", "minute").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(c("delay") >= late_after_s, c("n")).otherwise(0)).alias("late"),
        F.max("delay").alias("worst"),
    )
    source = Window.partitionBy("source")
    up_to = source.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    totals = minutes.select(
        c("source").alias("_source"),
        c("minute").alias("_minute"),
        (F.sum("n").over(up_to) - c("n")).alias("_before"),
        c("n").alias("_n"),
        F.sum("n").over(source).alias("events"),
        F.sum("late").over(source).alias("late_events"),
        F.max("worst").over(source).alias("max_delay"),
    ).withColumn("_rank", F.ceil(c("events") / 2))
    middle = totals.where((c("_before") < c("_rank")) & (c("_rank") <= c("_before") + c("_n")))
    inside = Window.partitionBy("source").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(middle, c("source").eqNullSafe(c("_source")) & (c("minute") == c("_minute")))
        .withColumn("_reached", c("_before") + F.sum("n").over(inside))
        .where(c("_reached") >= c("_rank"))
        .groupBy("source", "events", "late_events", "max_delay")
        .agg(F.min("delay").alias("median_delay"))
        .select("source", "events", "median_delay", "late_events", "max_delay")
    )


def late_arrival_hours(events: DataFrame, grace_hours: int = 1) -> DataFrame:
    """Road-hours that received an event after the hour closed plus the grace period."""
    event_time = tp.parse_instant("ts")
    ingest_time = tp.parse_instant("ingest_ts")
    rows = events.select(
        "road_id",
        tp.hour_start(event_time).alias("hour_ts"),
        ingest_time.alias("ingest_time"),
    ).where(
        F.col("road_id").isNotNull()
        & F.col("hour_ts").isNotNull()
        & F.col("ingest_time").isNotNull()
    )
    due = F.col("hour_ts") + F.make_dt_interval(hours=F.lit(1 + grace_hours))
    return (
        rows.groupBy("road_id", "hour_ts")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("ingest_time") >= due).alias("late_events"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("late_events") > 0)
    )


def congestion_episodes(
    events: DataFrame, threshold: float = CONGESTION_THRESHOLD_KMH
) -> DataFrame:
    """Maximal runs of consecutive congested hours per road.

    Only congested road-hours enter the window, and each road's window holds
    at most one row per calendar hour, however many events the road carries.
    Within a run, hour index minus row number is constant and names the run.
    """
    congested = known_road_rollup(events).where(is_congested("avg_speed", threshold))
    hour_index = (F.unix_micros("hour_ts") / F.lit(tp.MICROS_PER_HOUR)).cast("long")
    order = Window.partitionBy("road_id").orderBy("hour_ts")
    runs = congested.withColumn("run", hour_index - F.row_number().over(order))
    return runs.groupBy("road_id", "run").agg(
        F.min("hour_ts").alias("start_hour"),
        F.max("hour_ts").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.min("avg_speed").alias("min_speed"),
    ).drop("run")


def _lower_median(hist: DataFrame, keys: list[str], value: str, count: str, name: str) -> DataFrame:
    """Exact lower median per group from a (keys, value, count) histogram.

    The lower median is the value at position ceil(n / 2) in ascending order:
    the smallest value whose running count reaches it. The window runs over
    histogram rows, at most one per distinct value in a group.
    """
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    ranked = hist.withColumn("_cum", F.sum(count).over(running)).withColumn(
        "_n", F.sum(count).over(whole)
    )
    return (
        ranked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
        .groupBy(*keys)
        .agg(F.min(value).alias(name), F.first("_n").alias("n"))
    )


def speed_anomaly_flags(
    events: DataFrame, min_rows: int = 10, mad_factor: float = 5.0, floor_kmh: float = 10.0
) -> DataFrame:
    """Readings far from their road's usual speed at that hour of the week.

    Per road, ISO weekday and UTC hour: the lower median speed and the lower
    median absolute deviation (MAD). Groups with fewer than ``min_rows``
    readings are not judged. A reading is flagged when
    |speed - median| > max(mad_factor * mad, floor_kmh).

    Both medians are exact and come from a speed histogram per group, built
    with map-side aggregation: its size is bounded by the distinct speeds of
    a group, not by its row count, so a road carrying a large share of all
    events does not gather its rows in one task. The readings are then joined
    once with the per-group statistics.
    """
    keys = ["road_id", "dow", "hod"]
    rows = _usable(events, "event_id").select(
        "event_id", "road_id", "ts", "speed_kmh",
        tp.iso_weekday("event_time").alias("dow"),
        tp.utc_hour("event_time").alias("hod"),
    )
    hist = drop_unparsed(
        rows.groupBy(*keys, "speed_kmh").agg(F.count(F.lit(1)).alias("c"), parsed_rows("dow"))
    )
    medians = _lower_median(hist, keys, "speed_kmh", "c", "median_speed").where(
        F.col("n") >= min_rows
    )
    devs = (
        hist.join(medians.select(*keys, "median_speed"), keys, "inner")
        .groupBy(*keys, F.abs(F.col("speed_kmh") - F.col("median_speed")).alias("dev"))
        .agg(F.sum("c").alias("c"))
    )
    mads = _lower_median(devs, keys, "dev", "c", "mad").drop("n")
    stats = medians.join(mads, keys, "inner").drop("n")
    return (
        rows.join(stats, keys, "inner")
        .where(
            F.abs(F.col("speed_kmh") - F.col("median_speed"))
            > F.greatest(F.lit(mad_factor) * F.col("mad"), F.lit(floor_kmh))
        )
        .select("event_id", "road_id", "ts", "speed_kmh", "median_speed", "mad")
    )


# DuckDB statements of the analytics, used to cross-check the Spark plans.
_ROLLUP_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """, rollup AS (
  SELECT road_id, hour_ts, avg_speed, vehicle_count,
         vehicle_count / nullif(avg_speed + 1, 0) AS congestion_index
  FROM (SELECT road_id, hour_ts, avg(speed_kmh) AS avg_speed,
               CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicle_count
        FROM raw_events WHERE road_id IS NOT NULL GROUP BY road_id, hour_ts)
)"""
)
_USABLE_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """, usable AS (
  SELECT * FROM raw_events WHERE road_id IS NOT NULL AND speed_kmh IS NOT NULL AND NOT isnan(speed_kmh)
)"""
)

DAILY_TOP_CONGESTED_ROADS_SQL = (
    _ROLLUP_SQL
    + """, daily AS (
  SELECT strftime(hour_ts, '%Y-%m-%d') AS dt, road_id, avg(congestion_index) AS avg_congestion
  FROM rollup GROUP BY 1, 2 HAVING avg(congestion_index) IS NOT NULL
)
SELECT dt, CAST(rnk AS INTEGER) AS rank, road_id, avg_congestion FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY avg_congestion DESC, road_id ASC) AS rnk FROM daily
) WHERE rnk <= 10"""
)

ROAD_PEAK_HOURS_SQL = (
    _USABLE_SQL
    + """, h AS (SELECT road_id, hod, avg(speed_kmh) AS speed FROM usable GROUP BY road_id, hod)
SELECT road_id, first(hod ORDER BY speed, hod) AS peak_hour, min(speed) AS peak_speed,
       max(speed) AS free_speed
FROM h GROUP BY road_id"""
)

WEEKLY_SPEED_CHANGE_SQL = (
    _ROLLUP_SQL
    + """, w AS (
  SELECT road_id,
    avg(avg_speed) FILTER (WHERE hour_ts BETWEEN TIMESTAMP '2026-03-16 00:00:00' AND TIMESTAMP '2026-03-22 23:00:00') AS prev_speed,
    avg(avg_speed) FILTER (WHERE hour_ts BETWEEN TIMESTAMP '2026-03-23 00:00:00' AND TIMESTAMP '2026-03-29 23:00:00') AS curr_speed
  FROM rollup WHERE avg_speed IS NOT NULL AND NOT isnan(avg_speed) GROUP BY road_id
)
SELECT road_id, prev_speed, curr_speed, curr_speed - prev_speed AS change FROM w
WHERE prev_speed IS NOT NULL AND curr_speed IS NOT NULL"""
)

SOURCE_SPEED_AGREEMENT_SQL = (
    _USABLE_SQL
    + """, s AS (
  SELECT road_id, hour_ts,
         avg(speed_kmh) FILTER (WHERE source = 'api') AS api_speed,
         avg(speed_kmh) FILTER (WHERE source = 'sensor') AS sensor_speed
  FROM usable GROUP BY road_id, hour_ts
)
SELECT road_id, hour_ts, api_speed, sensor_speed, api_speed - sensor_speed AS diff FROM s
WHERE api_speed IS NOT NULL AND sensor_speed IS NOT NULL"""
)

INGEST_LATENCY_BY_SOURCE_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """, d AS (SELECT source, (ingest_us - us) / 1e6 AS delay FROM raw_events WHERE ingest_us IS NOT NULL)
SELECT source, count(*) AS events, quantile_disc(delay, 0.5) AS median_delay,
       count(*) FILTER (WHERE delay >= 3600) AS late_events, max(delay) AS max_delay
FROM d GROUP BY source"""
)

LATE_ARRIVAL_HOURS_SQL = (
    "WITH "
    + RAW_EVENTS_SQL
    + """SELECT road_id, hour_ts, count(*) AS events,
       count(*) FILTER (WHERE ingest_us >= epoch_us(hour_ts) + 7200000000) AS late_events,
       make_timestamp(max(ingest_us)) AS last_ingest
FROM raw_events WHERE road_id IS NOT NULL AND ingest_us IS NOT NULL
GROUP BY road_id, hour_ts HAVING count(*) FILTER (WHERE ingest_us >= epoch_us(hour_ts) + 7200000000) > 0"""
)

CONGESTION_EPISODES_SQL = (
    _ROLLUP_SQL
    + """, c AS (
  SELECT road_id, hour_ts, avg_speed,
         epoch_us(hour_ts) // 3600000000 - row_number() OVER (PARTITION BY road_id ORDER BY hour_ts) AS run
  FROM rollup WHERE avg_speed < 20 AND NOT isnan(avg_speed)
)
SELECT road_id, min(hour_ts) AS start_hour, max(hour_ts) AS end_hour, CAST(count(*) AS INTEGER) AS hours,
       min(avg_speed) AS min_speed
FROM c GROUP BY road_id, run"""
)

SPEED_ANOMALY_FLAGS_SQL = (
    _USABLE_SQL
    + """, m AS (
  SELECT road_id, dow, hod, quantile_disc(speed_kmh, 0.5) AS median_speed
  FROM usable GROUP BY road_id, dow, hod HAVING count(*) >= 10
), j AS (
  SELECT u.event_id, u.road_id, u.ts, u.speed_kmh, u.dow, u.hod, m.median_speed,
         abs(u.speed_kmh - m.median_speed) AS dev
  FROM usable u JOIN m USING (road_id, dow, hod)
), d AS (
  SELECT road_id, dow, hod, quantile_disc(dev, 0.5) AS mad FROM j GROUP BY road_id, dow, hod
)
SELECT j.event_id, j.road_id, j.ts, j.speed_kmh, j.median_speed, d.mad
FROM j JOIN d USING (road_id, dow, hod) WHERE j.dev > greatest(5 * d.mad, 10)"""
)
