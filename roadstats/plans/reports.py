"""Report and analytics jobs over the tables in a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
project's Parquet tables (``road_events.parquet``, ``hourly_stats.parquet``,
``roads.parquet`` ...), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.operators import (
    analytics,
    approx,
    feeds,
    geo,
    jams,
    matching,
    modeling,
    quality,
    reports,
    roads,
    rollup,
)
from roadstats.operators.events import partition_keys
from roadstats.session import fresh_dir
from roadstats.sources import feed_fetch
from roadstats.sources.staged import write_version
from roadstats.sources.tables import (
    read_events,
    read_feed_recordings,
    read_feed_responses,
    read_hourly,
    read_map_documents,
    read_road_updates,
    read_roads,
)

# Reporting period of the event tables, UTC, both ends included.
PERIOD_START = "2026-03-02 00:00"
PERIOD_END = "2026-03-29 23:00"
# Period that both stored hourly rows and events cover.
OVERLAP_START = "2026-03-02 00:00"
OVERLAP_END = "2026-03-15 23:00"
# First week of stored figures inside the event period.
FIRST_WEEK_START = "2026-03-02 00:00"
FIRST_WEEK_END = "2026-03-08 23:00"


# ------------------------------------------------------------- event reports


def run_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.hourly_rollup(read_events(spark, data_dir))


def run_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_keys(read_events(spark, data_dir))


def run_road_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.road_hour_speed(read_events(spark, data_dir))


def run_speed_by_hour_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.speed_by_hour_raw(read_events(spark, data_dir))


def run_congestion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.congestion_frequency(read_events(spark, data_dir))


def run_day_type_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_type_raw(read_events(spark, data_dir))


def run_weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_hour_profile(read_events(spark, data_dir))


def run_region_daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_daily_speed(read_events(spark, data_dir))


def run_region_congestion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_congestion_share(read_events(spark, data_dir))


def run_daily_top_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_top_congested_roads(read_events(spark, data_dir))


def run_road_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.road_peak_hours(read_events(spark, data_dir))


def run_weekly_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_speed_change(read_events(spark, data_dir))


def run_source_speed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.source_speed_agreement(read_events(spark, data_dir))


def run_ingest_latency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ingest_latency_by_source(read_events(spark, data_dir))


def run_late_arrival_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrival_hours(read_events(spark, data_dir))


def run_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.congestion_episodes(read_events(spark, data_dir))


def run_congestion_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    return jams.congestion_jams(rollup.hourly_rollup(read_events(spark, data_dir)), read_roads(spark, data_dir))


def run_speed_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_anomaly_flags(read_events(spark, data_dir))


def run_busiest_roads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.busiest_roads_approx(read_events(spark, data_dir))


def run_distinct_roads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_roads_approx(read_events(spark, data_dir))


def run_speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.speed_percentiles_approx(read_events(spark, data_dir))


def run_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_dedup(read_events(spark, data_dir))


def run_duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_report(read_events(spark, data_dir))


def run_check_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_event_rows(read_events(spark, data_dir))


def run_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.orphan_events(read_events(spark, data_dir), read_roads(spark, data_dir))


def run_silent_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.silent_roads(read_roads(spark, data_dir), read_events(spark, data_dir))


def run_missing_road_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.missing_road_hours(
        read_roads(spark, data_dir), read_events(spark, data_dir), PERIOD_START, PERIOD_END
    )


def run_road_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_hour_grid(read_roads(spark, data_dir), PERIOD_START, PERIOD_END)


# ----------------------------------------------------------- curated reports


def run_speed_by_hour_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.speed_by_hour_curated(read_hourly(spark, data_dir))


def run_top_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_congested_roads(read_hourly(spark, data_dir))


def run_day_type_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_type_curated(read_hourly(spark, data_dir))


def run_congested_road_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.congested_road_hours(read_hourly(spark, data_dir))


def run_hour_range_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_range_select(read_hourly(spark, data_dir), FIRST_WEEK_START, FIRST_WEEK_END)


def run_road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_summary(read_hourly(spark, data_dir), read_roads(spark, data_dir))


def run_road_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_stats_join(read_hourly(spark, data_dir), read_roads(spark, data_dir))


def run_orphan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.orphan_stats(read_hourly(spark, data_dir), read_roads(spark, data_dir))


def run_road_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_series(read_hourly(spark, data_dir), read_roads(spark, data_dir))


def run_check_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_hourly_rows(read_hourly(spark, data_dir))


def run_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_hourly(read_hourly(spark, data_dir))


def run_congestion_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.congestion_index_check(read_hourly(spark, data_dir))


def run_duplicate_road_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_road_hours(read_hourly(spark, data_dir))


def run_duplicate_road_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_road_ids(read_road_updates(spark, data_dir))


# --------------------------------------------------------------------- feeds


def run_feed_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_response_triage(read_feed_responses(spark, data_dir))


def run_canonicalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.canonicalize_payloads(read_feed_responses(spark, data_dir))


def run_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.validate_events(read_feed_responses(spark, data_dir))


def run_feed_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_schema_changes(read_feed_responses(spark, data_dir))


def run_feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_quality_summary(read_feed_responses(spark, data_dir))


# ----------------------------------------------------------------------- map


def run_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = roads.road_summary(read_hourly(spark, data_dir), read_roads(spark, data_dir))
    return geo.geojson_features(summary)


def run_feature_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.feature_collection(run_geojson_features(spark, data_dir))


def run_validate_geojson_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.validate_geojson_docs(read_map_documents(spark, data_dir))


def run_map_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.map_document_audit(read_map_documents(spark, data_dir))


# ------------------------------------------------------------------ modeling


def known_road_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rollup of known roads, written so that models read it and not all events again."""
    hours = rollup.known_road_rollup(read_events(spark, data_dir))
    path = write_version(hours, fresh_dir(spark, "road-hours"), "known_road_hours")
    return spark.read.schema(hours.schema).parquet(path)


def run_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.speed_forecast(known_road_hours(spark, data_dir))


def run_road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.road_profile_clusters(known_road_hours(spark, data_dir))


def run_road_hour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.road_hour_gap_fill(
        known_road_hours(spark, data_dir), read_roads(spark, data_dir), PERIOD_START, PERIOD_END
    )


# --------------------------------------------------------------------- fetch


def run_feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded endpoint once, from its recorded answers."""
    return feed_fetch.replay_fetch(read_feed_recordings(spark, data_dir))


def run_unknown_road_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_unknown_roads(read_events(spark, data_dir), read_roads(spark, data_dir))
