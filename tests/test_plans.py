"""Physical-plan properties: no Python in batch jobs, pushed filters, pruned partitions, broadcast dimension."""

import pytest

from roadstats.plans import reports as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [R.run_hourly_rollup, R.run_validate_events, R.run_speed_anomaly_flags, R.run_event_dedup,
     R.run_validate_geojson_docs, R.run_road_summary, R.run_congestion_episodes],
    ids=lambda f: f.__name__,
)
def test_batch_jobs_run_without_python(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(R.run_speed_by_hour_raw(spark, sf001))
    assert "ReadSchema: struct<ts:string,speed_kmh:double>" in plan


def test_hour_range_filter_reaches_the_scan(spark, sf001):
    plan = _plan(R.run_hour_range_select(spark, sf001))
    assert "PushedFilters: [IsNotNull(hour_ts), GreaterThanOrEqual(hour_ts" in plan


def test_road_dimension_is_broadcast(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(R.run_road_summary(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
