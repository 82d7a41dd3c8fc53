"""Forecast and gap-fill accuracy on held-out hours, clustering, and feed fetching."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadstats.functions import timeparse as tp
from roadstats.operators.rollup import known_road_rollup
from roadstats.sources import feed_fetch
from roadstats.sources.tables import read_feed_responses

FOLDERS = ["sf0.01", "odd"]


def _plausible_truth(hours, since):
    s = F.col("avg_speed")
    return (
        hours
        .where((F.col("hour_ts") >= tp.hour_literal(since)) & ~F.isnan(s) & (s >= 0) & (s <= 200))
        .select("road_id", "hour_ts", s.alias("truth"))
    )


HOURS = "road_id string, hour_ts timestamp, avg_speed double"


def _at(day, hour):
    return datetime(2026, 3, day, hour)


def test_fetch_keeps_statuses_and_retries_errors(spark):
    # Made-up endpoints and responses for the test; no network is used.
    calls = {}

    def opener(url, connect_timeout, read_timeout):
        calls[url] = calls.get(url, 0) + 1
        if "down" in url:
            raise TimeoutError("read timed out")
        if "flaky" in url and calls[url] < 3:
            raise ConnectionError("reset")
        if "busy" in url:
            return 503, "<html>busy</html>"
        return 200, '[{"id": "x"}]'

    endpoints = spark.createDataFrame(
        [("api", "https://a.invalid/ok"), ("sensor", "https://b.invalid/down"),
         ("gps", "https://c.invalid/busy"), ("api", "https://d.invalid/flaky")],
        "feed string, endpoint string",
    )
    rows = {r.endpoint: r for r in feed_fetch.fetch_endpoints(endpoints, opener=opener, tasks=1).collect()}
    assert rows["https://a.invalid/ok"].status == 200
    assert rows["https://c.invalid/busy"].status == 503
    down = rows["https://b.invalid/down"]
    assert down.status is None and down.body is None and down.attempts == 4 and "timed out" in down.error
    assert rows["https://d.invalid/flaky"].status == 200 and rows["https://d.invalid/flaky"].attempts == 3


def test_endpoints_come_from_responses(spark, sf001):
    responses = read_feed_responses(spark, sf001)
    eps = feed_fetch.endpoints_of(responses)
    assert eps.count() == responses.select("feed", "endpoint").distinct().count()
