"""Fetching feed endpoints over HTTP, spread across Spark tasks.

Endpoints are rows of a DataFrame (feed, endpoint), so any number of them
is fetched in parallel by the executors, each task opening its own
connections. A request is retried after connection errors, timeouts and server
errors (three retries by default, 10 s to connect, 30 s to read); the last
answer is kept, whatever its status. When the last attempt got no answer, the
row has a null status and body and the error text.

``replay_fetch`` applies the same rules to recorded answers. Both give
responses that the feed operators read. Every action on a live fetch asks the
endpoints again, so store the responses once and read them back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.sources import http_fetch

FETCHED_SCHEMA = (
    "feed string, endpoint string, status int, body string, fetched_at timestamp, "
    "attempts int, error string"
)


def fetch_endpoints(
    endpoints: DataFrame,
    retries: int = 3,
    connect_timeout_s: float = 10.0,
    read_timeout_s: float = 30.0,
    opener: Callable[[str, float, float], tuple[int, str]] | None = None,
    tasks: int | None = None,
    concurrency: int = 16,
) -> DataFrame:
    """Fetch every (feed, endpoint) row once and return status, body and fetch time.

    Endpoints are hash-spread over ``tasks`` partitions (default: the
    cluster's parallelism) and each task keeps up to ``concurrency``
    requests in flight, since fetching waits on the network, not the CPU.
    ``opener(url, connect_timeout, read_timeout) -> (status, body)`` performs
    one request; the default speaks HTTP(S) with the standard library.
    """
    call = opener or http_fetch.http_get
    fetch_all = http_fetch.fetch_many
    n_tasks = tasks or endpoints.sparkSession.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = fetch_all(
                list(zip(batch["feed"], batch["endpoint"])),
                call, retries, connect_timeout_s, read_timeout_s, concurrency,
            )
            yield pd.DataFrame(
                rows,
                columns=["feed", "endpoint", "status", "body", "fetched_at", "attempts", "error"],
            ).astype({"status": "Int32", "attempts": "int32"})

    spread = endpoints.select("feed", "endpoint").repartition(n_tasks, "endpoint")
    fetched = spread.mapInPandas(fetch, FETCHED_SCHEMA)
    return fetched.select(F.xxhash64("feed", "endpoint", "fetched_at").alias("response_id"), "*")


def replay_fetch(
    recordings: DataFrame, retries: int = 3, connect_timeout_s: float = 10.0, read_timeout_s: float = 30.0
) -> DataFrame:
    """The response that fetching each recorded endpoint once would have kept.

    ``recordings`` holds the answers of each endpoint, numbered by
    ``attempt``. An answer that took longer than a limit counts as none. The
    first attempt with an answer below status 500 is kept, else the last one
    that the retries allow; ``response_id`` is that of the kept attempt.
    """
    in_time = (F.col("connect_ms") <= connect_timeout_s * 1000) & (F.col("read_ms") <= read_timeout_s * 1000)
    status = F.when(in_time, F.col("status"))
    failed = F.coalesce(status >= 500, F.lit(True))
    tried = recordings.where(F.col("attempt") <= retries + 1).select(
        "response_id",
        "feed",
        "endpoint",
        status.alias("status"),
        F.when(in_time, F.col("body")).alias("body"),
        "fetched_at",
        F.col("attempt").alias("attempts"),
        F.when(status.isNull(), F.lit("no answer in time")).alias("error"),
        failed.alias("_failed"),
    )
    order = F.when(F.col("_failed"), -F.col("attempts")).otherwise(F.col("attempts"))
    best_first = Window.partitionBy("feed", "endpoint").orderBy("_failed", order, "response_id")
    return tried.withColumn("_n", F.row_number().over(best_first)).where("_n = 1").drop("_n", "_failed")


def endpoints_of(responses: DataFrame) -> DataFrame:
    """The distinct (feed, endpoint) pairs that a response table was fetched from."""
    return responses.select("feed", "endpoint").where(F.col("endpoint").isNotNull()).distinct()
