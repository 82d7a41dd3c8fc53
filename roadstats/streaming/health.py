"""Continuous feed health counts per feed and fetch hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.functions import timeparse as tp
from roadstats.operators import feeds
from roadstats.sources.staged import write_once


def health_facts(responses: DataFrame) -> DataFrame:
    """One fact row per response and per reading, keyed by feed and fetch hour.

    Response rows count responses and usable responses; reading rows count
    readings and valid readings. A single streaming aggregation over their
    union keeps all four counts.
    """
    hour = tp.hour_start("fetched_at")
    per_response = feeds.triaged(responses).select(
        "feed",
        hour.alias("fetch_hour"),
        F.lit(1).alias("responses"),
        (F.col("outcome") == "ok").cast("int").alias("ok_responses"),
        F.lit(0).alias("readings"),
        F.lit(0).alias("valid_readings"),
    )
    per_reading = feeds.validated_readings(responses, keep=("feed", "fetched_at")).select(
        "feed",
        hour.alias("fetch_hour"),
        F.lit(0).alias("responses"),
        F.lit(0).alias("ok_responses"),
        F.lit(1).alias("readings"),
        F.col("valid").cast("int").alias("valid_readings"),
    )
    return per_response.unionByName(per_reading)


def health_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("feed", "fetch_hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("responses", "ok_responses", "readings", "valid_readings")]
    )


class FeedHealthStream:
    """Streaming aggregation in update mode; each batch's updated rows go to ``<root>/updates/batch=<id>`` once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _write_batch(self, updated: DataFrame, batch_id: int) -> None:
        write_once(updated, f"{self.root}/updates/batch={batch_id}")

    def start(self, responses: DataFrame, available_now: bool = False, trigger_seconds: int = 60) -> StreamingQuery:
        writer = (
            health_counts(health_facts(responses))
            .writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        writer = (
            writer.trigger(availableNow=True)
            if available_now
            else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        )
        return writer.start()

    def counts(self) -> DataFrame:
        """Latest counts per feed and fetch hour."""
        latest = Window.partitionBy("feed", "fetch_hour").orderBy(F.desc("batch"))
        return (
            self.spark.read.parquet(f"{self.root}/updates")
            .withColumn("_n", F.row_number().over(latest))
            .where(F.col("_n") == 1)
            .drop("_n", "batch")
        )
