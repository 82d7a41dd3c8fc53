"""Continuous hourly rollup with re-delivery removal and late-event updates.

Events may arrive in any order and more than once. Per event id, a streaming
aggregation (state kept in the checkpoint) holds two deliveries: the one that
counted in the event's first batch and the one with the earliest ingest time so
far. A new event adds its contribution. When a better delivery arrives in a
later batch, it is added and the one that it replaces is taken back. That one
is the event's first, or the last of its entries in
``<root>/replaced/batch=<id>``, which holds replaced events only. Late events
are never dropped: they simply add to their own hour.

Each micro-batch's contributions are summed per road and hour and written to
``<root>/deltas/batch=<id>`` once; a replay of a committed batch writes
nothing, so restarts never double count. The rollup is the sum of all
deltas per road and hour, and the alerts are its congested road-hours, so a
late event revises both at once. ``compact`` folds committed batches into a
snapshot so that reads stay proportional to recent batches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.functions import timeparse as tp
from roadstats.functions.measures import CONGESTION_THRESHOLD_KMH, congestion_index, is_congested
from roadstats.operators.quality import delivery_tiebreak
from roadstats.sources.staged import exists, is_committed, is_committed_any, write_once, written

LATEST = 2**63 - 1
#: hour_us of a delivery whose event time is unparseable: it contributes nothing.
NO_HOUR = -1
_DELIVERY = ["ingest_rank", "tie", "road_id", "hour_us", "speed", "has_speed", "nan_speed", "vehicles"]
_DELTA_COLUMNS = ["speed_sum", "speeds", "nan_speeds", "vehicles", "events"]


def deliveries(events: DataFrame) -> DataFrame:
    """Per event row: its contribution to the rollup and its ingest rank, computed on the JVM."""
    event_time = tp.parse_instant("ts")
    ingest = tp.parse_instant("ingest_ts")
    speed = F.col("speed_kmh")
    return events.select(
        "event_id",
        "road_id",
        F.coalesce(F.unix_micros(tp.hour_start(event_time)), F.lit(NO_HOUR)).alias("hour_us"),
        F.when(speed.isNotNull() & ~F.isnan(speed), speed).otherwise(F.lit(0.0)).alias("speed"),
        (speed.isNotNull() & ~F.isnan(speed)).cast("int").alias("has_speed"),
        F.coalesce(F.isnan(speed), F.lit(False)).cast("int").alias("nan_speed"),
        F.coalesce(F.col("vehicle_count").cast("long"), F.lit(0)).alias("vehicles"),
        F.coalesce(F.unix_micros(ingest), F.lit(LATEST)).alias("ingest_rank"),
        delivery_tiebreak().alias("tie"),
    )


def _batch_number():
    """Column function: number of the micro-batch that a row arrives in, the same when the batch is replayed."""

    @F.arrow_udf("long")
    def number(rows: pa.Array) -> pa.Array:
        from pyspark import TaskContext

        return pa.repeat(pa.scalar(int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), pa.int64()), len(rows))

    return number.asNondeterministic()


def best_deliveries(events: DataFrame) -> DataFrame:
    """Per event id: the best delivery of its first batch, and the best of all so far (stateful)."""
    return (
        deliveries(events)
        .withColumn("batch", _batch_number()("tie"))
        .groupBy("event_id")
        .agg(F.min(F.struct("batch", *_DELIVERY)).alias("first"), F.min(F.struct(*_DELIVERY)).alias("best"))
        .select("event_id", "first.batch", F.struct(*(f"first.{c}" for c in _DELIVERY)).alias("first"), "best")
    )


def _signed(deliveries: DataFrame, column: str, sign: int) -> DataFrame:
    rows = deliveries.select(f"{column}.*").where(F.col("hour_us") != NO_HOUR)
    return rows.drop("ingest_rank", "tie").withColumn("sign", F.lit(sign))


def _batch_deltas(contrib: DataFrame) -> DataFrame:
    s = F.col("sign")
    return contrib.groupBy("road_id", "hour_us").agg(
        F.sum(s * F.col("speed")).alias("speed_sum"),
        F.sum(s * F.col("has_speed")).cast("long").alias("speeds"),
        F.sum(s * F.col("nan_speed")).cast("long").alias("nan_speeds"),
        F.sum(s * F.col("vehicles")).cast("long").alias("vehicles"),
        F.sum(s).cast("long").alias("events"),
    ).withColumn("dt", tp.utc_dt(F.timestamp_micros("hour_us")))


def _figures(sums: DataFrame) -> DataFrame:
    avg = (
        F.when(F.col("nan_speeds") > 0, F.lit(float("nan")))
        .when(F.col("speeds") > 0, F.col("speed_sum") / F.col("speeds"))
    )
    return sums.select(
        "road_id",
        F.timestamp_micros("hour_us").alias("hour_ts"),
        avg.alias("avg_speed"),
        F.col("vehicles").alias("vehicle_count"),
    ).withColumn("congestion_index", congestion_index("vehicle_count", "avg_speed"))


def _summed(deltas: DataFrame) -> DataFrame:
    return (
        deltas.drop("dt", "batch", "upto").groupBy("road_id", "hour_us")
        .agg(*[F.sum(c).alias(c) for c in _DELTA_COLUMNS])
        .where(F.col("events") > 0)
    )


class HourlyRollupStream:
    """The streaming rollup, its output folders and its read-side views."""

    def __init__(self, spark: SparkSession, root: str, threshold: float = CONGESTION_THRESHOLD_KMH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.threshold = threshold

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def _snapshot_upto(self, limit: int | None) -> int | None:
        """Newest committed snapshot covering batches up to ``limit`` (any when None)."""
        if not is_committed_any(self.spark, self.snapshots_path):
            return None
        snaps = self.spark.read.parquet(self.snapshots_path).select("upto").distinct()
        if limit is not None:
            snaps = snaps.where(F.col("upto") <= limit)
        return snaps.agg(F.max("upto")).first()[0]

    def _history(self, upto_batch: int | None = None) -> DataFrame:
        """Summable rows for batches up to ``upto_batch``: a snapshot plus the deltas after it."""
        columns = ["road_id", "hour_us", *_DELTA_COLUMNS]
        snap = self._snapshot_upto(upto_batch)
        deltas = self.spark.read.parquet(self.deltas_path)
        if upto_batch is not None:
            deltas = deltas.where(F.col("batch") <= upto_batch)
        if snap is None:
            return deltas.select(*columns)
        base = self.spark.read.parquet(self.snapshots_path).where(F.col("upto") == snap)
        return base.select(*columns).unionByName(
            deltas.where(F.col("batch") > snap).select(*columns)
        )

    def compact(self) -> int | None:
        """Fold every committed batch into a snapshot; returns the last batch folded in.

        Views then read the newest snapshot plus the batches after it instead
        of every batch since the start. Older
        snapshots and batch folders are left in place for readers holding them.
        """
        if not is_committed_any(self.spark, self.deltas_path):
            return None
        upto = self.spark.read.parquet(self.deltas_path).agg(F.max("batch")).first()[0]
        folded = _summed(self._history(upto)).withColumn(
            "dt", tp.utc_dt(F.timestamp_micros("hour_us"))
        )
        write_once(folded, f"{self.snapshots_path}/upto={upto}", ("dt",))
        return upto

    def _write_batch(self, contrib: DataFrame, batch_id: int) -> None:
        write_once(_batch_deltas(contrib), f"{self.deltas_path}/batch={batch_id}", ("dt",))

    def _replaced(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """(event_id, held, best): events that count by another delivery than before this batch."""
        again = changed.where(F.col("batch") < batch_id)
        path = f"{self.root}/replaced"
        if exists(self.spark, path):
            earlier = self.spark.read.parquet(path).where(F.col("batch") < batch_id).groupBy("event_id").agg(F.min("best").alias("last"))
            again = again.alias("a").join(earlier.alias("e"), F.col("a.event_id").eqNullSafe(F.col("e.event_id")), "left")
        else:
            again = again.alias("a").withColumn("last", F.lit(None).cast(changed.schema["best"].dataType))
        held = again.select("a.event_id", F.coalesce("last", "first").alias("held"), "best")
        return held.where(F.col("best") < F.col("held"))

    def _take_batch(self, touched: DataFrame, batch_id: int) -> None:
        """Write what the events of a batch change in the rollup, unless that was done before."""
        if is_committed(self.spark, f"{self.deltas_path}/batch={batch_id}"):
            return
        is_new = F.col("batch") == batch_id
        changed = written(touched.where(is_new | (F.col("best") < F.col("first"))), "changed-events")
        contrib = _signed(changed.where(is_new), "best", 1)
        if not changed.where(~is_new).isEmpty():
            replaced = written(self._replaced(changed, batch_id), "replaced-events")
            write_once(replaced.select("event_id", "best"), f"{self.root}/replaced/batch={batch_id}")
            contrib = contrib.unionByName(_signed(replaced, "held", -1)).unionByName(_signed(replaced, "best", 1))
        self._write_batch(contrib, batch_id)

    def start(
        self, events: DataFrame, available_now: bool = False, trigger_seconds: int = 60
    ) -> StreamingQuery:
        writer = (
            best_deliveries(events)
            .writeStream.foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .outputMode("update")
        )
        writer = (
            writer.trigger(availableNow=True)
            if available_now
            else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        )
        return writer.start()

    def rollup(self) -> DataFrame:
        """The current hourly rollup: one row per road and UTC hour."""
        return _figures(_summed(self._history()))

    def alerts(self) -> DataFrame:
        """The road-hours that are congested by all events so far."""
        congested = is_congested("avg_speed", self.threshold) & F.col("road_id").isNotNull()
        return self.rollup().where(congested).select("road_id", "hour_ts", "avg_speed", "vehicle_count")
