"""Continuous telematics jobs on Structured Streaming.

Readings arrive as files of ``vehicle_status`` rows (roughly in arrival
order).  Three continuous jobs keep derived tables up to date:

* ``latest_position``: the newest positioned reading per vehicle, a
  stateful ``max`` of (created_at, ...) in update mode, so a late, older
  reading never replaces a newer one;
* ``daily_usage``: distance and engine hours per vehicle and day, accepting
  readings up to 48 hours late; a watermark on created_at bounds the
  de-duplication and aggregation state;
* ``status_history``: the reading history keyed by (vin, created_at), written
  per micro-batch by inserting keys not yet present.

Every job keeps its progress in a checkpoint and writes each micro-batch
idempotently, so a stop and restart neither loses nor double-counts input.
Each has a batch twin in ``cairn.plans.fleet`` that it must equal.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import utc_instant
from cairn.functions.text import norm_id
from cairn.sources.tables import stream_table
from cairn.streaming.sinks import BatchLog, KeyedAppend, stream_root

LATENESS = "48 hours"


def read_readings(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``vehicle_status`` Parquet files from a landing folder."""
    return stream_table(spark, source_dir, "vehicle_status", files_per_trigger)


def positioned(readings: DataFrame) -> DataFrame:
    p = F.col("position")
    vin = norm_id(F.col("vin"))
    return readings.filter(
        vin.isNotNull() & (vin != "") & p.isNotNull() & p["latitude"].isNotNull()
        & p["longitude"].isNotNull() & p["position_at"].isNotNull()
    ).withColumn("vin", vin)


def latest_position_updates(readings: DataFrame) -> DataFrame:
    """Running newest positioned reading per vehicle (update mode)."""
    r = positioned(readings).select(
        "vin",
        F.struct(
            "created_at",
            F.col("position.latitude").alias("latitude"),
            F.col("position.longitude").alias("longitude"),
            F.col("position.heading").alias("heading"),
            F.col("position.position_at").alias("position_at"),
        ).alias("r"),
    )
    return r.groupBy("vin").agg(F.max("r").alias("r"))


def accepted_odometer_readings(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Readings received at most ``lateness`` after creation, with a positive odometer."""
    on_time = F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {lateness}")
    # A clock that runs ahead must not move the watermark past the readings of other vehicles.
    seen = F.least("created_at", "received_at")
    return readings.filter(on_time & (F.col("odometer_m") > 0)).select(
        "vin", "created_at", utc_instant(seen).alias("event_ts"), "odometer_m", "engine_hours"
    )


def daily_usage_parts(readings: DataFrame) -> DataFrame:
    """Per vin, day and day of arrival of early-dated readings: what the day's figures are made of."""
    return readings.groupBy("vin", F.to_date("created_at").alias("day"), F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct("created_at", "odometer_m")).alias("last"),
        F.min(F.struct("created_at", "odometer_m")).alias("first"),
        F.max("engine_hours").alias("most_hours"),
        F.min("engine_hours").alias("least_hours"),
    )


def daily_usage_totals(parts: DataFrame) -> DataFrame:
    """Per vin and day: readings, km (last minus first odometer) and engine hours."""
    g = parts.groupBy("vin", "day").agg(
        F.sum("readings").alias("readings"),
        F.max("last").alias("last"),
        F.min("first").alias("first"),
        (F.max("most_hours") - F.min("least_hours")).alias("engine_hours"),
    )
    metres = F.col("last.odometer_m") - F.col("first.odometer_m")
    km = F.round(metres.cast("decimal(20,0)") / F.lit(1000), 2).cast("double")
    return g.select("vin", "day", "readings", km.alias("km"), "engine_hours")


def daily_usage_batch(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Batch twin of the streaming daily usage."""
    acc = accepted_odometer_readings(readings, lateness).dropDuplicates(["vin", "created_at"])
    return daily_usage_totals(daily_usage_parts(acc))


def _position_log(spark: SparkSession, state_dir: str) -> BatchLog:
    def newest(updates: DataFrame) -> DataFrame:
        return updates.groupBy("vin").agg(F.max("r").alias("r"), F.max("batch_id").alias("batch_id"))

    return BatchLog(spark, os.path.join(state_dir, "updates"), newest)


def start_latest_position(readings: DataFrame, state_dir: str, available_now: bool = True):
    log = _position_log(readings.sparkSession, state_dir)
    q = (
        latest_position_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(log.write)
    )
    return (q.trigger(availableNow=True) if available_now else q).start()


def latest_position_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current latest positions from the per-batch updates (newest wins)."""
    return _position_log(spark, state_dir).read().select("vin", "r.*")


def _usage_log(spark: SparkSession, state_dir: str) -> BatchLog:
    def newest(updates: DataFrame) -> DataFrame:
        part = F.struct("readings", "last", "first", "most_hours", "least_hours")
        latest = updates.groupBy("vin", "day", "w").agg(F.max_by(part, "batch_id").alias("r"), F.max("batch_id").alias("batch_id"))
        return latest.select("vin", "day", "w", "r.*", "batch_id")

    return BatchLog(spark, os.path.join(state_dir, "updates"), newest)


def start_daily_usage(readings: DataFrame, state_dir: str, lateness: str = LATENESS, available_now: bool = True):
    acc = (
        accepted_odometer_readings(readings, lateness)
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["vin", "created_at"])
    )
    log = _usage_log(readings.sparkSession, state_dir)
    q = (
        daily_usage_parts(acc)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(log.write)
    )
    return (q.trigger(availableNow=True) if available_now else q).start()


def daily_usage_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final per vin and day rows: each group's row from its latest micro-batch."""
    return daily_usage_totals(_usage_log(spark, state_dir).read())


def start_status_history(readings: DataFrame, state_dir: str, available_now: bool = True):
    """Insert unseen (vin, created_at) keys into the history each micro-batch."""
    values = readings.select(
        "vin",
        "created_at",
        "feed",
        "trigger_type",
        "odometer_m",
        "engine_hours",
        "fuel_level_pct",
        "wheel_speed",
        F.col("received_at").alias("valid_from"),
    )
    sink = KeyedAppend(readings.sparkSession, os.path.join(state_dir, "history"), ["vin", "created_at"], "valid_from", ranged="created_at")
    q = values.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).foreachBatch(sink.write)
    return (q.trigger(availableNow=True) if available_now else q).start()


def status_history_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedAppend(spark, os.path.join(state_dir, "history"), ["vin", "created_at"], "valid_from").read()


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(stream_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stream_latest_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the latest-position stream over the landed readings and return its table."""
    state = _run_dir(spark, "latest_position")
    start_latest_position(read_readings(spark, base_dir), state).awaitTermination()
    return latest_position_table(spark, state)


def stream_vehicle_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily-usage stream over the landed readings and return its table."""
    state = _run_dir(spark, "daily_usage")
    start_daily_usage(read_readings(spark, base_dir), state).awaitTermination()
    return daily_usage_table(spark, state)


def stream_vehicle_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the reading-history stream over the landed readings and return the history."""
    state = _run_dir(spark, "status_history")
    start_status_history(read_readings(spark, base_dir), state).awaitTermination()
    return status_history_table(spark, state)
