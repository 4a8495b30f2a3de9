"""Fleet telematics: vehicle dimension, positions, daily usage, idle time, events.

``vehicle_status`` is the largest feed and one vehicle can carry a large
share of it, so the jobs here avoid per-vehicle windows over raw readings:

* per-vehicle results (latest position, feed of the newest reading) are
  aggregates (``max`` of a struct, ``max_by``) that Spark combines map-side
  before the shuffle;
* per-vehicle-and-day results shuffle once on (vin, day); the repeat removal
  on (vin, created_at) and the windows run inside that same partitioning,
  since created_at determines the day.  A hot vehicle is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.text import norm_id
from cairn.operators.dedup import latest_per_key
from cairn.sources import read_table


def registered_vins(vehicles: DataFrame) -> DataFrame:
    return (
        vehicles.select(norm_id(F.col("vin")).alias("vin"))
        .filter(F.col("vin").isNotNull() & (F.col("vin") != ""))
        .distinct()
    )


def registry_current(vehicles: DataFrame) -> DataFrame:
    """Latest registry row per normalised VIN (latest modified_at, then greatest id)."""
    v = vehicles.withColumn("vin", norm_id(F.col("vin"))).filter(F.col("vin").isNotNull() & (F.col("vin") != ""))
    return latest_per_key(v, ["vin"], [F.col("modified_at").desc(), F.col("vehicle_id").desc()])


def vehicle_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles seen in the telematics feeds or the registry, matched by VIN."""
    reg = registry_current(read_table(spark, base_dir, "vehicles")).select(
        "vin",
        "vehicle_id",
        "plate",
        "make",
        "model",
        F.lower(F.trim(F.col("fuel_type"))).alias("fuel_type"),
        "status",
        F.lit(True).alias("in_registry"),
    )
    status = read_table(spark, base_dir, "vehicle_status").select(
        norm_id(F.col("vin")).alias("vin"), "created_at", "feed"
    )
    feeds = (
        status.filter(F.col("vin").isNotNull() & (F.col("vin") != ""))
        .groupBy("vin", "feed")
        .agg(F.max("created_at").alias("created_at"))
        .groupBy("vin")
        .agg(
            F.max_by(
                "feed",
                F.struct(F.col("created_at"), F.when(F.col("feed") == "alpha", 1).otherwise(0)),
            ).alias("feed")
        )
        .withColumn("in_feed", F.lit(True))
    )
    out = reg.join(feeds, ["vin"], "full")
    return out.select(
        "vin",
        "vehicle_id",
        "plate",
        "make",
        "model",
        "fuel_type",
        "status",
        "feed",
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
        F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
    )


def _positioned(status: DataFrame) -> DataFrame:
    p = F.col("position")
    return status.filter(
        p.isNotNull() & p["latitude"].isNotNull() & p["longitude"].isNotNull() & p["position_at"].isNotNull()
    )


def latest_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest positioned reading per registered vehicle (by created_at, not arrival)."""
    vins = registered_vins(read_table(spark, base_dir, "vehicles"))
    readings = _positioned(read_table(spark, base_dir, "vehicle_status")).select(
        norm_id(F.col("vin")).alias("vin"),
        F.struct(
            "created_at",
            F.col("position.latitude").alias("latitude"),
            F.col("position.longitude").alias("longitude"),
            F.col("position.heading").alias("heading"),
            F.col("position.position_at").alias("position_at"),
            "wheel_speed",
        ).alias("r"),
    )
    newest = readings.join(vins, ["vin"], "left_semi").groupBy("vin").agg(F.max("r").alias("r"))
    return newest.select("vin", "r.*")


def _readings_by_vehicle_day(status: DataFrame) -> DataFrame:
    """One row per (vin, created_at), clustered by (vin, day) for the day-level work."""
    s = status.withColumn("day", F.to_date("created_at"))
    return s.repartition("vin", "day").dropDuplicates(["vin", "day", "created_at"])


def _known_readings(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Columns of the reading history with their day; it holds each (vin, created_at) once."""
    return history.select("vin", "created_at", *columns, F.to_date("created_at").alias("day"))


def daily_distance(status: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Metres between the first and the last odometer reading of each vehicle and day."""
    if history is None:
        r = _readings_by_vehicle_day(status.select("vin", "created_at", "odometer_m"))
    else:
        r = _known_readings(history, "odometer_m")
    r = r.filter("odometer_m > 0")
    metres = F.max_by("odometer_m", "created_at") - F.min_by("odometer_m", "created_at")
    return r.groupBy("vin", "day").agg(metres.alias("metres"))


def vehicle_daily_usage(spark: SparkSession, base_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Distance, engine hours, mean fuel and speed, and last location per vehicle and day.

    ``history`` is the reading history when it is already built.
    """
    values = ["odometer_m", "engine_hours", "fuel_level_pct", "wheel_speed"]
    if history is None:
        place = [F.col("position.latitude").alias("lat"), F.col("position.longitude").alias("lon")]
        r = _readings_by_vehicle_day(read_table(spark, base_dir, "vehicle_status").select("vin", "created_at", *values, *place))
    else:
        r = _known_readings(history, *values, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    odo = F.col("odometer_m") > 0
    odo_at = F.when(odo, F.col("created_at"))
    has_xy = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    agg = r.groupBy("vin", "day").agg(
        F.count_if(odo).alias("readings"),
        F.max_by(F.when(odo, F.col("odometer_m")), odo_at).alias("_last_odo"),
        F.min_by(F.when(odo, F.col("odometer_m")), odo_at).alias("_first_odo"),
        F.max(F.when(odo, F.col("engine_hours"))).alias("_eh_max"),
        F.min(F.when(odo, F.col("engine_hours"))).alias("_eh_min"),
        F.avg(
            F.when(odo & F.col("engine_hours").isNotNull() & (F.col("fuel_level_pct") > 0), F.col("fuel_level_pct"))
        ).alias("avg_fuel_pct"),
        F.avg(F.when(F.col("wheel_speed") > 0, F.col("wheel_speed"))).alias("avg_speed"),
        F.max_by(F.struct("lat", "lon"), F.when(has_xy, F.col("created_at"))).alias("_last_xy"),
    )
    km = F.round(
        (F.col("_last_odo") - F.col("_first_odo")).cast("decimal(20,0)") / F.lit(1000), 2
    ).cast("double")
    return agg.filter(F.col("readings") > 0).select(
        "vin",
        "day",
        F.col("readings").cast("bigint").alias("readings"),
        km.alias("km"),
        (F.col("_eh_max") - F.col("_eh_min")).alias("engine_hours"),
        "avg_fuel_pct",
        "avg_speed",
        F.col("_last_xy.lat").alias("last_latitude"),
        F.col("_last_xy.lon").alias("last_longitude"),
    )


def vehicle_idle_time(
    spark: SparkSession, base_dir: str, min_gap_seconds: int = 60, history: DataFrame | None = None
) -> DataFrame:
    """Idle minutes per vehicle and day from stationary ignition-on readings.

    ``history`` is the reading history when it is already built.
    """
    if history is None:
        r = _readings_by_vehicle_day(read_table(spark, base_dir, "vehicle_status").select("vin", "created_at", "trigger_type", "wheel_speed"))
    else:
        r = _known_readings(history, "trigger_type", "wheel_speed")
    w = Window.partitionBy("vin", "day").orderBy("created_at")
    r = r.withColumn("_next", F.lead("created_at").over(w))
    start = (F.col("trigger_type") == "IGNITION_ON") & (F.col("wheel_speed") == 0)
    gap_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_next"))
    counted = F.when(gap_us >= F.lit(min_gap_seconds * 1_000_000), gap_us / F.lit(60_000_000.0)).otherwise(0.0)
    starts = r.filter(start)
    return starts.groupBy("vin", "day").agg(
        F.count(F.lit(1)).alias("idle_starts"),
        F.sum(F.coalesce(counted, F.lit(0.0))).alias("idle_minutes"),
    )


def vehicle_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of registered vehicles as position, status, trigger, door and alert events."""
    vins = registered_vins(read_table(spark, base_dir, "vehicles"))
    s = read_table(spark, base_dir, "vehicle_status").select(
        "feed", F.upper(F.trim("vin")).alias("vin"), "created_at", "trigger_type", "door_status", "tell_tales", "position"
    )
    s = s.join(vins, s.vin == vins.vin, "left_semi").dropDuplicates(["vin", "created_at"])
    lat = F.col("position.latitude")
    lon = F.col("position.longitude")
    pos_at = F.col("position.position_at")
    has_position = F.col("position").isNotNull() & lat.isNotNull() & lon.isNotNull()
    beta = F.col("feed") == "beta"
    alpha = (F.col("feed") == "alpha") & F.col("position").isNotNull()
    trig = F.col("trigger_type").isNotNull()

    def ev(keep, category, etype, at):
        return F.struct(
            keep.alias("keep"),
            F.lit(category).alias("event_category"),
            etype.alias("event_type"),
            at.alias("position_at"),
        )

    events = F.array(
        ev(beta & has_position & trig, "POSITION", F.col("trigger_type"), pos_at),
        ev(beta & trig, "STATUS", F.col("trigger_type"), F.col("created_at")),
        ev(alpha & trig, "TRIGGER", F.col("trigger_type"), pos_at),
        ev(alpha & F.col("door_status").isNotNull(), "DOOR", F.col("door_status"), pos_at),
        ev(alpha & F.col("tell_tales").isNotNull() & (F.col("tell_tales") != ""), "ALERT", F.lit("TELL_TALE"), pos_at),
    )
    kept = F.filter(events, lambda e: F.coalesce(e["keep"], F.lit(False)))
    out = s.select(
        F.concat(F.col("vin"), F.lit("_"), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("event_id"),
        "vin",
        "feed",
        "created_at",
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.explode(kept).alias("e"),
    )
    return out.select(
        "event_id",
        "vin",
        "feed",
        F.col("e.event_category").alias("event_category"),
        F.col("e.event_type").alias("event_type"),
        "created_at",
        "latitude",
        "longitude",
        F.col("e.position_at").alias("position_at"),
    )


READING_COLUMNS = [
    "feed",
    "trigger_type",
    "odometer_m",
    "engine_hours",
    "fuel_level_pct",
    "wheel_speed",
    "tacho_speed",
]


def first_deliveries(status: DataFrame) -> DataFrame:
    """One row per (vin, created_at): the values of its earliest delivery.

    Ties in arrival time are broken on the values themselves, so the result
    does not depend on the input order.  Spark limits each key to its first
    row within every task before the shuffle.
    """
    rows = status.select(
        "vin",
        "created_at",
        "received_at",
        *READING_COLUMNS,
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
    )
    order = [F.col(c).asc_nulls_last() for c in ["received_at", *READING_COLUMNS, "latitude", "longitude"]]
    return latest_per_key(rows, ["vin", "created_at"], order)


def vehicle_reading_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading history keyed by (vin, created_at); repeated deliveries collapse."""
    h = first_deliveries(read_table(spark, base_dir, "vehicle_status"))
    return h.select(
        "feed",
        "vin",
        "created_at",
        "received_at",
        "trigger_type",
        "odometer_m",
        "engine_hours",
        "fuel_level_pct",
        "wheel_speed",
        "tacho_speed",
        "latitude",
        "longitude",
    )


def vehicle_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per vehicle, from ignition on to the next ignition off, with duration, distance and drivers.

    Whether a trip is running at a reading depends on the ignition event before
    it, however long ago.  What earlier days leave behind comes from a table
    with one row per vehicle and day, so no task needs all readings of a
    vehicle.  A trip that is never switched off has no end and runs to the
    last reading.  Readings without a VIN belong to no trip.
    """
    ignition = F.when(F.col("trigger_type").isin("IGNITION_ON", "IGNITION_OFF"), F.col("trigger_type") == "IGNITION_ON")
    day = Window.partitionBy("vin", "day").orderBy("created_at")
    readings = (
        read_table(spark, base_dir, "vehicle_status")
        .select("vin", F.to_date("created_at").alias("day"), "created_at", ignition.alias("on"), "odometer_m", "driver_id")
        .repartition("vin", "day")
        .dropDuplicates(["vin", "day", "created_at"])
        .withColumn("was_on", F.last("on", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1)))
    )

    days = readings.groupBy("vin", "day").agg(
        F.max_by("on", F.when(F.col("on").isNotNull(), F.col("created_at"))).alias("left_on"),
        F.max(F.when(F.col("on") & ~F.col("was_on"), F.col("created_at"))).alias("last_start"),
        F.min(F.when(F.col("on") & F.col("was_on").isNull(), F.col("created_at"))).alias("first_on"),
    )
    before = Window.partitionBy("vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("on_before", F.coalesce(F.last("left_on", ignorenulls=True).over(before), F.lit(False)))
    days = days.withColumn("last_start", F.coalesce("last_start", F.when(~F.col("on_before"), F.col("first_on"))))
    days = days.select("vin", "day", "on_before", F.last("last_start", ignorenulls=True).over(before).alias("start_before"))

    readings = readings.join(days, ["vin", "day"]).withColumn("running", F.coalesce("was_on", "on_before"))
    start = F.last(F.when(F.col("on") & ~F.col("running"), F.col("created_at")), ignorenulls=True)
    trips = readings.withColumn("started_at", F.coalesce(start.over(day.rowsBetween(Window.unboundedPreceding, 0)), "start_before")).where("running or on")
    driven = F.when(F.col("odometer_m") > 0, F.col("created_at"))
    span = (F.max("created_at") - F.min("created_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    return trips.groupBy("vin", "started_at").agg(
        F.max(F.when(~F.col("on"), F.col("created_at"))).alias("ended_at"),
        F.count("*").alias("readings"),
        (span / 60).alias("minutes"),
        ((F.max_by("odometer_m", driven) - F.min_by("odometer_m", driven)) / 1000).alias("km"),
        F.count_distinct("driver_id").alias("drivers"),
    )
