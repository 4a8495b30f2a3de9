"""Streaming jobs over several micro-batches with a stop and restart equal
their batch twins."""

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.plans import fleet
from cairn.sources import read_table
from cairn.sources.tables import RAW_SCHEMAS
from cairn.streaming import telematics


def _split(src, name, order_col, parts, dest):
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    t = t.sort_by([(order_col, "ascending")])
    n = t.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = t.slice(i * step, step)
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(data_root):
    src = os.path.join(data_root, "sf0.01")
    return src, tempfile.mkdtemp(prefix="cairn-stream-")


def _two_runs(spark, src, root, name, order_col, start, files_per_trigger=2):
    """Stream the first half of the files, stop, then restart on all of them."""
    run = tempfile.mkdtemp(prefix=f"{name}-", dir=root)
    landing, hold = os.path.join(run, "landing"), os.path.join(run, "hold")
    os.makedirs(landing)
    os.makedirs(hold)
    paths = _split(src, name, order_col, 6, hold)
    state = os.path.join(run, "state")
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start(landing, state, files_per_trigger).awaitTermination()
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start(landing, state, files_per_trigger).awaitTermination()
    return state


def test_latest_position_stream_equals_batch(spark, staged):
    src, root = staged
    state = _two_runs(
        spark, src, root, "vehicle_status", "received_at",
        lambda d, s, k: telematics.start_latest_position(telematics.read_readings(spark, d, k), s),
    )
    got = sorted(map(tuple, telematics.latest_position_table(spark, state).collect()))
    batch = telematics.positioned(read_table(spark, src, "vehicle_status"))
    want_df = batch.groupBy("vin").agg(
        F.max(F.struct("created_at", F.col("position.latitude"), F.col("position.longitude"),
                       F.col("position.heading"), F.col("position.position_at"))).alias("r")
    ).select("vin", "r.*")
    assert got == sorted(map(tuple, want_df.collect()))


def test_daily_usage_stream_equals_batch(spark, staged):
    src, root = staged
    state = _two_runs(
        spark, src, root, "vehicle_status", "received_at",
        lambda d, s, k: telematics.start_daily_usage(telematics.read_readings(spark, d, k), s),
    )
    got = sorted(map(tuple, telematics.daily_usage_table(spark, state).collect()))
    want = sorted(map(tuple, telematics.daily_usage_batch(read_table(spark, src, "vehicle_status")).collect()))
    assert got == want


def test_status_history_stream_equals_reading_history(spark, staged):
    src, root = staged
    state = _two_runs(
        spark, src, root, "vehicle_status", "received_at",
        lambda d, s, k: telematics.start_status_history(telematics.read_readings(spark, d, k), s),
    )
    got = telematics.status_history_table(spark, state)
    want = fleet.vehicle_reading_history(spark, src).select(
        "vin", "created_at", "feed", "trigger_type", "odometer_m", "engine_hours", "fuel_level_pct", "wheel_speed",
        F.col("received_at").alias("valid_from"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_clock_that_runs_ahead_drops_no_other_reading(spark, tmp_path):
    """Made-up readings: in the first micro-batch one vehicle's clock is 60 days ahead."""
    start, rows = datetime(2025, 5, 1, 8), []
    for day in range(4):
        for hour in range(3):
            at = start + timedelta(days=day, hours=hour)
            rows.append(("N", at, at + timedelta(minutes=1), 1000 * (10 * day + hour + 1), float(10 * day + hour)))
    ahead = [("F", start + timedelta(days=60), start + timedelta(minutes=2), 5000, 1.0), ("F", start + timedelta(days=60, hours=1), start + timedelta(days=2), 9000, 3.0)]
    rows = sorted(rows + ahead, key=lambda row: row[2])
    names = ["vin", "created_at", "received_at", "odometer_m", "engine_hours"]
    for k, row in enumerate(rows):
        table = pa.table({name: [value] for name, value in zip(names, row)})
        pq.write_table(table, tmp_path / f"vehicle_status-{k:03d}.parquet")
        os.utime(tmp_path / f"vehicle_status-{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    state = tempfile.mkdtemp(prefix="cairn-stream-")
    telematics.start_daily_usage(telematics.read_readings(spark, str(tmp_path), 2), state).awaitTermination()
    found = sorted(map(tuple, telematics.daily_usage_table(spark, state).collect()))
    batch = telematics.daily_usage_batch(spark.read.schema(RAW_SCHEMAS["vehicle_status"]).parquet(str(tmp_path)))
    assert found == sorted(map(tuple, batch.collect())) and len(found) == 5


def _readings_in_several_files(spark, folder):
    """Three readings of one vehicle on one day, each in a file of the table's folder."""
    at = datetime(2025, 5, 1, 8)
    rows = [("N", at + timedelta(hours=k), at + timedelta(hours=k + 1), 1000 * (k + 1), float(k), (50.0 + k, 10.0, 90, at)) for k in range(3)]
    position = "position struct<latitude: double, longitude: double, heading: int, position_at: timestamp_ntz>"
    schema = f"vin string, created_at timestamp_ntz, received_at timestamp_ntz, odometer_m long, engine_hours double, {position}"
    for row in rows:
        spark.createDataFrame([row], schema).write.mode("append").parquet(str(folder / "vehicle_status.parquet"))
    return str(folder)


def test_latest_positions_are_streamed_from_a_table_of_several_files(spark, tmp_path):
    found = telematics.stream_latest_position(spark, _readings_in_several_files(spark, tmp_path)).collect()
    assert [(row.vin, row.latitude) for row in found] == [("N", 52.0)]


def test_daily_usage_is_streamed_from_a_table_of_several_files(spark, tmp_path):
    found = telematics.stream_vehicle_daily_usage(spark, _readings_in_several_files(spark, tmp_path)).collect()
    assert [(row.readings, row.km, row.engine_hours) for row in found] == [(3, 2.0, 2.0)]


def test_reading_history_is_streamed_from_a_table_of_several_files(spark, tmp_path):
    found = telematics.stream_vehicle_status_history(spark, _readings_in_several_files(spark, tmp_path)).collect()
    assert sorted(row.odometer_m for row in found) == [1000, 2000, 3000]
