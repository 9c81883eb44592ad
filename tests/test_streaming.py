"""Streams over small made-up arriving files: results, lateness and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.schemas import RUN_NOTIFICATION_SCHEMA, TRIP_SCHEMA
from ridestar.streaming import alerts, trips

UTC = dt.timezone.utc


def _drop(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def _trip(i, driver, start_min, end_min, fare=10):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    row = {c: None for c in TRIP_SCHEMA.fieldNames()}
    row.update(
        trip_id=i, driver_id=driver, trip_start_timestamp=base + dt.timedelta(minutes=start_min),
        trip_end_timestamp=base + dt.timedelta(minutes=end_min), total_fare=fare, source_city="Delhi ",
        trip_status="Completed",
    )
    return tuple(row[c] for c in TRIP_SCHEMA.fieldNames())


def test_driver_sessions_gap_rule(spark):
    # Made-up trips for the test.
    root = fresh_dir(spark, "t_sessions")
    inbox = root + "/in"
    rows = [
        _trip(1, "A1", 0, 20), _trip(2, "A1", 49, 60), _trip(2, "A1", 49, 60),  # repeat counts once
        _trip(3, "A1", 90, 200), _trip(4, "A1", 100, 110), _trip(5, "A1", 229, 240),
        _trip(6, "A2", 0, 10),
    ]
    _drop(spark, spark.createDataFrame(rows[:3], TRIP_SCHEMA), inbox, "a")
    _drop(spark, spark.createDataFrame(rows[3:], TRIP_SCHEMA), inbox, "b")
    out = trips.stream_driver_sessions(_stream(spark, TRIP_SCHEMA, inbox), root + "/out", root + "/ck")
    got = sorted((r.driver_id, r.session_start.minute + 60 * (r.session_start.hour), r.trips) for r in out.collect())
    assert got == [("A1", 0, 2), ("A1", 90, 3), ("A2", 0, 1)]
    batch = trips.driver_sessions(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert sorted(r.trips for r in batch.collect()) == [1, 2, 3]


def test_city_windows_clean_and_dedup(spark):
    root = fresh_dir(spark, "t_windows")
    inbox = root + "/in"
    rows = [_trip(1, "A1", 0, 5, 10), _trip(1, "A1", 0, 5, 10), _trip(2, "A2", 14, 20, 5), _trip(3, "A3", 16, 20, 7)]
    _drop(spark, spark.createDataFrame(rows, TRIP_SCHEMA), inbox, "a")
    out = trips.stream_trips_per_city_window(_stream(spark, TRIP_SCHEMA, inbox), root + "/out", root + "/ck")
    got = sorted((r.source_city, r.window_start.minute, r.trips, r.revenue) for r in out.collect())
    assert got == [("New Delhi", 0, 2, 15), ("New Delhi", 15, 1, 7)]


def test_failure_alerts_one_per_run(spark):
    # Made-up run-status requests for the test.
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (1, t0, '{"PipelinerunId": "r1", "Pipeline": "trips", "Success/Failure": " Failed "}'),
        (2, t0 + dt.timedelta(hours=1), '{"PipelinerunId": "r1", "Pipeline": "trips", "Success/Failure": "failure"}'),
        (3, t0, '{"PipelinerunId": "r2", "Success/Failure": "Success"}'),
        (4, t0, '{"PipelinerunId": "r3", "Success/Failure": "Failure"'),
        (5, t0, None),
    ]
    root = fresh_dir(spark, "t_alerts")
    inbox = root + "/in"
    _drop(spark, spark.createDataFrame(rows[:1], RUN_NOTIFICATION_SCHEMA), inbox, "a")
    _drop(spark, spark.createDataFrame(rows[1:], RUN_NOTIFICATION_SCHEMA), inbox, "b")
    out = alerts.stream_failure_alerts(_stream(spark, RUN_NOTIFICATION_SCHEMA, inbox), root + "/out", root + "/ck")
    got = [(r.run_id, r.pipeline, r.first_received.hour, r.requests) for r in out.collect()]
    assert got == [("r1", "trips", t0.hour, 2)]
