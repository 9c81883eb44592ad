"""Inputs and failures that once cost data: long fields, bad headers, invalid JSON, broken replacements."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ridestar.operators.components import connected_components
from ridestar.operators.models import demand_forecast
from ridestar.operators.reporting import run_status_messages
from ridestar.sources import landing, sinks

LINES = "file_name string, line_no int, line string, landed_at timestamp"
NOW = datetime.datetime(2024, 1, 1)


def test_a_quoted_field_of_a_megabyte_parses(spark):
    header = ",".join(landing.RATING_FEED.columns)
    long = '"' + 'x,""y' * 200_000 + '"'
    rows = [("Ride_Rating_1.csv", 1, header, NOW), ("Ride_Rating_1.csv", 2, f"1,5,4,7,{long}", NOW)]
    got = landing.accepted(landing.parse_feed(spark.createDataFrame(rows, LINES), landing.RATING_FEED), landing.RATING_FEED).collect()
    assert [r["driver_id"] for r in got] == ['x,"y' * 200_000]


def test_a_file_with_only_a_bad_header_is_quarantined(spark):
    rows = spark.createDataFrame([("Ride_Rating_1.csv", 1, "trip_id,wrong", NOW)], LINES)
    got = landing.rejected(landing.parse_feed(rows, landing.RATING_FEED)).collect()
    assert [(r["line_no"], r["reason"]) for r in got] == [(1, "bad_header")]


@pytest.mark.parametrize("body", ["{'Pipeline': 'p'}", '{"Pipeline": "p"} x', '{"Pipeline": "p", "Time": NaN}', '{"Pipeline": "p"},{}'])
def test_invalid_json_renders_empty(spark, body):
    rows = spark.createDataFrame([(1, body), (2, '{"Pipeline": "p"}')], "request_id long, body string")
    got = {r["request_id"]: r["subject"] for r in run_status_messages(rows).collect()}
    assert got == {1: " - ", 2: " - p"}


@pytest.mark.parametrize("failing", [1, 2])
def test_a_failed_replacement_keeps_the_old_table(spark, tmp_path, monkeypatch, failing):
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    rename, calls = sinks._rename, []

    def fail(*args):
        calls.append(args)
        if len(calls) == failing:
            raise OSError("made-up failure")
        rename(*args)

    monkeypatch.setattr(sinks, "_rename", fail)
    with pytest.raises(OSError):
        sinks.overwrite(spark.range(9), path, staged=True)
    assert spark.read.parquet(path).count() == 5
    monkeypatch.undo()
    sinks.overwrite(spark.read.parquet(path).filter("id > 1"), path, staged=True)
    assert spark.read.parquet(path).count() == 3
    assert os.listdir(tmp_path) == ["table"]


def test_a_long_chain_is_one_component(spark):
    n = 500
    links = spark.range(n - 1).select("id", (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(900, 901), (7, 7)]))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(n)}, 900: 900, 901: 900}


def test_forecast_covers_every_hour_and_all_history(spark):
    first = datetime.datetime(2024, 1, 1, 5)  # a Monday
    rows = [(i, "Pune", first + datetime.timedelta(days=7 * i)) for i in range(10)]
    got = demand_forecast(spark.createDataFrame(rows, "trip_id long, source_city string, trip_start_timestamp timestamp")).collect()
    assert len(got) == 168
    assert [(r["forecast_hour"].hour, r["forecast_hour"].weekday()) for r in got if r["forecast_trips"]] == [(5, 0)]
    assert sum(r["forecast_trips"] for r in got) == pytest.approx(1.0, abs=0.11)
