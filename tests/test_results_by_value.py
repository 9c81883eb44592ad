"""Results of small jobs, value by value, against plain Python."""

import datetime as dt
import re

from ridestar.jobs import common, ingest, reports
from ridestar.operators.models import demand_forecast


def test_first_trips_in_order(spark, odd):
    rows = common.silver(spark, odd).select("trip_id", "trip_start_timestamp", "driver_id").collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    for n in (100, len(rows) + 5):
        found = reports.first_trips(spark, odd, n).collect()
        assert [tuple(r)[:2] for r in found] == [tuple(r)[:2] for r in ordered[:n]]
        assert {tuple(r) for r in found} <= {tuple(r) for r in rows}


def test_start_timestamps_of_landed_lines(spark, odd):
    found = {(r.file_name, r.line_no): r for r in ingest.parse_start_timestamp(spark, odd).selectExpr("*", "unix_micros(start_ts) AS micros").collect()}
    lines = {(r.file_name, r.line_no): r.line.rstrip("\r\n") for r in common.landing_lines(spark, odd).collect() if r.file_name.startswith("Trip_Transaction")}
    headers = {f: min(n for g, n in lines if g == f and lines[g, n]) for f, _ in lines}
    wanted = {k: line for k, line in lines.items() if line and k[1] != headers[k[0]]}
    assert found.keys() == wanted.keys()
    for place, line in wanted.items():
        raw = line.split(",")[1]  # the first two fields hold no commas
        assert found[place].raw == raw
        parts = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?", raw)
        if parts:
            seconds = dt.datetime.fromisoformat(parts[1] + "+00:00").timestamp()
            assert found[place].micros == int(seconds) * 1_000_000 + int((parts[2] or "").ljust(6, "0")[:6])
        else:
            assert found[place].micros is None


def test_forecast_hours_are_utc_in_any_session(spark):
    start = "timestamp '2024-01-01 05:15:00 UTC'"
    trips = spark.range(1).selectExpr("id AS trip_id", "'Pune' AS source_city", f"{start} AS trip_start_timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        found = demand_forecast(trips).filter("forecast_trips > 0").selectExpr("unix_seconds(forecast_hour) % 86400 AS second").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.second for r in found] == [5 * 3600]
