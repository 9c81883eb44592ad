"""Hand-written cases with small made-up rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.functions import dates, placeholders
from ridestar.functions.text import canonicalize_values, override_by_key, trim_string_columns
from ridestar.operators import layers, reporting
from ridestar.schemas import LANDING_SCHEMA
from ridestar.sources import landing, sinks
from ridestar.sources.tables import count_data_files, scan_layer
from ridestar.config import fresh_dir

UTC = dt.timezone.utc


def test_trim_spaces_only(spark):
    df = spark.createDataFrame([(" x ",), ("   ",), (None,), ("x\t",), (" y ",)], "s string")
    got = [r[0] for r in trim_string_columns(df).collect()]
    assert got == ["x", "", None, "x\t", " y "]


def test_cleaning_order_and_case(spark):
    df = spark.createDataFrame(
        [("A1 ", "Old", " Delhi "), ("A10", "Ten", "delhi"), (None, "Nobody", "Salem"), ("a1", "Low", None)],
        "driver_id string, driver_name string, source_city string",
    ).withColumn("destination_city", F.col("source_city"))
    out = layers.silver_trips(df).collect()
    assert [r.driver_name for r in out] == ["Ram", "Ten", "Nobody", "Low"]
    assert [r.source_city for r in out] == ["New Delhi", "delhi", "Salem, Tamil Nadu", None]
    assert [r.destination_city for r in out] == ["New Delhi", "delhi", "Salem, Tamil Nadu", None]
    again = layers.silver_trips(layers.silver_trips(df)).collect()
    assert again == out


def test_calendar_week_beside_year_and_due_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 12, tzinfo=UTC),), (dt.datetime(2024, 2, 25, 23, 30, tzinfo=UTC),), (None,)],
        "ts timestamp",
    )
    parts = dates.calendar_parts("ts")
    rows = df.select(*[v.alias(k) for k, v in parts.items()], dates.due_date("ts").alias("due"),
                     dates.utc_date("ts").alias("d")).collect()
    assert tuple(rows[0])[:5] == (2023, 1, 1, 1, 52)
    assert rows[1].due == dt.date(2024, 3, 3) and rows[1].d == dt.date(2024, 2, 25)
    assert all(v is None for v in rows[2])


def test_utc_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 25, 23, 30, tzinfo=UTC),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(dates.utc_date("ts"), dates.utc_hour("ts")).first()
        assert r[0] == dt.date(2024, 2, 25) and r[1] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_placeholder_values(spark):
    df = spark.createDataFrame([(37,), (None,), (0,), (-3,)], "id bigint")
    rows = df.select(
        placeholders.hash_draw("customer_age", "id").alias("u"),
        placeholders.customer_age("id").alias("age"),
        placeholders.customer_gender("id").alias("g"),
    ).collect()
    assert rows[0].u == 1104086256 and rows[0].age == 18
    assert rows[1].age == 58 and rows[1].g is None
    assert [r.g for r in rows] == ["F", None, "M", "F"]


def test_sql_functions_equal_column_functions(spark):
    placeholders.register_sql_functions(spark)
    df = spark.createDataFrame([("A1",), (None,), ("A77",)], "d string")
    df.createOrReplaceTempView("placeholder_input")
    sql = spark.sql("SELECT driver_age(d), driver_gender(d) FROM placeholder_input").collect()
    col = df.select(placeholders.driver_age("d"), placeholders.driver_gender("d")).collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in col]


def test_parse_timestamp_text(spark):
    df = spark.createDataFrame(
        [("2024-02-01T02:21:02.0181027",), ("2024-02-01T02:21:02",), ("not a time",), ("",), ("2024-02-30T00:00:00",)],
        "t string",
    )
    got = [r[0] for r in df.select(F.unix_micros(dates.parse_iso_timestamp("t"))).collect()]
    base = int(dt.datetime(2024, 2, 1, 2, 21, 2, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base + 18102, base, None, None, None]


def _lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text, start=1):
            rows.append((name, i, line, dt.datetime(2024, 3, 1, tzinfo=UTC)))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


RATING_HEADER = "trip_id,customer_rating,driver_rating,customer_id,driver_id\r\n"


def test_rating_csv_rules(spark):
    # Made-up landed files for the test.
    lines = _lines(
        spark,
        {
            "Ride_Rating_1.csv": ["\r\n", RATING_HEADER, "1,5,4,10,A1 \r\n", "2,five,4,10,A2\r\n",
                                  "3,,2,11,A3\r\n", "4,1,2\r\n", "\n", "5,1,2,3,A5"],
            "Ride_Rating_2.csv": ["TRIP_ID,Customer_Rating,driver_rating,customer_id,driver_id\n", "6,1,1,1,A6\n"],
            "Ride_Rating_3.csv": ["customer_rating,trip_id,driver_rating,customer_id,driver_id\n", "7,1,1,1,A7\n"],
            "Ride_Rating_4.csv": [""],
            "Other.csv": [RATING_HEADER, "8,1,1,1,A8"],
        },
    )
    parsed = landing.parse_feed(lines, landing.RATING_FEED)
    good = {r.trip_id: r for r in landing.accepted(parsed, landing.RATING_FEED).collect()}
    assert sorted(good) == [1, 3, 5, 6]
    assert good[1].driver_id == "A1 " and good[3].customer_rating is None
    bad = {(r.source_file, r.line_no): r.reason for r in landing.rejected(parsed).collect()}
    assert bad[("Ride_Rating_1.csv", 4)] == "bad_value:customer_rating"
    assert bad[("Ride_Rating_1.csv", 6)] == "field_count_not_5"
    assert bad[("Ride_Rating_3.csv", 2)] == "bad_header"


def test_trip_csv_quoting_and_fraction(spark):
    header = (
        "trip_id,trip_start_timestamp,trip_end_timestamp,driver_id,driver_name,source_location_address1,"
        "source_city,source_province_state,source_country,destination_location_address1,destination_city,"
        "destination_province_state,destination_country,total_distance,total_fare,trip_status,"
        "delay_start_time_mins,payment_method,payment_Status,customer_id,customer_name\r\n"
    )
    ok = ('1,2024-02-01T00:11:57.4241355,,A1,Ram,"12, Lake ""View"" Rd",Delhi,DL,India,,Agra,UP,India,'
          "3,55,Completed,4,Cash,Cleared,245,Zuyemi\r\n")
    bad_int = ok.replace(",3,55,", ",3km,55,").replace("1,2024", "2,2024", 1)
    bad_quote = ok.replace('"12, Lake ""View"" Rd"', '12 "Lake"').replace("1,2024", "3,2024", 1)
    lines = _lines(spark, {"Trip_Transaction_1.csv": ["\r\n", header, ok, bad_int, bad_quote, "\r\n"]})
    parsed = landing.parse_feed(lines, landing.TRIP_FEED)
    good = landing.accepted(parsed, landing.TRIP_FEED).collect()
    assert len(good) == 1
    r = good[0]
    assert r.source_location_address1 == '12, Lake "View" Rd'
    assert r.trip_end_timestamp is None
    assert r.trip_start_timestamp.replace(tzinfo=None) == dt.datetime(2024, 2, 1, 0, 11, 57, 424135)
    reasons = sorted(x.reason for x in landing.rejected(parsed).collect())
    assert reasons == ["bad_quoting", "bad_value:total_distance"]


def test_landed_files_read_from_text(spark, tmp_path):
    # Made-up landed file for the test.
    (tmp_path / "Ride_Rating_9.csv").write_bytes(("\r\n" + RATING_HEADER + "1,5,4,10,A1\r\n2,3,3,3,A2").encode())
    lines = landing.read_landed_files(spark, str(tmp_path), str(tmp_path) + "-lines")
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, "\r\n"), (2, RATING_HEADER), (3, "1,5,4,10,A1\r\n"), (4, "2,3,3,3,A2")]
    assert landing.accepted(landing.parse_feed(lines, landing.RATING_FEED), landing.RATING_FEED).count() == 2


def _event(subject, etype="Microsoft.Storage.BlobCreated", api="PutBlob", length=10):
    return ("e", "t", subject, etype, dt.datetime(2024, 1, 1, tzinfo=UTC), (api, None, length, None, None, None), "1")


def test_run_status_rendering(spark):
    # Made-up run-status requests for the test.
    rows = [
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), '{"Success/Failure": "Failure", "Pipeline": "p", "PipelinerunId": "r1", "Message": "caf\\u00e9"}'),
        (2, dt.datetime(2024, 1, 1, tzinfo=UTC), '{"Pipeline": "p"'),
        (3, dt.datetime(2024, 1, 1, tzinfo=UTC), None),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    out = {r.request_id: r for r in reporting.run_status_messages(df).collect()}
    assert out[1].subject == "Failure - p" and out[1].run_id == "r1"
    assert out[1].body == "<p>Failure</p><p></p><p>p</p><p></p><p>café</p><br><br>"
    assert out[2].body == "<p></p><p></p><p></p><p></p><p></p><br><br>" and out[2].subject == " - "
    assert out[3].run_id is None and out[3].importance == "Normal"


def test_column_profile_types(spark):
    df = spark.createDataFrame([(9, None, "A9"), (10, None, "A10")], "n int, empty string, s string")
    prof = {r.column_name: r for r in reporting.column_profile(df).collect()}
    assert (prof["n"].min_value, prof["n"].max_value) == ("9", "10")
    assert (prof["s"].min_value, prof["s"].max_value) == ("A10", "A9")
    assert prof["empty"].min_value is None and prof["empty"].null_count == 2
    assert prof["n"].num_records == 2


def test_merge_schema_and_type_conflict(spark):
    path = fresh_dir(spark, "merge")
    sinks.overwrite_merge_schema(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    sinks.overwrite_merge_schema(spark.createDataFrame([(2, 3.5)], "A int, c double"), path)
    got = scan_layer(spark, path)
    assert got.columns == ["a", "b", "c"] and [tuple(r) for r in got.collect()] == [(2, None, 3.5)]
    with pytest.raises(ValueError):
        sinks.overwrite_merge_schema(spark.createDataFrame([("z",)], "a string"), path)
    assert [tuple(r) for r in scan_layer(spark, path).collect()] == [(2, None, 3.5)]


def test_update_where_null_condition_and_failure(spark):
    path = fresh_dir(spark, "update")
    df = spark.createDataFrame([("A1", "x"), (None, "y"), ("A1 ", "z")], "driver_id string, driver_name string")
    sinks.overwrite(df, path)
    sinks.update_where(spark, path, F.col("driver_id") == "A1", {"driver_name": F.lit("Ram")})
    got = {r.driver_name: r.driver_id for r in scan_layer(spark, path).collect()}
    assert got == {"Ram": "A1", "y": None, "z": "A1 "}
    with pytest.raises(Exception):
        sinks.update_where(spark, path, F.col("driver_id") == "A1",
                           {"driver_name": F.raise_error(F.lit("boom"))})
    assert scan_layer(spark, path).count() == 3


def test_compacted_file_count(spark):
    path = fresh_dir(spark, "compact")
    df = spark.range(1000).repartition(7)
    sinks.overwrite_compacted(df, path, num_files=1)
    assert count_data_files(spark, path) == 1 and scan_layer(spark, path).count() == 1000


def test_layer_read_names_format(spark):
    path = fresh_dir(spark, "orc")
    sinks.overwrite(spark.createDataFrame([(1,)], "a int"), path, fmt="orc")
    assert scan_layer(spark, path, "orc").count() == 1


def test_upsert_by_key(spark):
    from ridestar.operators import merge

    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(1, "A", 1, 5), (1, "B", 2, 1), (4, "D", 1, 1)], "k int, v string, t int, n int")
    src = merge.latest_per_key(source, "k", ["t", "n"], ["k", "v"])
    got = sorted(tuple(r) for r in merge.upsert_by_key(target, src, "k").collect())
    assert got == [(1, "B"), (2, "b"), (3, "c"), (4, "D")]
    again = sorted(tuple(r) for r in merge.upsert_by_key(merge.upsert_by_key(target, src, "k"), src, "k").collect())
    assert again == got


def test_profile_observed_on_write_equals_scan(spark, small):
    from pyspark.sql import Observation

    from ridestar.jobs import common

    trips = common.trips(spark, small)
    obs = Observation("profile_test")
    path = fresh_dir(spark, "profiled")
    sinks.overwrite(trips.observe(obs, *reporting.profile_metrics(trips)), path)
    observed = sorted(tuple(r) for r in reporting.profile_from_metrics(spark, trips, obs.get).collect())
    scanned = sorted(tuple(r) for r in reporting.column_profile(scan_layer(spark, path)).collect())
    assert observed == scanned


def test_single_layer_jobs_save_their_audit_row(spark, small, monkeypatch):
    from ridestar.jobs import storage
    from ridestar.plans.warehouse import Warehouse

    made = []
    fresh = Warehouse.fresh
    monkeypatch.setattr(Warehouse, "fresh", lambda *a, **k: made.append(fresh(*a, **k)) or made[-1])
    for job in (storage.bronze_trip_snapshot, storage.gold_rating_fact):
        rows = job(spark, small).count()
        assert [r["rows_written"] for r in spark.read.parquet(made[-1].audit_path).collect()] == [rows]
