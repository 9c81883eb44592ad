"""Jobs that write layers and catalog tables, read back and compared with
their DuckDB statements; refresh reruns; write audits."""

import pytest

from oracle import assert_same
from ridestar.jobs import common, events, reports, storage
from ridestar.operators import star
from ridestar.plans.refresh import erase_customer, refresh_ratings, refresh_trips
from ridestar.plans.warehouse import Warehouse

CASES = {
    "bronze_trip_snapshot": (storage.bronze_trip_snapshot, storage.BRONZE_TRIP_SNAPSHOT_SQL),
    "bronze_rating_snapshot": (storage.bronze_rating_snapshot, storage.BRONZE_RATING_SNAPSHOT_SQL),
    "silver_trips": (storage.silver_trips, storage.SILVER_TRIPS_SQL),
    "silver_ratings": (storage.silver_ratings, storage.SILVER_RATINGS_SQL),
    "gold_customer_dimension": (storage.gold_customer_dimension, star.GOLD_CUSTOMER_DIMENSION_SQL),
    "gold_driver_dimension": (storage.gold_driver_dimension, star.GOLD_DRIVER_DIMENSION_SQL),
    "gold_date_dimension": (storage.gold_date_dimension, star.GOLD_DATE_DIMENSION_SQL),
    "gold_location_dimension": (storage.gold_location_dimension, star.GOLD_LOCATION_DIMENSION_SQL),
    "gold_payment_status_dimension": (storage.gold_payment_status_dimension, star.GOLD_PAYMENT_STATUS_DIMENSION_SQL),
    "gold_trip_fact": (storage.gold_trip_fact, star.GOLD_TRIP_FACT_SQL),
    "gold_rating_fact": (storage.gold_rating_fact, star.GOLD_RATING_FACT_SQL),
    "trip_dashboard": (storage.trip_dashboard, star.TRIP_DASHBOARD_SQL),
    "gold_table_readback": (storage.gold_table_readback, star.GOLD_TRIP_FACT_SQL),
    "catalog_table_publish": (storage.catalog_table_publish, star.GOLD_RATING_FACT_SQL),
    "table_recreate": (storage.table_recreate, star.GOLD_RATING_FACT_SQL),
    "layer_read_by_format": (storage.layer_read_by_format, storage.LAYER_READ_BY_FORMAT_SQL),
    "overwrite_merge_schema": (storage.overwrite_merge_schema, storage.OVERWRITE_MERGE_SCHEMA_SQL),
    "overwrite_compacted": (storage.overwrite_compacted, storage.OVERWRITE_COMPACTED_SQL),
    "append_rerun": (storage.append_rerun, storage.APPEND_RERUN_SQL),
    "conditional_trip_update": (storage.conditional_trip_update, storage.CONDITIONAL_TRIP_UPDATE_SQL),
    "trip_refresh": (storage.trip_refresh, storage.TRIP_REFRESH_SQL),
    "rating_refresh": (storage.rating_refresh, storage.RATING_REFRESH_SQL),
    "load_audit": (events.load_audit, storage.LOAD_AUDIT_SQL),
    "sql_placeholder_functions": (reports.sql_placeholder_functions, star.GOLD_DRIVER_DIMENSION_SQL),
    "calendar_parts": (reports.calendar_parts, reports.CALENDAR_PARTS_SQL),
    "date_text_roundtrip": (reports.date_text_roundtrip, reports.DATE_TEXT_ROUNDTRIP_SQL),
    "customer_age": (reports.customer_age, reports.CUSTOMER_AGE_SQL),
    "driver_gender": (reports.driver_gender, reports.DRIVER_GENDER_SQL),
    "driver_lookup": (reports.driver_lookup, reports.DRIVER_LOOKUP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_storage_job_matches_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)


def test_trip_refresh_rerun_changes_nothing(spark, small):
    wh = Warehouse.fresh(spark, silver_files=2)
    trips = common.trips(spark, small)
    first = refresh_trips(trips, wh)
    snapshot = {t: sorted(map(tuple, spark.table(wh.qualified(t)).collect()), key=str) for t in
                ["customer_dimension", "trip_transaction_fact"]}
    second = refresh_trips(trips, wh)
    assert first == second
    for t, rows in snapshot.items():
        assert sorted(map(tuple, spark.table(wh.qualified(t)).collect()), key=str) == rows
    audit = sorted(tuple(r) for r in wh.audit_log(spark).filter("table_name = 'bronze_trips'").collect())
    n = trips.count()
    assert audit == [("bronze_trips", 0, "overwrite", n), ("bronze_trips", 1, "overwrite", n)]


def test_gold_plans_have_no_exchange(spark, small):
    silver = common.silver(spark, small)
    for name in ["date_dimension", "location_dimension", "payment_status_dimension", "trip_transaction_fact"]:
        plan = star.gold_builders()[name](silver)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan, name


def test_cleaning_reads_only_needed_columns(spark, small):
    plan = reports.trips_by_source_city(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_city:string>" in plan


def test_erased_customer_leaves_every_table(spark, odd):
    def stored(wh):
        tables = {f"{layer}_{feed}": wh.read(spark, layer, feed) for layer in ("bronze", "silver") for feed in ("trips", "ratings")}
        tables |= {t: spark.table(wh.qualified(t)) for t in [*star.gold_builders(), "ride_rating_fact"]}
        return {name: sorted(map(str, table.collect())) for name, table in tables.items()}

    trips, ratings = common.trips(spark, odd), common.ratings(spark, odd)
    stays = "customer_id is null or customer_id <> 7"
    wh = Warehouse.fresh(spark, silver_files=2)
    refresh_trips(trips.filter(stays), wh)
    refresh_ratings(ratings.filter(stays), wh)
    want = stored(wh)
    refresh_trips(trips, wh)
    refresh_ratings(ratings, wh)
    before = {name: len(rows) for name, rows in stored(wh).items()}
    report = {r[0]: tuple(r)[1:] for r in erase_customer(spark, wh, 7).collect()}
    assert stored(wh) == want
    assert report == {name: (before[name], before[name] - len(rows), len(rows)) for name, rows in want.items()}
    assert report["bronze_trips"][1] > 0
    assert {r["rows_removed"] for r in erase_customer(spark, wh, 7).collect()} == {0}
