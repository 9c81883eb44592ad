"""A refresh changes all its tables or none; earlier refreshes can be read and returned to."""

import pytest

from ridestar.jobs import common, storage
from ridestar.plans.refresh import GOLD_TABLES, count_feed, erase_customer, refresh_ratings, refresh_trips
from ridestar.plans.warehouse import Warehouse
from ridestar.sources import sinks

TABLES = ["bronze_trips", "silver_trips", *GOLD_TABLES["trips"]]


def contents(spark, wh, release=None):
    """The rows of all trip tables, the gold ones by their catalog names unless a release is given."""
    by_name = {} if release else {t: spark.table(wh.qualified(t)) for t in GOLD_TABLES["trips"]}
    tables = {t: wh.releases("trips").read(spark, t, release) for t in TABLES} | by_name
    return {name: (table.columns, sorted(map(str, table.collect()))) for name, table in tables.items()}


def test_a_failure_at_any_table_changes_none(spark, small, monkeypatch):
    wh = Warehouse.fresh(spark, silver_files=1)
    trips = common.trips(spark, small).limit(200).cache()
    refresh_trips(trips.filter("trip_id % 2 = 0"), wh)
    before, write = contents(spark, wh), Warehouse.write_release
    for failing in TABLES:

        def broken(self, df, feed, release, table):
            rows = write(self, df, feed, release, table)
            if table == failing:
                raise OSError("made-up failure")
            return rows

        monkeypatch.setattr(Warehouse, "write_release", broken)
        with pytest.raises(OSError):
            refresh_trips(trips, wh)
        monkeypatch.undo()
        assert contents(spark, wh) == before, failing
    refresh_trips(trips, wh)
    assert contents(spark, wh)["bronze_trips"][1] == sorted(map(str, trips.collect()))


def test_rollback_reads_and_restores_the_first_refresh(spark, odd):
    found = {}
    for moment, table, rows in storage.trip_refresh_rollback(spark, odd).collect():
        found.setdefault(moment, {})[table] = rows
    assert found["as_of_1"] == found["restored"] == found["refresh_1"] != found["refresh_2"]
    assert set(found["refresh_1"]) == set(TABLES)
    landed = storage.with_landed_trips(spark, odd).count()
    assert found["refresh_1"]["bronze_trips"] == common.trips(spark, odd).count() < landed == found["refresh_2"]["date_dimension"]


def test_switches_and_erased_history(spark, small):
    wh = Warehouse.fresh(spark, silver_files=1)
    trips, ratings = common.trips(spark, small).limit(300), common.ratings(spark, small).limit(50)
    refresh_trips(trips, wh)
    releases = wh.releases("trips")
    first, rows = releases.current(spark), contents(spark, wh)
    refresh_trips(trips.limit(10), wh)
    assert contents(spark, wh, first) == {t: rows[t] for t in TABLES}
    with pytest.raises(ValueError):
        releases.return_to(spark, "r0")
    releases.return_to(spark, first)
    assert contents(spark, wh) == rows
    refresh_ratings(ratings, wh)
    someone = trips.filter("customer_id is not null").first()["customer_id"]
    erase_customer(spark, wh, someone)
    with pytest.raises(ValueError):
        releases.read(spark, "bronze_trips", first)
    stored = spark.read.parquet(f"{releases.root}/bronze_trips")
    assert stored.filter(f"customer_id = {someone}").count() == 0
    assert stored.count() == count_feed(spark, wh, "trips")["bronze_trips"]


def test_a_table_lost_between_two_renames_is_put_back(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    sinks._rename(spark, path, str(tmp_path / ".table-replaced-abc"))  # here the Spark driver died
    sinks.update_where(spark, path, sinks.F.col("id") > 2, {"id": sinks.F.lit(9)})
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 9, 9]


def test_names_can_pass_between_tables_and_views(spark, small):
    wh = Warehouse.fresh(spark, silver_files=1)
    ratings = common.ratings(spark, small)
    for _ in range(2):
        wh.publish(ratings.limit(3), "ride_rating_fact")
        assert spark.table(wh.qualified("ride_rating_fact")).count() == 3
        refresh_ratings(ratings, wh)
        assert spark.table(wh.qualified("ride_rating_fact")).count() == ratings.count()
