"""Stored tables that are kept current, repaired, compared and summarised, against plain versions."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from ridestar.config import fresh_dir
from ridestar.jobs import common, upkeep
from ridestar.operators import star
from ridestar.operators.merge import upsert_by_key
from ridestar.plans import members, months, summaries
from ridestar.plans.releases import Releases
from ridestar.schemas import TRIP_COLUMNS


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_dimensions_equal_a_rebuild_after_each_batch(spark, odd):
    tables = Releases(fresh_dir(spark, "members"))
    silver = common.silver(spark, odd).select(*TRIP_COLUMNS)
    versions = upkeep.landed_versions(spark, odd).cache()
    merged = upsert_by_key(silver, versions, "trip_id")
    left = merged.filter("customer_id is null or customer_id <> 7")
    members.start(tables, silver)
    batches = [(merged, lambda: members.upsert_trips(spark, tables, versions)), (left, lambda: members.remove_trips(spark, tables, F.col("customer_id") == 7))]
    for trips, apply in batches:
        for _ in range(2):  # the second time changes nothing
            apply()
            same(star.dim_customer(trips), tables.read(spark, "customer_dimension"))
            same(star.dim_driver(trips), tables.read(spark, "driver_dimension"))
            counts = members.read_counts(spark, tables).groupBy("dimension").agg(F.sum("trips"), F.min("trips")).collect()
            assert {tuple(r) for r in counts} == {("customer", trips.count(), 1), ("driver", trips.count(), 1)}


def files(path):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(path) for n in names}


def test_repair_touches_only_the_months_given(spark, odd, tmp_path):
    assert_same(upkeep.partition_update(spark, odd), months.PARTITION_UPDATE_SQL, odd)
    path, silver = str(tmp_path / "trips"), common.silver(spark, odd)
    months.write_by_month(silver.union(silver), path)
    before, june = files(path), dt.date(2023, 6, 1)
    months.drop_repeats(spark, path, [june, dt.date(1999, 1, 1)])
    after = files(path)
    assert {f for f in before if "2023-06-01" not in f} == {f for f in after if "2023-06-01" not in f}
    assert all(after[f] == at for f, at in before.items() if "2023-06-01" not in f)
    stored = spark.read.parquet(path)
    in_june = F.trunc(F.to_date("trip_start_timestamp"), "MM") == F.lit(june)
    same(silver.filter(in_june).distinct(), stored.filter(F.col("month") == F.lit(june)))
    rows = stored.count()
    os.rename(f"{path}/month={june}", f"{path}/.month={june}-replaced-abc")  # here the Spark driver died
    months.drop_repeats(spark, path, [june])
    assert spark.read.parquet(path).count() == rows


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_profiles_of_periods(spark, request, folder):
    data = request.getfixturevalue(folder)
    trips = common.silver(spark, data).distinct().filter("trip_start_timestamp is not null")
    trips = trips.select(F.to_date("trip_start_timestamp").alias("day"), "customer_id", "total_fare", F.lower("trip_status").alias("status")).toPandas()
    trips["day"] = pd.to_datetime(trips["day"])
    found = upkeep.trip_profile_by_period(spark, data).collect()
    assert {(r.day, r.days) for r in found} == {(d.date(), n) for d in trips.day.unique() for n in (1, 7, 28)}
    for r in found:
        end = pd.Timestamp(r.day)
        part = trips[(trips.day <= end) & (trips.day > end - pd.Timedelta(days=r.days))]
        exact, fares = part.customer_id.nunique(), part.total_fare[part.status == "completed"].dropna()
        assert r.trips == len(part) and abs(r.customers - exact) <= max(1, 0.05 * exact)
        if len(fares):
            assert r.median_fare in set(fares) and max((fares < r.median_fare).mean(), (fares > r.median_fare).mean()) <= 0.52
        else:
            assert r.median_fare is None


def test_new_days_leave_other_summaries(spark, small, tmp_path):
    path, days = str(tmp_path / "days"), summaries.summarise_days(common.silver(spark, small))
    summaries.store_days(days.filter("day < '2023-06-10'"), path)
    before = files(path)
    summaries.store_days(days.filter("day >= '2023-06-10'"), path)
    assert {f: t for f, t in files(path).items() if f in before and "day=" in f} == {f: t for f, t in before.items() if "day=" in f}
    assert spark.read.parquet(path).count() == days.count()
