"""Jobs that keep stored tables current, repair them and compare them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.jobs import common
from ridestar.operators import layers, merge
from ridestar.plans import members, months, snapshots, summaries
from ridestar.plans.releases import Releases
from ridestar.schemas import TRIP_COLUMNS
from ridestar.sources import landing


def landed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest cleaned version of every trip in the landed files, stored, as merges read it several times."""
    parsed = landing.parse_feed(common.landing_lines(spark, data_dir), landing.TRIP_FEED).filter("reason is null")
    cleaned = layers.silver_trips(parsed.select(*TRIP_COLUMNS, "landed_at", "line_no"))
    path = fresh_dir(spark, "landed-versions")
    merge.latest_per_key(cleaned, "trip_id", ["landed_at", "line_no"], TRIP_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def dimension_upkeep(spark: SparkSession, data_dir: str, customer_id: int = 7) -> DataFrame:
    """Merges the landed trips, then removes one customer's; returns the members of both dimensions after each."""
    tables = Releases(fresh_dir(spark, "members"))
    members.start(tables, common.silver(spark, data_dir).select(*TRIP_COLUMNS))
    members.upsert_trips(spark, tables, landed_versions(spark, data_dir))
    first = members.read_counts(spark, tables).withColumn("batch", F.lit(1))
    members.remove_trips(spark, tables, F.col("customer_id") == customer_id)
    second = members.read_counts(spark, tables).withColumn("batch", F.lit(2))
    return first.unionByName(second).select("batch", "dimension", "member_id", "member_name", "trips")


def partition_update(
    spark: SparkSession, data_dir: str, repair: Sequence[datetime.date] = (datetime.date(2023, 6, 1),)
) -> DataFrame:
    """Stores the trips by month and drops the repeated rows of the given months."""
    path = fresh_dir(spark, "trips-by-month")
    months.write_by_month(common.silver(spark, data_dir), path)
    before = spark.createDataFrame(months.count_by_month(spark, path).collect(), "month date, rows_before long")
    months.drop_repeats(spark, path, repair)
    after = months.count_by_month(spark, path).select(F.col("month").alias("same_month"), F.col("count").alias("rows_after"))
    repaired = F.coalesce(F.col("month").isin(list(repair)), F.lit(False)).alias("repaired")
    return before.join(after, F.col("month").eqNullSafe(F.col("same_month"))).select("month", "rows_before", "rows_after", repaired)


def layer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row that the merge of the landed trips has added, changed or removed."""
    old, new = fresh_dir(spark, "snapshot"), fresh_dir(spark, "snapshot")
    silver = common.silver(spark, data_dir).select(*TRIP_COLUMNS)
    snapshots.write_snapshot(silver, old)
    snapshots.write_snapshot(merge.upsert_by_key(silver, landed_versions(spark, data_dir), "trip_id"), new)
    return snapshots.snapshot_differences(spark, old, new)


def trip_profile_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, customers and median fare of the last day, week and four weeks, for every day."""
    path = fresh_dir(spark, "daily-summaries")
    summaries.store_days(summaries.summarise_days(common.silver(spark, data_dir)), path)
    return summaries.profile_periods(spark, path)
