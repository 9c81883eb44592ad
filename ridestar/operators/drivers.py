"""Drivers over time: which name was in use when, and which rides overlap.

One driver may have a large share of all trips.  So each driver's trips are split by
time, and what one stretch needs from the stretches before it is carried over in a
small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.operators.sql_common import SILVER_TRIPS_SQL

DAY = 86_400_000_000  # microseconds


def _day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(DAY))


def carry_forward(rows: DataFrame, key: str, time: str, value: str, days: int = 30) -> DataFrame:
    """Adds ``known``, the last non-null ``value`` of the key up to each row, and
    ``known_before``, the one up to the row before.

    ``rows`` has each (key, time) once.  Rows are sorted within stretches of
    ``days``.  The last value of each stretch is carried into the later ones.
    """
    stretches = rows.withColumn("stretch", F.floor(_day(F.col(time)) / days))
    last = stretches.groupBy(key, "stretch").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias("last"))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    within = Window.partitionBy(key, "stretch").orderBy(time)

    def up_to(end: int) -> Column:
        found = F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, end))
        return F.coalesce(found, F.col("carried"))

    both = stretches.join(carried, [key, "stretch"]).withColumns({"known": up_to(0), "known_before": up_to(-1)})
    return both.drop("stretch", "carried")


def names_in_use(silver: DataFrame) -> DataFrame:
    """For each instant at which a driver starts trips: the name in use, since when, and how many trips.

    At one instant the name of the highest trip id holds, and of its names the
    smallest.  An instant without a name keeps the one before.
    """
    named = F.when(F.col("driver_name").isNotNull(), F.struct((-F.col("trip_id")).alias("rank"), "driver_name"))
    instants = (
        silver.filter("driver_id is not null and trip_start_timestamp is not null")
        .groupBy("driver_id", "trip_start_timestamp")
        .agg(F.min(named)["driver_name"].alias("own_name"), F.count(F.lit(1)).alias("trips"))
    )
    named = carry_forward(instants, "driver_id", "trip_start_timestamp", "own_name")
    new = F.col("own_name").isNotNull() & ~F.col("own_name").eqNullSafe(F.col("known_before"))
    begins = named.select(
        "driver_id", "trip_start_timestamp", "trips", F.col("known").alias("driver_name"), F.when(new, F.col("trip_start_timestamp")).alias("begin")
    )
    return carry_forward(begins, "driver_id", "trip_start_timestamp", "begin").select(
        "driver_id", "trip_start_timestamp", "driver_name", F.col("known").alias("valid_from"), "trips"
    )


def name_history(in_use: DataFrame) -> DataFrame:
    """One row per driver and period of one name, from what ``names_in_use`` gives."""
    periods = in_use.filter("valid_from is not null").groupBy("driver_id", "driver_name", "valid_from").agg(F.sum("trips").alias("trips"))
    following = F.lead("valid_from").over(Window.partitionBy("driver_id").orderBy("valid_from"))
    return periods.select("driver_id", "driver_name", "valid_from", following.alias("valid_to"), "trips")


def with_one_name(silver: DataFrame, in_use: DataFrame) -> DataFrame:
    """The trips, each with the driver name in use at its start; without driver or start a trip keeps its own."""
    at = ["driver_id", "trip_start_timestamp"]
    names = in_use.select(*at, F.col("driver_name").alias("name_in_use"))
    name = F.coalesce("name_in_use", "driver_name")
    return silver.join(names, at, "left").withColumn("driver_name", name).select(*silver.columns)


def overlapping_trips(silver: DataFrame) -> DataFrame:
    """Each pair of one driver's completed rides that overlap in time, once.

    Of two overlapping rides, the later one starts while the earlier is under way.
    So a ride is looked up, on the day it starts, among those under way on that day.
    """
    rides = (
        silver.filter((F.lower("trip_status") == "completed") & F.col("driver_id").isNotNull())
        .filter("trip_end_timestamp > trip_start_timestamp")
        .groupBy("driver_id", "trip_id")
        .agg(F.min("trip_start_timestamp").alias("start"), F.max("trip_end_timestamp").alias("end"))
    )
    under_way = rides.select(
        "driver_id",
        F.explode(F.sequence(_day(F.col("start")), _day(F.col("end")))).alias("day"),
        F.struct("start", "trip_id").alias("first"),
        F.col("end").alias("first_end"),
    )
    starting = rides.select("driver_id", _day(F.col("start")).alias("day"), F.struct("start", "trip_id").alias("second"), F.col("end").alias("second_end"))
    pairs = under_way.join(starting, ["driver_id", "day"]).filter(
        (F.col("first") < F.col("second")) & (F.col("second.start") < F.col("first_end"))
    )
    return pairs.select(
        "driver_id",
        F.least("first.trip_id", "second.trip_id").alias("trip_id"),
        F.greatest("first.trip_id", "second.trip_id").alias("other_trip_id"),
        F.col("second.start").alias("overlap_start"),
        F.least("first_end", "second_end").alias("overlap_end"),
    )


DRIVER_NAME_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_TRIPS_SQL}) WHERE driver_id IS NOT NULL AND trip_start_timestamp IS NOT NULL),
ranked AS (
  SELECT driver_id, trip_start_timestamp AS moment, driver_name,
    row_number() OVER (PARTITION BY driver_id, trip_start_timestamp ORDER BY trip_id DESC, driver_name) AS k
  FROM s WHERE driver_name IS NOT NULL
),
changes AS (
  SELECT driver_id, moment, driver_name, lag(driver_name) OVER (PARTITION BY driver_id ORDER BY moment) AS earlier FROM ranked WHERE k = 1
),
periods AS (
  SELECT driver_id, driver_name, moment AS valid_from, lead(moment) OVER (PARTITION BY driver_id ORDER BY moment) AS valid_to
  FROM changes WHERE earlier IS DISTINCT FROM driver_name
)
SELECT p.driver_id, p.driver_name, valid_from, valid_to, count(*) AS trips
FROM periods p JOIN s ON s.driver_id = p.driver_id AND s.trip_start_timestamp >= valid_from
  AND (valid_to IS NULL OR s.trip_start_timestamp < valid_to)
GROUP BY ALL
"""
OVERLAPPING_DRIVER_TRIPS_SQL = f"""
WITH rides AS (
  SELECT driver_id, trip_id, min(trip_start_timestamp) AS s, max(trip_end_timestamp) AS e FROM ({SILVER_TRIPS_SQL})
  WHERE lower(trip_status) = 'completed' AND driver_id IS NOT NULL AND trip_end_timestamp > trip_start_timestamp
  GROUP BY ALL
)
SELECT a.driver_id, a.trip_id, b.trip_id AS other_trip_id, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM rides a JOIN rides b ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id AND a.s < b.e AND b.s < a.e
"""
