"""Keeps the customer and driver dimensions current from changed trips alone.

Next to each dimension a table counts the trips of every (id, name) pair.  A batch
adds the pairs of the trips that it adds and takes off those of the trips that it
removes.  A pair enters the dimension with its first trip and leaves it with its last.
The trips, the counts and the dimensions switch together, so a batch that fails
changes nothing, and one that is applied again finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators import star
from ridestar.operators.merge import upsert_by_key
from ridestar.plans.releases import Releases

TRIPS = "silver_trips"
MEMBERS = {"customer": ["customer_id", "customer_name"], "driver": ["driver_id", "driver_name"]}
BUILDERS = {"customer": star.dim_customer, "driver": star.dim_driver}


def changed_counts(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The counts after a batch.  Grouping takes nulls in ids and names as values."""
    pair = [c for c in counts.columns if c != "trips"]
    signed = [rows.groupBy(*pair).agg((F.count(F.lit(1)) * sign).alias("trips")) for rows, sign in ((added, 1), (removed, -1))]
    total = counts.unionByName(signed[0]).unionByName(signed[1]).groupBy(*pair).agg(F.sum("trips").alias("trips"))
    return total.filter("trips <> 0")


def _store(tables: Releases, trips: DataFrame, counts: dict[str, DataFrame]) -> None:
    spark, release = trips.sparkSession, tables.new_name()
    save = lambda rows, table: rows.write.format(tables.fmt).save(tables.path(table, release))
    save(trips, TRIPS)
    for name, count in counts.items():
        save(count, f"{name}_counts")
        stored = spark.read.format(tables.fmt).load(tables.path(f"{name}_counts", release))
        save(BUILDERS[name](stored), f"{name}_dimension")
    tables.switch(spark, release)


def start(tables: Releases, silver: DataFrame) -> None:
    """Stores the trips and builds counts and dimensions from all of them, once."""
    _store(tables, silver, {name: silver.groupBy(*pair).agg(F.count(F.lit(1)).alias("trips")) for name, pair in MEMBERS.items()})


def upsert_trips(spark: SparkSession, tables: Releases, versions: DataFrame) -> None:
    """Replaces the trips whose id is in ``versions``, which has one row per id, and adds the new ones."""
    trips = tables.read(spark, TRIPS)
    replaced = trips.join(versions.select("trip_id"), "trip_id", "left_semi")
    _apply(spark, tables, upsert_by_key(trips, versions, "trip_id"), replaced, versions)


def remove_trips(spark: SparkSession, tables: Releases, condition: Column) -> None:
    """Removes the trips for which the condition is true."""
    trips, hit = tables.read(spark, TRIPS), F.coalesce(condition, F.lit(False))
    _apply(spark, tables, trips.filter(~hit), trips.filter(hit), trips.limit(0))


def _apply(spark: SparkSession, tables: Releases, trips: DataFrame, removed: DataFrame, added: DataFrame) -> None:
    counts = {name: changed_counts(tables.read(spark, f"{name}_counts"), removed, added) for name in MEMBERS}
    _store(tables, trips, counts)


def read_counts(spark: SparkSession, tables: Releases) -> DataFrame:
    """Both counts as ``dimension``, ``member_id``, ``member_name`` and ``trips``."""
    found = [
        tables.read(spark, f"{name}_counts").select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("member_id"), F.col(label).alias("member_name"), "trips"
        )
        for name, (key, label) in MEMBERS.items()
    ]
    return found[0].unionByName(found[1])
