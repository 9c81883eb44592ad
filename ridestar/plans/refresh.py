"""Full refreshes of the trip side and the rating side of the warehouse.

Each refresh reads the whole operational table, writes bronze anew (keeping
old columns), reads bronze back to build silver, reads silver back to
build gold, and then switches to all new tables at once.  Reading each layer back from storage cuts the lineage, so a
lost executor recomputes from the last written layer, and each gold table
scans only the silver columns it needs.  The two refreshes share no table
and may run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.operators import layers, star
from ridestar.plans.warehouse import Warehouse
from ridestar.sources.sinks import ensure_database, merged_schema_frame
from ridestar.sources.tables import delete_path, path_exists, scan_layer

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)

TRIP_GOLD_TABLES = [
    "customer_dimension",
    "driver_dimension",
    "date_dimension",
    "location_dimension",
    "payment_status_dimension",
    "trip_transaction_fact",
]


def _report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), REPORT_SCHEMA)


def refresh_trips(
    trips: DataFrame,
    wh: Warehouse,
    rules: layers.CleaningRules = layers.DEFAULT_RULES,
    seed: int = 42,
    due_days: int = 7,
    parallel_publishes: int = 3,
) -> dict[str, int]:
    """Bronze, silver and the six gold trip tables; returns row counts.

    All eight change together at the end.  A refresh that fails before changes
    none of them and can simply be run again.
    """
    gold = star.gold_builders(seed, due_days)
    return _refresh(trips, wh, "trips", lambda bronze: layers.silver_trips(bronze, rules), gold, parallel_publishes)


def refresh_ratings(ratings: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Bronze, silver and the gold rating fact, changed together; returns row counts."""
    return _refresh(ratings, wh, "ratings", layers.silver_ratings, {"ride_rating_fact": star.fact_rating})


def _refresh(
    rows: DataFrame,
    wh: Warehouse,
    feed: str,
    clean: Callable[[DataFrame], DataFrame],
    gold: Mapping[str, Callable[[DataFrame], DataFrame]],
    parallel_writes: int = 1,
) -> dict[str, int]:
    """Writes all tables of a feed as a new release and makes it the current one.

    The gold tables only read silver, so up to ``parallel_writes`` of them are
    written at once: Spark runs the concurrent jobs side by side and small
    stages no longer leave cores idle.
    """
    spark, releases = rows.sparkSession, wh.releases(feed)
    release = releases.new_name()
    bronze_name, silver_name = f"bronze_{feed}", f"silver_{feed}"
    path = lambda table: releases.path(table, release)
    try:
        if releases.current(spark):
            rows = merged_schema_frame(releases.read(spark, bronze_name), rows)
        counts = {bronze_name: wh.write_release(rows, feed, release, bronze_name)}
        cleaned = wh.silver_parts(clean(scan_layer(spark, path(bronze_name), wh.fmt)), path(bronze_name))
        counts[silver_name] = wh.write_release(cleaned, feed, release, silver_name)
        silver = scan_layer(spark, path(silver_name), wh.fmt)
        built = {table: build(silver) for table, build in gold.items()}
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            written = {t: pool.submit(wh.write_release, rows, feed, release, t) for t, rows in built.items()}
        counts |= {table: done.result() for table, done in written.items()}
    except BaseException:
        for table in (bronze_name, silver_name, *gold):
            if path_exists(spark, path(table)):
                delete_path(spark, path(table))
        raise
    releases.switch(spark, release)
    ensure_database(spark, wh.database, wh.database_location)
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        named = [pool.submit(releases.name_table, spark, t, rows.columns, wh.database) for t, rows in built.items()]
    for name in named:
        name.result()
    wh.record_writes(spark, counts)
    return counts


def trip_refresh_report(trips: DataFrame, wh: Warehouse, **kwargs) -> DataFrame:
    return _report(trips.sparkSession, refresh_trips(trips, wh, **kwargs))


def rating_refresh_report(ratings: DataFrame, wh: Warehouse) -> DataFrame:
    return _report(ratings.sparkSession, refresh_ratings(ratings, wh))


GOLD_TABLES = {"trips": TRIP_GOLD_TABLES, "ratings": ["ride_rating_fact"]}


def count_feed(spark: SparkSession, wh: Warehouse, feed: str, release: str | None = None) -> dict[str, int]:
    """Rows of every stored table of a feed, by its name in the reports: now, or in an earlier release."""
    tables = [f"bronze_{feed}", f"silver_{feed}", *GOLD_TABLES[feed]]
    return {table: wh.releases(feed).read(spark, table, release).count() for table in tables}


def count_stored(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Rows of every table that the two refreshes store."""
    return count_feed(spark, wh, "trips") | count_feed(spark, wh, "ratings")


def erase_customer(spark: SparkSession, wh: Warehouse, customer_id: int) -> DataFrame:
    """Erases one customer from all stored tables of both feeds.

    Some tables hold the customer's trips without naming the customer, so all
    are built anew from the bronze rows that stay.  Earlier releases of the
    tables are emptied and can't be returned to.  A run that fails can be repeated.
    """
    before = count_stored(spark, wh)
    left = {}
    for feed, run in (("trips", refresh_trips), ("ratings", refresh_ratings)):
        rows = wh.read(spark, "bronze", feed)
        counts = run(rows.filter(~F.col("customer_id").eqNullSafe(F.lit(customer_id))), wh)
        releases = wh.releases(feed)
        releases.switch(spark, releases.current(spark), closes=True)
        releases.empty_others(spark, list(counts))
        left |= counts
    return spark.createDataFrame(
        [(table, n, n - left[table], left[table]) for table, n in before.items()],
        "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint",
    )
