"""Jobs that write layers and catalog tables and return what they read back.

Each run keeps its tables in a fresh warehouse folder (``Warehouse.fresh``).
The gold names lie in the catalog database ``gold`` and show the tables of the
run that published them last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.jobs import common
from ridestar.operators import drivers, layers, quality, star
from ridestar.plans import refresh
from ridestar.plans.warehouse import Warehouse
from ridestar.schemas import RATING_COLUMNS, TRIP_COLUMNS
from ridestar.sources import landing, sinks
from ridestar.sources.tables import count_data_files, scan_layer
from ridestar.operators.sql_common import SILVER_TRIPS_SQL as _SILVER
from ridestar.operators.sql_common import utc_date_sql as _d


def bronze_trip_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.write_bronze(common.trips(spark, data_dir), "trips")
    wh.flush_audit(spark)
    return wh.read(spark, "bronze", "trips")


def bronze_rating_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.write_bronze(common.ratings(spark, data_dir), "ratings")
    wh.flush_audit(spark)
    return wh.read(spark, "bronze", "ratings")


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze snapshot, then the cleaned silver trips in a set number of files."""
    wh = Warehouse.fresh(spark)
    wh.write_bronze(common.trips(spark, data_dir), "trips")
    wh.write_silver(layers.silver_trips(wh.read(spark, "bronze", "trips")), "trips")
    wh.flush_audit(spark)
    return wh.read(spark, "silver", "trips").select(*TRIP_COLUMNS)


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.write_bronze(common.ratings(spark, data_dir), "ratings")
    wh.write_silver(layers.silver_ratings(wh.read(spark, "bronze", "ratings")), "ratings")
    wh.flush_audit(spark)
    return wh.read(spark, "silver", "ratings").select(*RATING_COLUMNS)


def _publish_gold(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    build = star.gold_builders()[table]
    wh.publish(build(common.silver(spark, data_dir)), table)
    wh.flush_audit(spark)
    return spark.table(wh.qualified(table))


def gold_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "customer_dimension")


def gold_driver_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "driver_dimension")


def gold_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "date_dimension")


def gold_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "location_dimension")


def gold_payment_status_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "payment_status_dimension")


def gold_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_gold(spark, data_dir, "trip_transaction_fact")


def gold_rating_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.publish(star.fact_rating(layers.silver_ratings(common.ratings(spark, data_dir))), "ride_rating_fact")
    wh.flush_audit(spark)
    return spark.table(wh.qualified("ride_rating_fact"))


def trip_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    ratings = layers.silver_ratings(common.ratings(spark, data_dir))
    wh.publish(star.trip_dashboard(common.silver(spark, data_dir), ratings), "trip_dashboard")
    wh.flush_audit(spark)
    return spark.table(wh.qualified("trip_dashboard"))


def trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full trip refresh; one row per written table with its row count."""
    wh = Warehouse.fresh(spark)
    return refresh.trip_refresh_report(common.trips(spark, data_dir), wh)


def with_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational trips followed by every accepted row of the landed trip files."""
    parsed = landing.parse_feed(common.landing_lines(spark, data_dir), landing.TRIP_FEED)
    landed = landing.accepted(parsed, landing.TRIP_FEED).select(*TRIP_COLUMNS)
    return common.trips(spark, data_dir).select(*TRIP_COLUMNS).unionByName(landed)


def trip_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes twice, reads all tables as the first refresh left them, and returns to it.

    One row per moment and table, with the rows read from the store at that moment.
    """
    wh = Warehouse.fresh(spark)
    releases = wh.releases("trips")
    found = []

    def note(moment: str, release: str | None = None) -> None:
        found.extend((moment, *item) for item in refresh.count_feed(spark, wh, "trips", release).items())

    refresh.refresh_trips(common.trips(spark, data_dir), wh)
    first = releases.current(spark)
    note("refresh_1")
    refresh.refresh_trips(with_landed_trips(spark, data_dir), wh)
    note("refresh_2")
    note("as_of_1", first)
    releases.return_to(spark, first)
    note("restored")
    return spark.createDataFrame(found, "moment string, table_name string, row_count bigint")


def rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rating refresh; one row per written table with its row count."""
    wh = Warehouse.fresh(spark)
    return refresh.rating_refresh_report(common.ratings(spark, data_dir), wh)


def driver_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every trip with the one name its driver had then; returns the periods of the names."""
    wh = Warehouse.fresh(spark)
    silver = common.silver(spark, data_dir)
    sinks.overwrite(drivers.names_in_use(silver), wh.path("silver", "driver_names"))
    in_use = scan_layer(spark, wh.path("silver", "driver_names"))
    sinks.overwrite(drivers.with_one_name(silver, in_use), wh.path("silver", "trips"))
    return drivers.name_history(in_use)


def customer_erasure(spark: SparkSession, data_dir: str, customer_id: int = 7) -> DataFrame:
    """Builds all tables of both feeds, then erases one customer from them."""
    wh = Warehouse.fresh(spark)
    refresh.refresh_trips(common.trips(spark, data_dir), wh)
    refresh.refresh_ratings(common.ratings(spark, data_dir), wh)
    return refresh.erase_customer(spark, wh, customer_id)


def gold_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the trip refresh, then reads the trip fact back by its name."""
    wh = Warehouse.fresh(spark)
    refresh.refresh_trips(common.trips(spark, data_dir), wh)
    wh.flush_audit(spark)
    return spark.table(wh.qualified("trip_transaction_fact"))


def layer_read_by_format(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Writes bronze trips in a named format twice and reads the latest back.

    The first snapshot (the cleaned trips) is overwritten by the raw trips;
    the read names the format, so it does not depend on the session's
    default source, and only the second snapshot is visible.
    """
    wh = Warehouse.fresh(spark, fmt=fmt)
    path = wh.path("bronze", "trips")
    sinks.overwrite(common.silver(spark, data_dir), path, fmt=fmt)
    sinks.overwrite(common.trips(spark, data_dir), path, fmt=fmt)
    return scan_layer(spark, path, fmt).select("trip_id", "driver_id", "source_city")


def overwrite_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips stored, then replaced by trips without payment_status
    and with a new load_note column: the result keeps the 21 columns
    (payment_status null) followed by load_note."""
    wh = Warehouse.fresh(spark)
    path = wh.path("bronze", "trips")
    trips = common.trips(spark, data_dir)
    sinks.overwrite_merge_schema(trips, path)
    reload = trips.drop("payment_status").withColumn("load_note", F.lit("reloaded without payment status"))
    sinks.overwrite_merge_schema(reload, path)
    return scan_layer(spark, path).select("trip_id", "payment_status", "load_note")


def overwrite_compacted(spark: SparkSession, data_dir: str, num_files: int = 1) -> DataFrame:
    """Silver trips written over a path table in at most ``num_files`` files."""
    wh = Warehouse.fresh(spark)
    path = wh.path("silver", "trips")
    sinks.overwrite_compacted(common.silver(spark, data_dir), path, num_files=num_files)
    files = count_data_files(spark, path)
    if files > num_files:
        raise RuntimeError(f"{files} data files written, at most {num_files} asked")
    return scan_layer(spark, path).select("trip_id", "driver_name", "source_city")


def append_rerun(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Appends the trip fact to a path table ``runs`` times: reruns duplicate."""
    wh = Warehouse.fresh(spark)
    path = wh.path("gold", "trip_fact_appended")
    fact = star.fact_trip(common.silver(spark, data_dir)).select("trip_id", "total_fare", "Trip_Date")
    for _ in range(runs):
        sinks.append(fact, path)
    return scan_layer(spark, path)


def catalog_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces gold.ride_rating_fact with the ratings, schema included."""
    wh = Warehouse.fresh(spark)
    ratings = common.ratings(spark, data_dir)
    return sinks.publish_table(
        star.fact_rating(layers.silver_ratings(ratings)), wh.database, "ride_rating_fact", wh.database_location
    )


def table_recreate(spark: SparkSession, data_dir: str, name: str = "gold.ride_rating_snapshot") -> DataFrame:
    """Drops the named rating table when present and creates it anew."""
    wh = Warehouse.fresh(spark)
    sinks.ensure_database(spark, wh.database, wh.database_location)
    return sinks.recreate_table(layers.silver_ratings(common.ratings(spark, data_dir)), name).select(
        *RATING_COLUMNS
    )


def conditional_trip_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the stored bronze trips, sets driver_name to 'Ram' where the
    driver_id is exactly 'A1'; the table is replaced only once the updated
    rows are fully written elsewhere."""
    wh = Warehouse.fresh(spark)
    path = wh.path("bronze", "trips")
    sinks.overwrite(common.trips(spark, data_dir), path)
    sinks.update_where(spark, path, F.col("driver_id") == "A1", {"driver_name": F.lit("Ram")})
    return scan_layer(spark, path).select("trip_id", "driver_id", "driver_name")


def rating_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes bad-score rating rows to a quarantine table apart from the
    clean rows, and returns the quarantine."""
    wh = Warehouse.fresh(spark)
    flagged = quality.rating_range_flags(common.ratings(spark, data_dir))
    stage = wh.path("_staging", "rating_range_check")
    flagged.write.mode("overwrite").parquet(stage)
    flagged = spark.read.parquet(stage)
    bad = F.col("bad_column").isNotNull()
    sinks.overwrite(flagged.filter(bad), wh.path("quarantine", "ratings"))
    sinks.overwrite(flagged.filter(~bad).drop("bad_column"), wh.path("silver", "ratings_checked"))
    return scan_layer(spark, wh.path("quarantine", "ratings"))


# DuckDB statements of what the jobs above return, over the raw tables.


BRONZE_TRIP_SNAPSHOT_SQL = "SELECT * FROM trip_transactions"
BRONZE_RATING_SNAPSHOT_SQL = "SELECT * FROM ride_ratings"
SILVER_TRIPS_SQL = _SILVER
SILVER_RATINGS_SQL = "SELECT * FROM ride_ratings"
LAYER_READ_BY_FORMAT_SQL = "SELECT trip_id, driver_id, source_city FROM trip_transactions"
OVERWRITE_MERGE_SCHEMA_SQL = (
    "SELECT trip_id, CAST(NULL AS VARCHAR) AS payment_status, 'reloaded without payment status' AS load_note "
    "FROM trip_transactions"
)
OVERWRITE_COMPACTED_SQL = f"SELECT trip_id, driver_name, source_city FROM ({_SILVER})"
APPEND_RERUN_SQL = (
    f"SELECT trip_id, total_fare, {_d('trip_start_timestamp')} AS Trip_Date FROM ({_SILVER}) "
    f"UNION ALL SELECT trip_id, total_fare, {_d('trip_start_timestamp')} AS Trip_Date FROM ({_SILVER})"
)
CONDITIONAL_TRIP_UPDATE_SQL = (
    "SELECT trip_id, driver_id, CASE WHEN driver_id = 'A1' THEN 'Ram' ELSE driver_name END AS driver_name "
    "FROM trip_transactions"
)
TRIP_REFRESH_SQL = f"""
WITH s AS ({_SILVER})
SELECT 'bronze_trips' AS table_name, count(*) AS row_count FROM trip_transactions
UNION ALL SELECT 'silver_trips', count(*) FROM s
UNION ALL SELECT 'customer_dimension', count(*) FROM (SELECT DISTINCT customer_id, customer_name FROM s)
UNION ALL SELECT 'driver_dimension', count(*) FROM (SELECT DISTINCT driver_id, driver_name FROM s)
UNION ALL SELECT 'date_dimension', count(*) FROM s
UNION ALL SELECT 'location_dimension', count(*) FROM s
UNION ALL SELECT 'payment_status_dimension', count(*) FROM s
UNION ALL SELECT 'trip_transaction_fact', count(*) FROM s
"""
RATING_REFRESH_SQL = """
SELECT 'bronze_ratings' AS table_name, count(*) AS row_count FROM ride_ratings
UNION ALL SELECT 'silver_ratings', count(*) FROM ride_ratings
UNION ALL SELECT 'ride_rating_fact', count(*) FROM ride_ratings
"""
LOAD_AUDIT_SQL = """
SELECT 'bronze_trips' AS table_name, CAST(0 AS BIGINT) AS version, 'overwrite' AS mode, count(*) AS rows_written FROM trip_transactions
UNION ALL SELECT 'bronze_ratings', 0, 'overwrite', count(*) FROM ride_ratings
UNION ALL SELECT 'bronze_ratings', 1, 'overwrite', count(*) FROM ride_ratings
"""
