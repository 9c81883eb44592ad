"""Read-only jobs: cleaning views, calendar columns, placeholders, metrics
and data-quality reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import dates, placeholders
from ridestar.functions.text import canonicalize_values, override_by_key, trim_string_columns
from ridestar.jobs import common
from ridestar.config import checkpoint_root
from ridestar.operators import drivers, layers, metrics, planning, quality, spellings
from ridestar.schemas import RATING_COLUMNS
from ridestar.operators.sql_common import SILVER_TRIPS_SQL as _SILVER
from ridestar.operators.sql_common import utc_date_sql as _d
from ridestar.operators.star import hash_draw_sql

# Drivers and places --------------------------------------------------------


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides that one driver can't have driven both."""
    return drivers.overlapping_trips(common.silver(spark, data_dir))


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of all cities, with the one that should replace each."""
    checkpoint_root(spark)
    cities = common.silver(spark, data_dir).select(F.explode(F.array("source_city", "destination_city")).alias("spelling"))
    return spellings.spelling_clusters(cities)


# Cleaning steps -----------------------------------------------------------


def trim_string_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = trim_string_columns(common.trips(spark, data_dir))
    return out.select("trip_id", "driver_id", "driver_name", "source_city", "customer_name")


def trim_rating_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.trim_rating_driver_ids(common.ratings(spark, data_dir)).select(*RATING_COLUMNS)


def driver_name_override(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = layers.DEFAULT_RULES
    trimmed = trim_string_columns(common.trips(spark, data_dir))
    out = override_by_key(trimmed, "driver_id", "driver_name", rules.driver_names)
    return out.select("trip_id", "driver_id", "driver_name")


def city_canonicalization(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = layers.DEFAULT_RULES
    trimmed = trim_string_columns(common.trips(spark, data_dir))
    out = canonicalize_values(trimmed, rules.city_columns, rules.city_names)
    return out.select("trip_id", "source_city", "destination_city")


def location_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.trips(spark, data_dir).select(
        "trip_id", "source_city", "destination_city", "total_distance"
    )


def first_trips(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n cleaned trips by start (nulls last), then trip_id.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps n rows.
    """
    return (
        common.silver(spark, data_dir)
        .orderBy(F.col("trip_start_timestamp").asc_nulls_last(), F.col("trip_id").asc())
        .limit(n)
        .select("trip_id", "trip_start_timestamp", "driver_id")
    )


def driver_lookup(spark: SparkSession, data_dir: str, driver_id: str = "A1") -> DataFrame:
    """Cleaned trips of one driver.

    The cleaned id is the trimmed raw id, which Parquet cannot test, so a
    looser "raw id contains the value" filter goes first: Spark pushes it to
    the scan, and the exact test on the cleaned id runs on what is left.
    """
    raw = common.trips(spark, data_dir).filter(F.col("driver_id").contains(driver_id))
    return (
        layers.silver_trips(raw)
        .filter(F.col("driver_id") == F.lit(driver_id))
        .select("trip_id", "driver_id", "driver_name")
    )


def distinct_customers(spark: SparkSession, data_dir: str, view: str = "silver_trips") -> DataFrame:
    """Distinct (customer_id, customer_name) pairs via SQL over a named view."""
    common.silver(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT DISTINCT customer_id, customer_name FROM {view}")


# Calendar columns ---------------------------------------------------------


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = dates.calendar_parts("trip_start_timestamp")
    return common.trips(spark, data_dir).select(
        "trip_id", *[v.alias(k) for k, v in parts.items()]
    )


def date_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.trips(spark, data_dir).select(
        "trip_id", dates.date_text("trip_start_timestamp").alias("date_text")
    )
    return t.withColumn("date", dates.parse_date("date_text"))


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.trips(spark, data_dir).select(
        "trip_id", dates.utc_date("trip_start_timestamp").alias("Trip_Date")
    )


def payment_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.trips(spark, data_dir).select(
        "trip_id", dates.due_date("trip_start_timestamp", 7).alias("Due_Date")
    )


# Placeholders ---------------------------------------------------------------


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = common.trips(spark, data_dir).select("customer_id").distinct()
    return ids.withColumn("customer_age", placeholders.customer_age("customer_id"))


def customer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = common.trips(spark, data_dir).select("customer_id").distinct()
    return ids.withColumn("customer_gender", placeholders.customer_gender("customer_id"))


def driver_age(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = common.silver(spark, data_dir).select("driver_id").distinct()
    return ids.withColumn("driver_age", placeholders.driver_age("driver_id"))


def driver_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = common.silver(spark, data_dir).select("driver_id").distinct()
    return ids.withColumn("driver_gender", placeholders.driver_gender("driver_id"))


def sql_placeholder_functions(spark: SparkSession, data_dir: str, view: str = "silver_trips") -> DataFrame:
    """Registers the four placeholders as SQL functions and builds the
    driver dimension with SQL text that calls them."""
    placeholders.register_sql_functions(spark)
    common.silver(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT driver_id, driver_name, driver_age(driver_id) AS driver_age, "
        f"driver_gender(driver_id) AS driver_gender FROM (SELECT DISTINCT driver_id, driver_name FROM {view})"
    )


# Metrics ------------------------------------------------------------------


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.trip_row_count(common.trips(spark, data_dir))


def trips_by_source_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.trips_by_source_city(common.silver(spark, data_dir))


def revenue_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_by_city_month(common.silver(spark, data_dir))


def daily_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_trip_volume(common.trips(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_method_mix(common.trips(spark, data_dir))


def cancellation_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cancellation_rate_by_city(common.silver(spark, data_dir))


def top_drivers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_drivers_by_revenue(common.silver(spark, data_dir))


def customer_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_trip_summary(common.silver(spark, data_dir))


def route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.route_demand(common.silver(spark, data_dir))


def hourly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_demand_grid(common.trips(spark, data_dir))


def driver_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.driver_rating_summary(
        common.silver(spark, data_dir), common.ratings(spark, data_dir)
    )


def driver_rating_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.driver_rating_join(
        common.silver(spark, data_dir), common.ratings(spark, data_dir)
    )


# Data quality ---------------------------------------------------------------


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_report(common.trips(spark, data_dir))


def unrated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unrated_trips(common.trips(spark, data_dir), common.ratings(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_ratings(common.trips(spark, data_dir), common.ratings(spark, data_dir))


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_time_anomalies(common.trips(spark, data_dir))


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_trips(common.trips(spark, data_dir))


def driver_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.driver_name_conflicts(common.silver(spark, data_dir))


def city_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_variant_report(common.trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fare_outliers(common.silver(spark, data_dir))


# DuckDB statements of what the jobs above return, over the raw tables.


_START = _d("trip_start_timestamp")

TRIM_STRING_COLUMNS_SQL = (
    "SELECT trip_id, trim(driver_id, ' ') AS driver_id, trim(driver_name, ' ') AS driver_name, "
    "trim(source_city, ' ') AS source_city, trim(customer_name, ' ') AS customer_name FROM trip_transactions"
)
TRIM_RATING_DRIVER_IDS_SQL = (
    "SELECT trip_id, customer_rating, driver_rating, customer_id, trim(driver_id, ' ') AS driver_id FROM ride_ratings"
)
DRIVER_NAME_OVERRIDE_SQL = (
    "SELECT trip_id, trim(driver_id, ' ') AS driver_id, "
    "CASE WHEN trim(driver_id, ' ') = 'A1' THEN 'Ram' ELSE trim(driver_name, ' ') END AS driver_name FROM trip_transactions"
)
CITY_CANONICALIZATION_SQL = f"SELECT trip_id, source_city, destination_city FROM ({_SILVER})"
LOCATION_PROJECTION_SQL = "SELECT trip_id, source_city, destination_city, total_distance FROM trip_transactions"
DRIVER_LOOKUP_SQL = f"SELECT trip_id, driver_id, driver_name FROM ({_SILVER}) WHERE driver_id = 'A1'"
DISTINCT_CUSTOMERS_SQL = f"SELECT DISTINCT customer_id, customer_name FROM ({_SILVER})"
CALENDAR_PARTS_SQL = (
    f"SELECT trip_id, CAST(year({_START}) AS INTEGER) AS year, CAST(month({_START}) AS INTEGER) AS month, "
    f"CAST(day({_START}) AS INTEGER) AS day, CAST(dayofyear({_START}) AS INTEGER) AS day_of_the_year, "
    f"CAST(weekofyear({_START}) AS INTEGER) AS week_of_the_year FROM trip_transactions"
)
DATE_TEXT_ROUNDTRIP_SQL = (
    f"SELECT trip_id, strftime({_START}, '%Y-%m-%d') AS date_text, {_START} AS date FROM trip_transactions"
)
TRIP_DATE_SQL = f"SELECT trip_id, {_START} AS Trip_Date FROM trip_transactions"
PAYMENT_DUE_DATE_SQL = f"SELECT trip_id, {_START} + 7 AS Due_Date FROM trip_transactions"
CUSTOMER_AGE_SQL = (
    f"SELECT customer_id, CAST(18 + {hash_draw_sql('customer_age', 'customer_id')} % 48 AS INTEGER) AS customer_age "
    "FROM (SELECT DISTINCT customer_id FROM trip_transactions)"
)
CUSTOMER_GENDER_SQL = (
    "SELECT customer_id, CASE WHEN customer_id % 2 = 0 THEN 'M' WHEN customer_id IS NOT NULL THEN 'F' END "
    "AS customer_gender FROM (SELECT DISTINCT customer_id FROM trip_transactions)"
)
DRIVER_AGE_SQL = (
    f"SELECT driver_id, CAST(18 + {hash_draw_sql('driver_age', 'driver_id')} % 48 AS INTEGER) AS driver_age "
    f"FROM (SELECT DISTINCT driver_id FROM ({_SILVER}))"
)
DRIVER_GENDER_SQL = (
    f"SELECT driver_id, CASE WHEN {hash_draw_sql('driver_gender', 'driver_id')} % 3 = 0 THEN 'F' ELSE 'M' END "
    f"AS driver_gender FROM (SELECT DISTINCT driver_id FROM ({_SILVER}))"
)


def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.driver_daily_summary(common.silver(spark, data_dir), common.ratings(spark, data_dir))


def overdue_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overdue_payments(common.silver(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.customer_retention(common.trips(spark, data_dir))


def peak_rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.peak_rides_under_way(common.silver(spark, data_dir))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.job_outages(common.run_notifications(spark, data_dir))
