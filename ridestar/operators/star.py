"""The gold star schema: five dimensions and two facts.

Customer and driver dimensions are the distinct (id, name) pairs of the
silver trips, enriched after the distinct so that the placeholders are
computed once per pair.  The date, location and payment dimensions and the
trip fact are vertical slices of the silver trips keyed by trip_id: pure
projections with no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import dates, placeholders
from ridestar.functions.placeholders import DEFAULT_SEED

LOCATION_COLUMNS = [
    "trip_id",
    "source_location_address1",
    "source_city",
    "source_province_state",
    "source_country",
    "destination_location_address1",
    "destination_city",
    "destination_province_state",
    "destination_country",
]


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of the given columns; null counts as a value.

    The distinct is on the whole tuple, so an id with two names gives two
    rows.  Spark aggregates partially before the shuffle.
    """
    return df.select(*cols).distinct()


def dim_customer(silver: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return distinct_members(silver, ["customer_id", "customer_name"]).withColumns(
        {
            "customer_age": placeholders.customer_age("customer_id", seed),
            "customer_gender": placeholders.customer_gender("customer_id"),
        }
    )


def dim_driver(silver: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return distinct_members(silver, ["driver_id", "driver_name"]).withColumns(
        {
            "driver_age": placeholders.driver_age("driver_id", seed),
            "driver_gender": placeholders.driver_gender("driver_id", seed),
        }
    )


def dim_date(silver: DataFrame) -> DataFrame:
    parts = dates.calendar_parts("trip_start_timestamp")
    return silver.select(
        "trip_id",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        dates.utc_date("trip_start_timestamp").alias("date"),
        parts["day_of_the_year"].alias("day_of_the_year"),
        parts["week_of_the_year"].alias("week_of_the_year"),
    )


def dim_location(silver: DataFrame) -> DataFrame:
    return silver.select(*LOCATION_COLUMNS)


def dim_payment_status(silver: DataFrame, due_days: int = 7) -> DataFrame:
    return silver.select(
        "trip_id",
        "payment_method",
        F.col("payment_status").alias("payment_Status"),
        "trip_start_timestamp",
        dates.due_date("trip_start_timestamp", due_days).alias("Due_Date"),
    )


def fact_trip(silver: DataFrame) -> DataFrame:
    return silver.select(
        "trip_id",
        "trip_start_timestamp",
        "trip_end_timestamp",
        "trip_status",
        "total_fare",
        "total_distance",
        "delay_start_time_mins",
        "customer_id",
        "driver_id",
        dates.utc_date("trip_start_timestamp").alias("Trip_Date"),
    )


def fact_rating(silver_ratings: DataFrame) -> DataFrame:
    return silver_ratings.select(
        "trip_id", "customer_rating", "driver_rating", "customer_id", "driver_id"
    )


def trip_dashboard(silver: DataFrame, ratings: DataFrame, seed: int = DEFAULT_SEED, due_days: int = 7) -> DataFrame:
    """Each distinct trip row with the details of its customer, driver, payment and ratings.

    Details that follow from the row itself are computed on it.  Only the
    ratings are looked up, as one row of means per trip, so no trip row is
    repeated or lost.  Scores outside 1 to 5 are left out one by one.
    """

    def mean(score: str) -> F.Column:
        return F.avg(F.when(F.col(score).between(1, 5), F.col(score))).alias(score)

    scores = fact_rating(ratings).distinct().groupBy("trip_id").agg(mean("customer_rating"), mean("driver_rating"))
    return silver.distinct().join(scores, "trip_id", "left").select(
        "trip_id",
        dates.utc_date("trip_start_timestamp").alias("Trip_Date"),
        "trip_status",
        "source_city",
        "destination_city",
        "total_distance",
        "total_fare",
        "delay_start_time_mins",
        "payment_method",
        F.col("payment_status").alias("payment_Status"),
        dates.due_date("trip_start_timestamp", due_days).alias("Due_Date"),
        "customer_id",
        "customer_name",
        placeholders.customer_age("customer_id", seed).alias("customer_age"),
        placeholders.customer_gender("customer_id").alias("customer_gender"),
        "driver_id",
        "driver_name",
        placeholders.driver_age("driver_id", seed).alias("driver_age"),
        placeholders.driver_gender("driver_id", seed).alias("driver_gender"),
        "customer_rating",
        "driver_rating",
    )


def gold_builders(seed: int = DEFAULT_SEED, due_days: int = 7) -> dict:
    """Gold table name -> builder over the silver trips."""
    return {
        "customer_dimension": lambda s: dim_customer(s, seed),
        "driver_dimension": lambda s: dim_driver(s, seed),
        "date_dimension": dim_date,
        "location_dimension": dim_location,
        "payment_status_dimension": lambda s: dim_payment_status(s, due_days),
        "trip_transaction_fact": fact_trip,
    }


# DuckDB statements of the gold tables, over the raw tables.


def hash_draw_sql(tag: str, key: str, seed: int = DEFAULT_SEED) -> str:
    """DuckDB text of the placeholder draw u for a key column."""
    return (
        f"CAST(('0x' || substr(md5('{seed}:{tag}:' || coalesce(CAST({key} AS VARCHAR), '')), 1, 8)) AS BIGINT)"
    )


def _gold_sql() -> dict[str, str]:
    from ridestar.operators.sql_common import SILVER_TRIPS_SQL, utc_date_sql

    s = f"({SILVER_TRIPS_SQL})"
    d = utc_date_sql("trip_start_timestamp")
    return {
        "customer_dimension": (
            "SELECT customer_id, customer_name, "
            f"CAST(18 + {hash_draw_sql('customer_age', 'customer_id')} % 48 AS INTEGER) AS customer_age, "
            "CASE WHEN customer_id % 2 = 0 THEN 'M' WHEN customer_id IS NOT NULL THEN 'F' END AS customer_gender "
            f"FROM (SELECT DISTINCT customer_id, customer_name FROM {s})"
        ),
        "driver_dimension": (
            "SELECT driver_id, driver_name, "
            f"CAST(18 + {hash_draw_sql('driver_age', 'driver_id')} % 48 AS INTEGER) AS driver_age, "
            f"CASE WHEN {hash_draw_sql('driver_gender', 'driver_id')} % 3 = 0 THEN 'F' ELSE 'M' END AS driver_gender "
            f"FROM (SELECT DISTINCT driver_id, driver_name FROM {s})"
        ),
        "date_dimension": (
            f"SELECT trip_id, CAST(year({d}) AS INTEGER) AS year, CAST(month({d}) AS INTEGER) AS month, "
            f"CAST(day({d}) AS INTEGER) AS day, {d} AS date, CAST(dayofyear({d}) AS INTEGER) AS day_of_the_year, "
            f"CAST(weekofyear({d}) AS INTEGER) AS week_of_the_year FROM {s}"
        ),
        "location_dimension": f"SELECT {', '.join(LOCATION_COLUMNS)} FROM {s}",
        "payment_status_dimension": (
            "SELECT trip_id, payment_method, payment_status AS payment_Status, trip_start_timestamp, "
            f"{d} + 7 AS Due_Date FROM {s}"
        ),
        "trip_transaction_fact": (
            "SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_status, total_fare, total_distance, "
            f"delay_start_time_mins, customer_id, driver_id, {d} AS Trip_Date FROM {s}"
        ),
        "ride_rating_fact": "SELECT trip_id, customer_rating, driver_rating, customer_id, driver_id FROM ride_ratings",
        "trip_dashboard": (
            "WITH r AS (SELECT trip_id, avg(customer_rating) FILTER (WHERE customer_rating BETWEEN 1 AND 5) AS customer_rating, "
            "avg(driver_rating) FILTER (WHERE driver_rating BETWEEN 1 AND 5) AS driver_rating "
            "FROM (SELECT DISTINCT * FROM ride_ratings) GROUP BY trip_id) "
            f"SELECT s.trip_id, {d} AS Trip_Date, trip_status, source_city, destination_city, total_distance, total_fare, "
            f"delay_start_time_mins, payment_method, payment_status AS payment_Status, {d} + 7 AS Due_Date, customer_id, customer_name, "
            f"CAST(18 + {hash_draw_sql('customer_age', 'customer_id')} % 48 AS INTEGER) AS customer_age, "
            "CASE WHEN customer_id % 2 = 0 THEN 'M' WHEN customer_id IS NOT NULL THEN 'F' END AS customer_gender, driver_id, driver_name, "
            f"CAST(18 + {hash_draw_sql('driver_age', 'driver_id')} % 48 AS INTEGER) AS driver_age, "
            f"CASE WHEN {hash_draw_sql('driver_gender', 'driver_id')} % 3 = 0 THEN 'F' ELSE 'M' END AS driver_gender, "
            f"r.customer_rating, r.driver_rating FROM (SELECT DISTINCT * FROM {s}) s LEFT JOIN r ON s.trip_id = r.trip_id"
        ),
    }


GOLD_SQL = _gold_sql()
GOLD_CUSTOMER_DIMENSION_SQL = GOLD_SQL["customer_dimension"]
GOLD_DRIVER_DIMENSION_SQL = GOLD_SQL["driver_dimension"]
GOLD_DATE_DIMENSION_SQL = GOLD_SQL["date_dimension"]
GOLD_LOCATION_DIMENSION_SQL = GOLD_SQL["location_dimension"]
GOLD_PAYMENT_STATUS_DIMENSION_SQL = GOLD_SQL["payment_status_dimension"]
GOLD_TRIP_FACT_SQL = GOLD_SQL["trip_transaction_fact"]
GOLD_RATING_FACT_SQL = GOLD_SQL["ride_rating_fact"]
TRIP_DASHBOARD_SQL = GOLD_SQL["trip_dashboard"]
