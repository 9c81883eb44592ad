"""Dashboard metrics over the cleaned trips and the ratings.

Every metric is a hash aggregation: Spark combines rows map-side before the
shuffle, so hot keys (a driver with a tenth of the trips, a fleet customer,
a dominant city) shrink to one partial row per task before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.functions import dates
from ridestar.functions.text import trim_spaces
from ridestar.operators.layers import exact_repeats_once, is_status
from ridestar.operators.sql_common import SILVER_TRIPS_SQL, utc_date_sql


def trip_row_count(trips: DataFrame) -> DataFrame:
    """Number of rows, repeats included."""
    return trips.agg(F.count(F.lit(1)).alias("row_count"))


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trip_transactions"


def trips_by_source_city(silver: DataFrame) -> DataFrame:
    """Cleaned trips per source city; null is a group, repeats count."""
    return silver.groupBy("source_city").agg(F.count(F.lit(1)).alias("count"))


TRIPS_BY_SOURCE_CITY_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL})
SELECT source_city, count(*) AS count FROM silver GROUP BY source_city
"""


def revenue_by_city_month(silver: DataFrame) -> DataFrame:
    """Completed-trip trips, revenue and distance per source city and month."""
    done = exact_repeats_once(silver).filter(is_status("trip_status", "completed"))
    return done.groupBy(
        "source_city", dates.month_start("trip_start_timestamp").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_fare"), F.lit(0)).cast("bigint").alias("revenue"),
        F.sum("total_distance").cast("bigint").alias("distance"),
    )


REVENUE_BY_CITY_MONTH_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL}))
SELECT source_city, CAST(date_trunc('month', {utc_date_sql('trip_start_timestamp')}) AS DATE) AS month,
       count(*) AS trips, CAST(coalesce(sum(total_fare), 0) AS BIGINT) AS revenue,
       CAST(sum(total_distance) AS BIGINT) AS distance
FROM silver WHERE lower(trim(trip_status, ' ')) = 'completed'
GROUP BY 1, 2
"""


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips, completed, cancelled and completed revenue per UTC start date."""
    done = is_status("trip_status", "completed")
    return (
        exact_repeats_once(trips)
        .filter(F.col("trip_start_timestamp").isNotNull())
        .groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(done).alias("completed"),
            F.count_if(is_status("trip_status", "cancelled")).alias("cancelled"),
            F.coalesce(F.sum(F.when(done, F.col("total_fare"))), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


DAILY_TRIP_VOLUME_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trip_transactions)
SELECT {utc_date_sql('trip_start_timestamp')} AS trip_date, count(*) AS trips,
       count(*) FILTER (WHERE lower(trim(trip_status, ' ')) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(trip_status, ' ')) = 'cancelled') AS cancelled,
       CAST(coalesce(sum(total_fare) FILTER (WHERE lower(trim(trip_status, ' ')) = 'completed'), 0) AS BIGINT) AS revenue
FROM t WHERE trip_start_timestamp IS NOT NULL GROUP BY 1
"""


def payment_method_mix(trips: DataFrame) -> DataFrame:
    """Trips, fare and trip share per (payment method, payment status).

    The share divides by the grand total over the aggregated groups, whose
    number is bounded by the distinct method and status values.
    """
    grouped = (
        exact_repeats_once(trips)
        .groupBy(
            F.lower(trim_spaces("payment_method")).alias("payment_method"),
            F.lower(trim_spaces("payment_status")).alias("payment_status"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_fare").cast("bigint").alias("fare"))
    )
    total = F.sum("trips").over(Window.partitionBy())
    return grouped.withColumn("trip_share", F.col("trips") / total)


PAYMENT_METHOD_MIX_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip_transactions),
g AS (SELECT lower(trim(payment_method, ' ')) AS payment_method, lower(trim(payment_status, ' ')) AS payment_status,
             count(*) AS trips, CAST(sum(total_fare) AS BIGINT) AS fare FROM t GROUP BY 1, 2)
SELECT payment_method, payment_status, trips, fare, trips / sum(trips) OVER () AS trip_share FROM g
"""


def cancellation_rate_by_city(silver: DataFrame) -> DataFrame:
    return (
        exact_repeats_once(silver)
        .groupBy("source_city")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.lower("trip_status") == "cancelled").alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("trips"))
    )


CANCELLATION_RATE_BY_CITY_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL}))
SELECT source_city, count(*) AS trips, count(*) FILTER (WHERE lower(trip_status) = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE lower(trip_status) = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM silver GROUP BY source_city
"""


def top_drivers_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """Drivers ranked by completed revenue within each UTC month, rank <= k.

    Ties share a rank, so a month may list more than k drivers.  The ranking
    window sorts one month's driver totals, already aggregated per driver.
    """
    monthly = (
        exact_repeats_once(silver)
        .filter(
            (F.lower("trip_status") == "completed")
            & F.col("driver_id").isNotNull()
            & F.col("trip_start_timestamp").isNotNull()
        )
        .groupBy(dates.month_start("trip_start_timestamp").alias("month"), "driver_id")
        .agg(F.sum("total_fare").cast("bigint").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return monthly.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


TOP_DRIVERS_BY_REVENUE_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL})),
m AS (SELECT CAST(date_trunc('month', {utc_date_sql('trip_start_timestamp')}) AS DATE) AS month, driver_id,
             CAST(sum(total_fare) AS BIGINT) AS revenue
      FROM silver WHERE lower(trip_status) = 'completed' AND driver_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INT) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10
"""


def customer_trip_summary(silver: DataFrame) -> DataFrame:
    """Per customer: trips, completed spend, first and last start, top method.

    Two aggregation stages and no join: the first groups by (customer,
    method), the second folds those rows per customer and picks the most
    frequent method (ties to the smallest text) with ``min_by``.
    """
    base = exact_repeats_once(silver).filter(F.col("customer_id").isNotNull())
    per_method = base.groupBy(
        "customer_id", F.lower("payment_method").alias("pm")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.lower("trip_status") == "completed", F.col("total_fare"))).alias("spend"),
        F.min("trip_start_timestamp").alias("first_trip"),
        F.max("trip_start_timestamp").alias("last_trip"),
    )
    pick = F.when(F.col("pm").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("pm")))
    return per_method.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
        F.min_by("pm", pick).alias("top_payment_method"),
    )


CUSTOMER_TRIP_SUMMARY_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL})),
b AS (SELECT * FROM silver WHERE customer_id IS NOT NULL),
pm AS (SELECT customer_id, lower(payment_method) AS pm, count(*) AS n FROM b
       WHERE payment_method IS NOT NULL GROUP BY 1, 2),
top AS (SELECT customer_id, pm FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, pm) AS rn FROM pm) WHERE rn = 1)
SELECT b.customer_id, count(*) AS trips,
       CAST(coalesce(sum(total_fare) FILTER (WHERE lower(trip_status) = 'completed'), 0) AS BIGINT) AS spend,
       min(trip_start_timestamp) AS first_trip, max(trip_start_timestamp) AS last_trip,
       any_value(top.pm) AS top_payment_method
FROM b LEFT JOIN top ON b.customer_id = top.customer_id
GROUP BY b.customer_id
"""


def route_demand(silver: DataFrame) -> DataFrame:
    return (
        exact_repeats_once(silver)
        .filter(F.col("source_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("source_city", "destination_city")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_fare").alias("avg_fare"),
            F.avg("total_distance").alias("avg_distance"),
        )
    )


ROUTE_DEMAND_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL}))
SELECT source_city, destination_city, count(*) AS trips, avg(total_fare) AS avg_fare, avg(total_distance) AS avg_distance
FROM silver WHERE source_city IS NOT NULL AND destination_city IS NOT NULL GROUP BY 1, 2
"""


def hourly_demand_grid(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday and UTC hour, one column per hour.

    A single aggregation with 24 conditional counts rather than a pivot,
    so Spark plans one partial/final hash aggregate.
    """
    base = (
        exact_repeats_once(trips)
        .filter(F.col("trip_start_timestamp").isNotNull())
        .select(
            dates.iso_weekday(dates.utc_date("trip_start_timestamp")).alias("weekday"),
            dates.utc_hour("trip_start_timestamp").alias("hour"),
        )
    )
    return base.groupBy("weekday").agg(
        *[F.count_if(F.col("hour") == h).alias(f"h{h:02d}") for h in range(24)]
    )


HOURLY_DEMAND_GRID_SQL = (
    "WITH t AS (SELECT DISTINCT * FROM trip_transactions WHERE trip_start_timestamp IS NOT NULL), "
    "h AS (SELECT CAST(isodow(trip_start_timestamp AT TIME ZONE 'UTC') AS INT) AS weekday, "
    "hour(trip_start_timestamp AT TIME ZONE 'UTC') AS hr FROM t) SELECT weekday, "
    + ", ".join(f"count(*) FILTER (WHERE hr = {h}) AS h{h:02d}" for h in range(24))
    + " FROM h GROUP BY weekday"
)


def driver_rating_summary(silver: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid ratings per known driver: count and mean.

    Ratings are aggregated per driver first and only then semi-joined to
    the distinct drivers, so both join sides are one row per driver.
    """
    per_driver = (
        exact_repeats_once(ratings)
        .withColumn("driver_id", trim_spaces("driver_id"))
        .filter(F.col("driver_rating").between(1, 5))
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("driver_rating").alias("avg_rating"))
    )
    drivers = silver.select(trim_spaces("driver_id").alias("driver_id")).filter(
        F.col("driver_id").isNotNull()
    ).distinct()
    return per_driver.join(drivers, "driver_id", "left_semi")


DRIVER_RATING_SUMMARY_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL}),
r AS (SELECT trim(driver_id, ' ') AS driver_id, driver_rating FROM (SELECT DISTINCT * FROM ride_ratings)
      WHERE driver_rating BETWEEN 1 AND 5)
SELECT driver_id, count(*) AS ratings, avg(driver_rating) AS avg_rating FROM r
WHERE driver_id IN (SELECT driver_id FROM silver WHERE driver_id IS NOT NULL)
GROUP BY driver_id
"""


def driver_rating_join(silver: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each distinct cleaned (driver, name) paired with every rating of it.

    An inner equi-join; Spark (with adaptive execution) picks broadcast or
    sort-merge from the measured size of the drivers and splits a hot
    driver's partition when skew-join handling is on.
    """
    drivers = silver.select("driver_id", "driver_name").distinct()
    rated = ratings.select(trim_spaces("driver_id").alias("driver_id"), "driver_rating")
    return drivers.join(rated, "driver_id", "inner").select(
        "driver_id", "driver_name", "driver_rating"
    )


DRIVER_RATING_JOIN_SQL = f"""
WITH d AS (SELECT DISTINCT driver_id, driver_name FROM ({SILVER_TRIPS_SQL}))
SELECT d.driver_id, d.driver_name, r.driver_rating
FROM d JOIN (SELECT trim(driver_id, ' ') AS driver_id, driver_rating FROM ride_ratings) r ON d.driver_id = r.driver_id
"""


def driver_daily_summary(silver: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per driver and UTC trip date: trips, completed trips, completed
    revenue and distance, and the mean valid driver rating of those trips.

    Both sides are aggregated to one row per (driver, day) before they
    meet: trips directly, ratings after a join to the trips on trip_id
    (repeated trip rows and rating rows count once, so a trip's rating is
    counted once per distinct trip, driver and day).  The final join is a
    key-to-key join of two aggregates.
    """
    trips = exact_repeats_once(silver).filter(
        F.col("driver_id").isNotNull() & F.col("trip_start_timestamp").isNotNull()
    ).withColumn("trip_date", dates.utc_date("trip_start_timestamp"))
    done = F.lower("trip_status") == "completed"
    per_day = trips.groupBy("driver_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("total_fare"))), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.when(done, F.col("total_distance"))), F.lit(0)).cast("bigint").alias("distance"),
    )
    trip_days = trips.select("trip_id", "driver_id", "trip_date").distinct()
    valid = (
        exact_repeats_once(ratings)
        .filter(F.col("driver_rating").between(1, 5))
        .select("trip_id", "driver_rating")
    )
    rated = (
        valid.join(trip_days, "trip_id")
        .groupBy("driver_id", "trip_date")
        .agg(F.avg("driver_rating").alias("avg_rating"), F.count(F.lit(1)).alias("ratings"))
    )
    return per_day.join(rated, ["driver_id", "trip_date"], "left").select(
        "driver_id",
        "trip_date",
        "trips",
        "completed",
        "revenue",
        "distance",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        "avg_rating",
    )


DRIVER_DAILY_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL})),
t AS (SELECT *, {utc_date_sql('trip_start_timestamp')} AS trip_date FROM s
      WHERE driver_id IS NOT NULL AND trip_start_timestamp IS NOT NULL),
d AS (SELECT driver_id, trip_date, count(*) AS trips,
             count(*) FILTER (WHERE lower(trip_status) = 'completed') AS completed,
             CAST(coalesce(sum(total_fare) FILTER (WHERE lower(trip_status) = 'completed'), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(total_distance) FILTER (WHERE lower(trip_status) = 'completed'), 0) AS BIGINT) AS distance
      FROM t GROUP BY 1, 2),
r AS (SELECT td.driver_id, td.trip_date, avg(v.driver_rating) AS avg_rating, count(*) AS ratings
      FROM (SELECT DISTINCT * FROM ride_ratings) v
      JOIN (SELECT DISTINCT trip_id, driver_id, trip_date FROM t) td ON v.trip_id = td.trip_id
      WHERE v.driver_rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT d.driver_id, d.trip_date, d.trips, d.completed, d.revenue, d.distance,
       CAST(coalesce(r.ratings, 0) AS BIGINT) AS ratings, r.avg_rating
FROM d LEFT JOIN r ON d.driver_id = r.driver_id AND d.trip_date = r.trip_date
"""


def overdue_payments(silver: DataFrame, as_of=None, due_days: int = 7) -> DataFrame:
    """Customers with completed trips whose payment is not cleared and whose
    due date (UTC start date plus ``due_days``) is before ``as_of``.

    ``as_of`` defaults to the day after the last trip start in the data.
    One row per customer: overdue trips, overdue fare, oldest due date and
    days overdue (as of the report date).  Exact repeats count once; a null
    payment status is unknown and not counted.
    """
    base = exact_repeats_once(silver).filter(
        (F.lower("trip_status") == "completed")
        & F.col("customer_id").isNotNull()
        & F.col("trip_start_timestamp").isNotNull()
        & (F.lower("payment_status") != "cleared")
    )
    if as_of is None:
        last = silver.agg(F.max("trip_start_timestamp")).first()[0]
        if last is None:
            report_day = F.current_date()
        else:
            report_day = F.date_add(dates.utc_date(F.lit(last)), 1)
    else:
        report_day = F.lit(as_of).cast("date")
    due = dates.due_date("trip_start_timestamp", due_days)
    return (
        base.withColumn("due_date", due)
        .filter(F.col("due_date") < report_day)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("overdue_trips"),
            F.coalesce(F.sum("total_fare"), F.lit(0)).cast("bigint").alias("overdue_fare"),
            F.min("due_date").alias("oldest_due_date"),
        )
        .withColumn("days_overdue", F.datediff(report_day, F.col("oldest_due_date")))
    )


OVERDUE_PAYMENTS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL})),
r AS (SELECT max({utc_date_sql('trip_start_timestamp')}) + 1 AS report_day FROM s),
o AS (SELECT customer_id, total_fare, {utc_date_sql('trip_start_timestamp')} + 7 AS due_date FROM s
      WHERE lower(trip_status) = 'completed' AND customer_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
        AND lower(payment_status) <> 'cleared')
SELECT customer_id, count(*) AS overdue_trips, CAST(coalesce(sum(total_fare), 0) AS BIGINT) AS overdue_fare,
       min(due_date) AS oldest_due_date, CAST((SELECT report_day FROM r) - min(due_date) AS INTEGER) AS days_overdue
FROM o WHERE due_date < (SELECT report_day FROM r) GROUP BY customer_id
"""
