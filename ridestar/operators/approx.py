"""Approximate aggregates for dashboards over very large trip tables.

HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries
for percentiles are mergeable, so Spark builds them per task and merges
the partial sketches: memory per group is fixed by the accuracy, not by
the group's size, which keeps a dominant city cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import dates


def approx_distinct_customers_by_city(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per cleaned source city and UTC month.

    ``rsd`` is the sketch's relative standard deviation.
    """
    return (
        silver.filter(F.col("customer_id").isNotNull() & F.col("trip_start_timestamp").isNotNull())
        .groupBy("source_city", dates.month_start("trip_start_timestamp").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_fare_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile completed fare per source city.

    Each value is an observed fare whose rank error is at most n/accuracy.
    """
    q = F.percentile_approx("total_fare", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.filter(
            (F.lower("trip_status") == "completed")
            & F.col("total_fare").isNotNull()
            & F.col("source_city").isNotNull()
        )
        .groupBy("source_city")
        .agg(q.alias("q"))
        .select(
            "source_city",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (source, destination) city pairs.

    The pair counts come from one hash aggregation, combined map-side, whose
    size is the number of distinct pairs (bounded by the city domain, not
    by the rows); the counts are therefore exact, which meets any error
    bound, and the top k is a bounded top-k (each task keeps k rows).
    """
    return (
        silver.filter(F.col("source_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("source_city", "destination_city")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), "source_city", "destination_city")
        .limit(k)
    )
