"""Answers questions about any period from one small stored summary per day.

A summary holds the number of trips and two sketches: one estimates how many different
customers there were, the other gives quantiles of the fares.  Sketches of several days
can be merged, so a customer who rides on two days of a period counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions.dates import utc_date
from ridestar.sources.tables import scan_layer

CUSTOMER_BITS = 14  # 2^14 registers: a standard error of 0.8 %
FARE_ITEMS = 800  # ranks are off by 0.4 %


def summarise_days(silver: DataFrame) -> DataFrame:
    """One row per UTC day on which trips start; repeated rows count once."""
    fare = F.when(F.lower("trip_status") == "completed", F.col("total_fare").cast("long"))
    rows = silver.filter("trip_start_timestamp is not null").distinct()
    return rows.groupBy(utc_date("trip_start_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"),
        F.count(fare).alias("fares"),
        F.kll_sketch_agg_bigint(fare, FARE_ITEMS).alias("fare_ranks"),
    )


def store_days(summaries: DataFrame, path: str) -> None:
    """Stores the given days, a folder each; the summaries of other days stay as they are."""
    days = summaries.repartition("day").write.partitionBy("day").mode("overwrite")
    days.option("partitionOverwriteMode", "dynamic").parquet(path)


def profile_periods(spark: SparkSession, path: str, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Trips, customers and median fare of the periods of the given ``lengths`` that end on each stored day."""
    stored = scan_layer(spark, path)
    periods = stored.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
    periods = periods.withColumn("end", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    merged = (
        periods.join(stored.select(F.col("day").alias("end")), "end", "left_semi")
        .groupBy("end", "days")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            F.sum("fares").alias("fares"),
            F.kll_merge_agg_bigint("fare_ranks").alias("fare_ranks"),
        )
    )
    median = F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_bigint("fare_ranks", F.lit(0.5))).cast("int")
    return merged.select(F.col("end").alias("day"), "days", "trips", "customers", median.alias("median_fare"))
