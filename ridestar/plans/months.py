"""Trips stored by month, so that one month can be repaired without touching the others."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.functions.dates import utc_date
from ridestar.operators.sql_common import SILVER_TRIPS_SQL
from ridestar.sources.sinks import put_back_if_lost, swap_in
from ridestar.sources.tables import child_names, scan_layer


def write_by_month(trips: DataFrame, path: str) -> None:
    """Stores trips in a folder per UTC month of their start; those without a start have their own.

    Large months get several files of even size.
    """
    month = F.trunc(utc_date("trip_start_timestamp"), "MM")
    trips.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(path)


def drop_repeats(spark: SparkSession, path: str, months: Iterable[datetime.date]) -> None:
    """Leaves one of the equal rows in each of the given months.

    The new months are written aside in full; each then takes the place of its old
    folder by rename.  So a failure loses no row, and no file of another month changes.
    """
    months = list(months)
    for month in months:
        put_back_if_lost(spark, f"{path}/month={month}")
    stage = fresh_dir(spark, "months")
    chosen = scan_layer(spark, path).filter(F.col("month").isin(months)).distinct()
    chosen.hint("rebalance", "month").write.partitionBy("month").parquet(stage)
    for name in child_names(spark, stage):
        if name.startswith("month="):
            swap_in(spark, f"{stage}/{name}", f"{path}/{name}")


def count_by_month(spark: SparkSession, path: str) -> DataFrame:
    return scan_layer(spark, path).groupBy("month").count()


PARTITION_UPDATE_SQL = f"""
WITH s AS (SELECT *, CAST(date_trunc('month', trip_start_timestamp AT TIME ZONE 'UTC') AS DATE) AS month FROM ({SILVER_TRIPS_SQL})),
stored AS (SELECT month, count(*) AS n FROM s GROUP BY month),
once AS (SELECT month, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY month)
SELECT stored.month, stored.n AS rows_before,
  CASE WHEN stored.month = DATE '2023-06-01' THEN once.n ELSE stored.n END AS rows_after,
  coalesce(stored.month = DATE '2023-06-01', false) AS repaired
FROM stored JOIN once ON stored.month IS NOT DISTINCT FROM once.month
"""
