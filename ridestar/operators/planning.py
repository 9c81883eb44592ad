"""Figures for planning: customer retention, the rides under way at once, and
job outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.functions import dates
from ridestar.functions.text import trim_spaces
from ridestar.operators.layers import is_status
from ridestar.operators.reporting import run_status_fields
from ridestar.operators.sql_common import SILVER_TRIPS_SQL


def customer_retention(trips: DataFrame) -> DataFrame:
    """Per month of first trip, how many customers travel again each later month.

    One shuffle by customer finds the months of each customer, whose number is
    small; all later steps work on counts per pair of months.
    """
    months = (
        trips.filter("customer_id is not null and trip_start_timestamp is not null")
        .groupBy("customer_id")
        .agg(F.collect_set(dates.month_start("trip_start_timestamp")).alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', trip_start_timestamp AT TIME ZONE 'UTC') AS DATE) AS m
           FROM trip_transactions WHERE customer_id IS NOT NULL AND trip_start_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, cohort_size
"""


def _hour(micros: Column) -> Column:
    """Number of the UTC hour that holds an instant."""
    hour = F.lit(dates.MICROS_PER_HOUR)
    return ((micros - F.pmod(micros, hour)) / hour).cast("long")


def peak_rides_under_way(silver: DataFrame) -> DataFrame:
    """The most completed rides under way at one instant, per source city and UTC day.

    Rides are cut at the hours they span, so the running count needs only the
    rides of one city and hour, and a busy city's day is spread over 24
    groups.  Changes at the same instant are summed before they are sorted.
    """
    rides = (
        silver.filter(is_status("trip_status", "completed") & (F.col("trip_end_timestamp") > F.col("trip_start_timestamp")))
        .select(
            "trip_id",
            "source_city",
            F.unix_micros("trip_start_timestamp").alias("start"),
            F.unix_micros("trip_end_timestamp").alias("end"),
        )
        .distinct()
        .withColumn("hour", F.explode(F.sequence(_hour(F.col("start")), _hour(F.col("end") - 1))))
    )
    opens = F.col("hour") * dates.MICROS_PER_HOUR
    starts = F.struct(F.greatest("start", opens).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least("end", opens + dates.MICROS_PER_HOUR).alias("at"), F.lit(-1).alias("change"))
    changes = (
        rides.select("source_city", "hour", F.inline(F.array(starts, ends)))
        .groupBy("source_city", "hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    # The end of an hour belongs to the next one, but no count grows there.
    running = F.sum("change").over(Window.partitionBy("source_city", "hour").orderBy("at"))
    best = F.max(F.struct("rides", (-F.col("at")).alias("before")))
    return (
        changes.withColumn("rides", running)
        .groupBy("source_city", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
        .agg(best.alias("best"))
        .select("source_city", "day", F.col("best.rides").alias("peak_rides"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))
    )


PEAK_RIDES_UNDER_WAY_SQL = f"""
WITH r AS (SELECT DISTINCT trip_id, source_city, trip_start_timestamp AT TIME ZONE 'UTC' AS a, trip_end_timestamp AT TIME ZONE 'UTC' AS b
           FROM ({SILVER_TRIPS_SQL}) WHERE lower(trip_status) = 'completed' AND trip_end_timestamp > trip_start_timestamp),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM r),
t AS (SELECT DISTINCT source_city, day, greatest(a, day) AS instant FROM d),
n AS (SELECT t.source_city, t.day, t.instant, count(*) AS rides
      FROM t JOIN d ON t.source_city IS NOT DISTINCT FROM d.source_city AND t.day = d.day AND d.a <= t.instant AND t.instant < d.b GROUP BY ALL)
SELECT source_city, CAST(day AS DATE) AS day, max(rides) AS peak_rides,
       (min(instant) FILTER (WHERE rides = top)) AT TIME ZONE 'UTC' AS peak_at
FROM (SELECT *, max(rides) OVER (PARTITION BY source_city, day) AS top FROM n) GROUP BY 1, 2
"""


def job_runs(requests: DataFrame) -> DataFrame:
    """The runs that run-status requests tell of: ``pipeline``, ``run_id``,
    ``failed`` and ``at``, the time of their first request.

    A request counts if its body is a valid JSON object whose pipeline, run id
    and status are texts.  A run failed if any of its requests says so.
    """
    fields, parsed = run_status_fields(F.col("body")), F.try_parse_json("body")
    texts = F.lit(True)
    for name in ("Pipeline", "PipelinerunId", "Success/Failure"):
        texts &= F.schema_of_variant(F.try_variant_get(parsed, f"$['{name}']", "variant")) == "STRING"
    status = F.lower(trim_spaces(fields["Success/Failure"]))
    return (
        requests.filter(texts & status.isin("failure", "failed", "success", "succeeded"))
        .select(fields["Pipeline"].alias("pipeline"), fields["PipelinerunId"].alias("run_id"), status.startswith("fail").alias("failed"), "received_at")
        .groupBy("pipeline", "run_id")
        .agg(F.bool_or("failed").alias("failed"), F.min("received_at").alias("at"))
    )


def job_outages(requests: DataFrame) -> DataFrame:
    """Series of failed runs of each pipeline, up to the next run that succeeds.

    A pipeline's runs are cut into days.  Within a day, each success ends the
    series before it; only a day's first and last series can go on in another
    day, and a second step joins those.  A pipeline with most of the runs is
    thus spread over its days.
    """
    runs = job_runs(requests).withColumn("day", dates.utc_date("at"))
    before = Window.partitionBy("pipeline", "day").orderBy("at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    successes = F.coalesce(F.count_if(~F.col("failed")).over(before), F.lit(0))
    in_day = (
        runs.withColumn("part", successes)
        .groupBy("pipeline", "day", "part")
        .agg(
            F.min(F.when(F.col("failed"), F.struct("at", "run_id"))).alias("first"),
            F.min(F.when(~F.col("failed"), F.col("at"))).alias("recovered_at"),
            F.count_if("failed").alias("failed_runs"),
        )
    )
    whole = (F.col("part") > 0) & F.col("recovered_at").isNotNull()
    earlier = Window.partitionBy("pipeline").orderBy("day", "part").rowsBetween(Window.unboundedPreceding, -1)
    joined = (
        in_day.filter(~whole)
        .withColumn("series", F.coalesce(F.count("recovered_at").over(earlier), F.lit(0)))
        .groupBy("pipeline", "series")
        .agg(F.min("first").alias("first"), F.max("recovered_at").alias("recovered_at"), F.sum("failed_runs").alias("failed_runs"))
    )
    columns = ["pipeline", "first", "recovered_at", "failed_runs"]
    return (
        in_day.filter(whole).select(*columns).union(joined.select(*columns)).filter("failed_runs > 0")
        .select("pipeline", F.col("first.run_id").alias("first_run_id"), F.col("first.at").alias("started_at"), "recovered_at", "failed_runs")
    )


JOB_OUTAGES_SQL = """
WITH j AS (SELECT received_at, CASE WHEN json_valid(body) THEN body END AS b FROM run_notifications),
q AS (SELECT json_extract_string(b, '$.Pipeline') AS pipeline, json_extract_string(b, '$.PipelinerunId') AS run_id, received_at,
             lower(trim(json_extract_string(b, '$."Success/Failure"'), ' ')) AS status
      FROM j WHERE json_type(b, '$.Pipeline') = 'VARCHAR' AND json_type(b, '$.PipelinerunId') = 'VARCHAR' AND json_type(b, '$."Success/Failure"') = 'VARCHAR'),
r AS (SELECT pipeline, run_id, bool_or(status IN ('failure', 'failed')) AS failed, min(received_at) AS instant
      FROM q WHERE status IN ('failure', 'failed', 'success', 'succeeded') GROUP BY 1, 2),
s AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY pipeline ORDER BY instant, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS part FROM r)
SELECT pipeline, arg_min(run_id, (instant, run_id)) FILTER (WHERE failed) AS first_run_id, min(instant) FILTER (WHERE failed) AS started_at,
       min(instant) FILTER (WHERE NOT failed) AS recovered_at, count(*) FILTER (WHERE failed) AS failed_runs
FROM s GROUP BY pipeline, part HAVING count(*) FILTER (WHERE failed) > 0
"""
