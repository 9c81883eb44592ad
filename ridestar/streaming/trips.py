"""Streaming trip metrics: rolling city windows and driver sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.operators.layers import silver_trips
from ridestar.operators.sql_common import SILVER_TRIPS_SQL
from ridestar.schemas import TRIP_COLUMNS
from ridestar.streaming.runner import read_batches, run_available_now, write_batch


def row_key(columns: list[str]) -> F.Column:
    """A fingerprint of a whole row, for counting exact repeats once."""
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), micros), 256)


def stream_trips_per_city_window(
    trips_stream: DataFrame, out_path: str, checkpoint: str, window: str = "15 minutes"
) -> DataFrame:
    """Trips and revenue per cleaned source city in tumbling start windows.

    No trip is too late, so no window is ever final.  The stream keeps no
    state: each micro-batch stores one narrow row per distinct trip row in its
    own folder, and the figures fold these rows, exact repeats once.
    """
    spark = trips_stream.sparkSession
    keyed = (
        silver_trips(trips_stream)
        .filter(F.col("trip_start_timestamp").isNotNull())
        .select(
            "source_city",
            F.window("trip_start_timestamp", window).start.alias("window_start"),
            row_key(TRIP_COLUMNS).alias("row_key"),
            F.col("total_fare").alias("fare"),
        )
    )
    run_available_now(
        keyed, "stream_trips_per_city_window", checkpoint, lambda df, b: write_batch(df.distinct(), out_path, b)
    )
    out = read_batches(spark, out_path)
    if out is None:
        return spark.createDataFrame(
            [], "source_city string, window_start timestamp, trips bigint, revenue bigint"
        )
    return (
        out.select("source_city", "window_start", "row_key", "fare")
        .distinct()
        .groupBy("source_city", "window_start")
        .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("fare"), F.lit(0)).cast("bigint").alias("revenue"))
    )


TRIPS_PER_CITY_WINDOW_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL}) WHERE trip_start_timestamp IS NOT NULL)
SELECT source_city, time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp) AS window_start,
       count(*) AS trips, CAST(coalesce(sum(total_fare), 0) AS BIGINT) AS revenue
FROM s GROUP BY 1, 2
"""


def session_gap(gap_minutes: int = 30) -> F.Column:
    """Per-trip session gap: the trip's own duration plus the allowed pause.

    A session window opened at a trip's start with this gap ends one
    microsecond short of ``gap_minutes`` after the trip's end.  Spark merges
    windows that overlap or touch, so the next trip joins the session
    exactly when it starts less than ``gap_minutes`` after the latest end so
    far.  A trip ending before it starts gets the smallest positive gap.
    """
    span = F.unix_micros("trip_end_timestamp") - F.unix_micros("trip_start_timestamp")
    micros = F.greatest(span + F.lit(gap_minutes * 60_000_000 - 1), F.lit(1))
    return F.concat(micros.cast("string"), F.lit(" microseconds"))


def _session_input(trips: DataFrame) -> DataFrame:
    return silver_trips(trips).filter(
        F.col("driver_id").isNotNull()
        & F.col("trip_start_timestamp").isNotNull()
        & F.col("trip_end_timestamp").isNotNull()
    )


def _sessionize(rows: DataFrame, gap_minutes: int) -> DataFrame:
    """Session windows per driver over rows already free of exact repeats.

    Each session's aggregate is a fixed-size buffer (min, max, count), so a
    driver with a huge share of the trips costs one buffer per session.
    """
    return (
        rows.groupBy("driver_id", F.session_window("trip_start_timestamp", session_gap(gap_minutes)).alias("s"))
        .agg(
            F.min("trip_start_timestamp").alias("session_start"),
            F.max("trip_end_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("trips"),
        )
        .select("driver_id", "session_start", "session_end", "trips")
    )


def driver_sessions(trips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Driver shifts from trips (batch): exact repeats once, then sessions."""
    return _sessionize(_session_input(trips).dropDuplicates(), gap_minutes)


def stream_driver_sessions(
    trips_stream: DataFrame, out_path: str, checkpoint: str, gap_minutes: int = 30
) -> DataFrame:
    """Driver shifts from a trip stream with no late-row cutoff.

    Two chained queries, since each may hold one stateful step here.  The
    first removes exact repeats (state keyed by the row fingerprint, spread
    over all partitions) and appends the distinct rows through the
    exactly-once file sink.  The second reads those rows as a stream and
    builds the sessions.  Without a cutoff no session is ever final, so it
    runs in complete mode and each micro-batch rewrites the session table;
    the last batch's folder is the result.
    """
    spark = trips_stream.sparkSession
    rows = _session_input(trips_stream).withColumn("row_key", row_key(TRIP_COLUMNS))
    distinct_path = f"{out_path}/distinct_rows"
    first = (
        rows.dropDuplicates(["row_key"])
        .drop("row_key")
        .writeStream.queryName("stream_driver_sessions_dedup")
        .format("parquet")
        .option("path", distinct_path)
        .option("checkpointLocation", f"{checkpoint}/dedup")
        .trigger(availableNow=True)
        .start()
    )
    first.awaitTermination()
    if first.exception() is not None:
        raise RuntimeError(f"stream_driver_sessions_dedup failed: {first.exception()}")
    sessions_path = f"{out_path}/sessions"
    distinct_rows = spark.readStream.schema(silver_trips(trips_stream).schema).parquet(distinct_path)
    run_available_now(
        _sessionize(distinct_rows, gap_minutes),
        "stream_driver_sessions",
        f"{checkpoint}/sessions",
        lambda df, b: write_batch(df, sessions_path, b),
        output_mode="complete",
    )
    out = read_batches(spark, sessions_path)
    if out is None:
        return spark.createDataFrame(
            [], "driver_id string, session_start timestamp, session_end timestamp, trips bigint"
        )
    last = out.agg(F.max("batch")).first()[0]
    return out.filter(F.col("batch") == F.lit(last)).drop("batch")


# The batch definition of driver shifts in DuckDB: sort each driver's
# distinct trips by start; a new shift starts when a trip starts 30 minutes
# or more after the latest end so far.
DRIVER_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_TRIPS_SQL}) WHERE driver_id IS NOT NULL AND trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL),
o AS (SELECT *, max(trip_end_timestamp) OVER (PARTITION BY driver_id ORDER BY trip_start_timestamp, trip_end_timestamp
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR trip_start_timestamp >= prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s FROM o),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY driver_id ORDER BY trip_start_timestamp, trip_end_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT driver_id, min(trip_start_timestamp) AS session_start, max(trip_end_timestamp) AS session_end, count(*) AS trips
FROM g GROUP BY driver_id, sid
"""
