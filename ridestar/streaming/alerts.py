"""Alerts on failed runs from the run-status request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.operators.reporting import run_status_fields
from ridestar.streaming.runner import latest_per_key, read_batches, run_available_now, write_batch

# Status words that mark a failed run, compared trimmed and lower-cased.
FAILURE_WORDS = ("failure", "failed")


def failure_alerts(requests: DataFrame) -> DataFrame:
    """One row per failed run id: pipeline, first failure time, requests.

    Works on a batch or a stream; invalid JSON, a null body or a missing
    run id give no row.  The pipeline is that of the earliest failure.
    """
    s = run_status_fields(F.col("body"))
    failed = requests.select(
        s["PipelinerunId"].alias("run_id"),
        s["Pipeline"].alias("pipeline"),
        F.lower(F.trim(s["Success/Failure"])).alias("status"),
        "received_at",
    ).filter(F.col("run_id").isNotNull() & F.col("status").isin(list(FAILURE_WORDS)))
    return failed.groupBy("run_id").agg(
        F.min_by("pipeline", "received_at").alias("pipeline"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("requests"),
    )


STREAM_FAILURE_ALERTS_SQL = """
WITH j AS (SELECT received_at, CASE WHEN json_valid(body) THEN body END AS b FROM run_notifications),
f AS (SELECT json_extract_string(b, '$.PipelinerunId') AS run_id, json_extract_string(b, '$.Pipeline') AS pipeline, received_at
      FROM j WHERE lower(trim(json_extract_string(b, '$."Success/Failure"'))) IN ('failure', 'failed'))
SELECT run_id, arg_min(pipeline, received_at) AS pipeline, min(received_at) AS first_received, count(*) AS requests
FROM f WHERE run_id IS NOT NULL GROUP BY run_id
"""


def stream_failure_alerts(requests_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Runs the alert aggregation over a request stream in update mode and
    returns, per run id, the figures of the latest batch that touched it."""
    run_available_now(
        failure_alerts(requests_stream),
        "stream_failure_alerts",
        checkpoint,
        lambda df, b: write_batch(df, out_path, b),
        output_mode="update",
    )
    spark = requests_stream.sparkSession
    out = read_batches(spark, out_path)
    if out is None:
        return spark.createDataFrame(
            [], "run_id string, pipeline string, first_received timestamp, requests bigint"
        )
    return latest_per_key(out, ["run_id"], ["pipeline", "first_received", "requests"])
