"""Run and table reporting: notification messages, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.schemas import RUN_STATUS_SCHEMA


def run_status_fields(body: F.Column) -> F.Column:
    """The run-status JSON object as a struct; invalid JSON gives nulls.

    Single quotes, ``NaN`` and text behind the object are invalid.  The last
    shows when the body is put into an array, which must then hold one value.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.when(one_value, body), RUN_STATUS_SCHEMA, strict)


def run_status_messages(requests: DataFrame, payload_col: str = "body") -> DataFrame:
    """One notification message per run-status request.

    subject is '<Success/Failure> - <Pipeline>'; body wraps the status,
    factory name, pipeline, time and message in one paragraph each and ends
    with two line breaks; importance is 'Normal'.  A missing field, null
    body or invalid JSON renders as ''.  The run id is PipelinerunId.
    """
    s = run_status_fields(F.col(payload_col))

    def field(name: str) -> F.Column:
        return F.coalesce(s[name], F.lit(""))

    status, pipeline = field("Success/Failure"), field("Pipeline")
    body = F.concat(
        F.lit("<p>"), status, F.lit("</p><p>"), field("DatafactoryName"),
        F.lit("</p><p>"), pipeline, F.lit("</p><p>"), field("Time"),
        F.lit("</p><p>"), field("Message"), F.lit("</p><br><br>"),
    )
    return requests.select(
        "request_id",
        s["PipelinerunId"].alias("run_id"),
        F.concat(status, F.lit(" - "), pipeline).alias("subject"),
        body.alias("body"),
        F.lit("Normal").alias("importance"),
    )


RUN_STATUS_MESSAGES_SQL = """
WITH j AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS b FROM run_notifications)
SELECT request_id, json_extract_string(b, '$.PipelinerunId') AS run_id,
  coalesce(json_extract_string(b, '$."Success/Failure"'), '') || ' - ' || coalesce(json_extract_string(b, '$.Pipeline'), '') AS subject,
  '<p>' || coalesce(json_extract_string(b, '$."Success/Failure"'), '') || '</p><p>' || coalesce(json_extract_string(b, '$.DatafactoryName'), '')
  || '</p><p>' || coalesce(json_extract_string(b, '$.Pipeline'), '') || '</p><p>' || coalesce(json_extract_string(b, '$.Time'), '')
  || '</p><p>' || coalesce(json_extract_string(b, '$.Message'), '') || '</p><br><br>' AS body,
  'Normal' AS importance
FROM j
"""


def _as_text(col: F.Column, dtype: T.DataType, session_tz: str) -> F.Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(col, session_tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Row count, minimum, maximum and null count of every column, one pass.

    Minimum and maximum compare in the column's own type (numbers
    numerically, text by code point, time in order) and are written as text
    afterwards, uncut; timestamps print in UTC.  One global aggregate folds
    partial results from every task, then ``inline`` turns the single wide
    row into one row per column.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, (T.MapType,))]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
            F.count_if(c.isNull()).alias(f"_null{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_n").alias("num_records"),
                _as_text(F.col(f"_min{i}"), f.dataType, tz).alias("min_value"),
                _as_text(F.col(f"_max{i}"), f.dataType, tz).alias("max_value"),
                F.col(f"_null{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("num_records", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("null_count", T.LongType()),
    ]
)


def profile_metrics(df: DataFrame) -> list[F.Column]:
    """The profile as aggregate expressions, for ``DataFrame.observe``.

    Observed on a write, the profile is computed in the same pass as the
    write, with no second scan; only one row of metrics (four values per
    column) comes back.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    metrics = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        metrics += [
            _as_text(F.min(c), f.dataType, tz).alias(f"_min{i}"),
            _as_text(F.max(c), f.dataType, tz).alias(f"_max{i}"),
            F.count_if(c.isNull()).alias(f"_null{i}"),
        ]
    return metrics


def profile_from_metrics(spark, df: DataFrame, metrics: dict) -> DataFrame:
    """The one-row-per-column profile from observed ``profile_metrics``."""
    rows = [
        (f.name, int(metrics["_n"]), metrics[f"_min{i}"], metrics[f"_max{i}"], int(metrics[f"_null{i}"]))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
