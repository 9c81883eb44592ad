"""Schemas and column lists of the warehouse's input and output tables."""

from pyspark.sql import types as T

# The 21 trip columns of the operational trip table, in table order.
TRIP_COLUMNS = [
    "trip_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "driver_id",
    "driver_name",
    "source_location_address1",
    "source_city",
    "source_province_state",
    "source_country",
    "destination_location_address1",
    "destination_city",
    "destination_province_state",
    "destination_country",
    "total_distance",
    "total_fare",
    "trip_status",
    "delay_start_time_mins",
    "payment_method",
    "payment_status",
    "customer_id",
    "customer_name",
]

_TRIP_TYPES = {
    "trip_id": T.LongType(),
    "trip_start_timestamp": T.TimestampType(),
    "trip_end_timestamp": T.TimestampType(),
    "total_distance": T.IntegerType(),
    "total_fare": T.IntegerType(),
    "delay_start_time_mins": T.IntegerType(),
    "customer_id": T.LongType(),
}

TRIP_SCHEMA = T.StructType(
    [T.StructField(c, _TRIP_TYPES.get(c, T.StringType()), True) for c in TRIP_COLUMNS]
)

# The 5 rating columns of the operational rating table, in table order.
RATING_COLUMNS = ["trip_id", "customer_rating", "driver_rating", "customer_id", "driver_id"]

RATING_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("customer_rating", T.IntegerType(), True),
        T.StructField("driver_rating", T.IntegerType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("driver_id", T.StringType(), True),
    ]
)

# Raw lines of landed CSV files, one row per line.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

# Storage notifications, one per file operation.
BLOB_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("api", T.StringType()),
                    T.StructField("contentType", T.StringType()),
                    T.StructField("contentLength", T.LongType()),
                    T.StructField("blobType", T.StringType()),
                    T.StructField("url", T.StringType()),
                    T.StructField("sequencer", T.StringType()),
                ]
            ),
        ),
        T.StructField("dataVersion", T.StringType()),
    ]
)

# HTTP requests that carry a job run's status as a JSON body.
RUN_NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType()),
    ]
)

# The JSON object a run-status request carries; every field is optional text.
RUN_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("DatafactoryName", T.StringType()),
        T.StructField("Pipeline", T.StringType()),
        T.StructField("PipelinerunId", T.StringType()),
        T.StructField("Success/Failure", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("Message", T.StringType()),
    ]
)
