"""Learned models over the cleaned trips, with Spark ML.

Features are plain column expressions; categorical columns go through
``StringIndexer`` (unseen and null values get their own index) and
``OneHotEncoder``.  Training runs distributed (tree aggregation of
gradients), and scoring is a projection, so both scale with the rows.
Trips are split by the last digit of trip_id: 0-7 train, 8-9 test, so all
versions of a trip fall on the same side.

Every feature and every model is another pass over the trips.  So the columns
that a model needs are stored first, and no pass repeats the shuffles before them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.functions import dates
from ridestar.functions.text import trim_spaces
from ridestar.operators.layers import exact_repeats_once


def is_training(trip_id: str = "trip_id") -> F.Column:
    """Trips whose id ends in 0 to 7 train; 8 and 9 are held out."""
    return F.pmod(F.col(trip_id), F.lit(10)) < 8


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder and read from there."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def trip_features(df: DataFrame) -> DataFrame:
    """Booking-time features of each trip, as columns ready for the models."""
    start = F.col("trip_start_timestamp")
    return df.withColumns(
        {
            "f_city": F.coalesce(F.col("source_city"), F.lit("(none)")),
            "f_dest": F.coalesce(F.col("destination_city"), F.lit("(none)")),
            "f_hour": F.coalesce(dates.utc_hour(start).cast("string"), F.lit("(none)")),
            "f_weekday": F.coalesce(
                dates.iso_weekday(dates.utc_date(start)).cast("string"), F.lit("(none)")
            ),
            "f_method": F.coalesce(F.lower(F.col("payment_method")), F.lit("(none)")),
            "f_distance": F.coalesce(F.col("total_distance").cast("double"), F.lit(0.0)),
        }
    )


def fare_prediction(silver: DataFrame) -> DataFrame:
    """Fare learned from distance, city, hour and payment method.

    Returns one row per held-out completed trip: trip_id, total_fare,
    predicted_fare.
    """
    base = trip_features(
        exact_repeats_once(silver).filter(
            (F.lower("trip_status") == "completed")
            & F.col("total_fare").isNotNull()
            & F.col("total_distance").isNotNull()
        )
    ).withColumn("label", F.col("total_fare").cast("double"))
    cats = ["f_city", "f_hour", "f_method"]
    base = _stored(base.select("trip_id", "total_fare", "label", "f_distance", *cats), "fare-features")
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(inputCols=["f_distance"] + [f"{c}_vec" for c in cats], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(base.filter(is_training()))
    scored = model.transform(base.filter(~is_training()))
    return scored.select("trip_id", "total_fare", F.col("prediction").alias("predicted_fare"))


def cancellation_model(silver: DataFrame) -> DataFrame:
    """Chance of cancellation from booking-time fields.

    Trained on finished trips (completed or cancelled) with logistic
    regression over source and destination city, UTC hour, weekday
    and payment method.  Distance is left out: it is only known after the ride
    and 0 for cancelled trips.  Returns one row per held-out trip: trip_id,
    cancelled (the outcome, 0/1) and cancel_probability.
    """
    status = F.lower(trim_spaces("trip_status"))
    base = trip_features(
        exact_repeats_once(silver).filter(status.isin("completed", "cancelled"))
    ).withColumn("label", (status == "cancelled").cast("double"))
    cats = ["f_city", "f_dest", "f_hour", "f_weekday", "f_method"]
    base = _stored(base.select("trip_id", "label", *cats), "cancellation-features")
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(inputCols=[f"{c}_vec" for c in cats], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30),
        ]
    )
    # A fitted model carries its training summary and with it the session, which
    # can't be sent to executors once it has observed a write.  A stored one doesn't.
    path = fresh_dir(silver.sparkSession, "cancellation-model")
    pipeline.fit(base.filter(is_training())).save(path)
    model = PipelineModel.load(path)
    scored = model.transform(base.filter(~is_training()))
    return scored.select(
        "trip_id",
        F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def driver_rating_prediction(silver: DataFrame, ratings: DataFrame) -> DataFrame:
    """Driver rating a completed trip will get, from trip features.

    Training pairs completed trips with their valid ratings (1 to 5, driver
    ids trimmed, repeated rating rows once).  Features: the driver's mean
    training rating (a per-driver aggregate, so it scales with drivers
    instead of one column per driver), delay, distance, fare, hour and
    city.  Returns one row per held-out completed trip: trip_id,
    driver_rating (null when unrated) and predicted_rating.
    """
    trips = trip_features(silver.filter(F.lower("trip_status") == "completed")).withColumns(
        {
            "f_delay": F.coalesce(F.col("delay_start_time_mins").cast("double"), F.lit(0.0)),
            "f_fare": F.coalesce(F.col("total_fare").cast("double"), F.lit(0.0)),
        }
    )
    rated = (
        exact_repeats_once(ratings)
        .filter(F.col("driver_rating").between(1, 5))
        .groupBy("trip_id")
        .agg(F.avg("driver_rating").alias("driver_rating"))
    )
    cats = ["f_city", "f_hour"]
    numbers = ["f_delay", "f_distance", "f_fare"]
    # Of several versions of a trip always the same one, so that reruns agree; exact repeats are versions too.
    narrow = trips.select("trip_id", "driver_id", *numbers, *cats, F.xxhash64(*trips.columns).alias("_hash"))
    version = F.row_number().over(Window.partitionBy("trip_id").orderBy("_hash"))
    one_version = narrow.withColumn("_version", version).filter("_version = 1").drop("_version", "_hash")
    per_trip = _stored(one_version.join(rated, "trip_id", "left"), "rated-trips")
    train = per_trip.filter(is_training() & F.col("driver_rating").isNotNull())
    prior = train.agg(F.avg("driver_rating")).first()[0] or 3.0
    driver_mean = train.groupBy("driver_id").agg(F.avg("driver_rating").alias("f_driver_mean"))
    feats = per_trip.join(driver_mean, "driver_id", "left").withColumn(
        "f_driver_mean", F.coalesce("f_driver_mean", F.lit(float(prior)))
    ).withColumn("label", F.col("driver_rating").cast("double"))
    feats = _stored(feats.drop("driver_id"), "rating-features")
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(
                inputCols=["f_driver_mean", *numbers] + [f"{c}_vec" for c in cats],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(feats.filter(is_training() & F.col("label").isNotNull()))
    scored = model.transform(feats.filter(~is_training()))
    return scored.select(
        "trip_id",
        F.col("driver_rating"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
    )


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Trips per (source city, UTC hour), exact repeats once."""
    start = F.col("trip_start_timestamp")
    return (
        exact_repeats_once(silver)
        .filter(start.isNotNull())
        .groupBy("source_city", dates.utc_hour_start(start).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def demand_forecast(silver: DataFrame, horizon_start=None) -> DataFrame:
    """Next week's hourly trips per source city, by seasonal averaging.

    The forecast for an hour of the coming week is the mean count of the same
    weekday and hour over all weeks since the city's first trip; hours without
    trips count as zero.  The week starts at ``horizon_start`` (default:
    midnight UTC after the last trip start).  Returns source_city,
    forecast_hour and forecast_trips: 168 rows for every city with a trip before then.
    """
    counts = hourly_counts(silver)
    last = F.lit(horizon_start) if horizon_start is not None else None
    if last is None:
        found = counts.agg(F.max("hour")).first()[0]
        if found is None:
            return counts.select(
                "source_city", F.col("hour").alias("forecast_hour"), F.lit(0.0).alias("forecast_trips")
            ).limit(0)
        last = F.date_add(dates.utc_date(F.lit(found)), 1)
    horizon = dates.utc_date(last.cast("timestamp")) if horizon_start is not None else last
    day = F.datediff(dates.utc_date("hour"), horizon)
    by_hour = (
        counts.withColumn("day", day)
        .filter("day < 0")
        .groupBy("source_city", F.pmod("day", F.lit(7)).alias("weekday"), dates.utc_hour("hour").alias("hod"))
        .agg(F.sum("trips").alias("trips"), F.min("day").alias("first_day"))
    )
    slot = lambda weekday, hod: (weekday * 24 + hod).cast("int")
    per_city = by_hour.groupBy("source_city").agg(
        F.ceil(-F.min("first_day") / 7).alias("weeks"),
        F.map_from_entries(F.collect_list(F.struct(slot(F.col("weekday"), F.col("hod")), "trips"))).alias("trips"),
    )
    midnight = F.unix_seconds(F.to_timestamp(F.concat(horizon.cast("string"), F.lit(" 00:00:00 UTC")), "yyyy-MM-dd HH:mm:ss z"))
    return per_city.select(
        "source_city", "weeks", "trips", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour")
    ).select(
        "source_city",
        F.timestamp_seconds(midnight + F.col("hour") * 3600).alias("forecast_hour"),
        (F.coalesce(F.try_element_at("trips", F.col("hour")), F.lit(0)) / F.col("weeks")).cast("double").alias("forecast_trips"),
    )
