"""Approximate aggregates, graph analyses and models over the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestar.jobs import common
from ridestar.operators import approx, graph, models


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_city(common.silver(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles(common.silver(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_routes(common.silver(spark, data_dir))


def driver_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.driver_identity_groups(common.trips(spark, data_dir))


def city_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.city_reachability(common.silver(spark, data_dir))


def fare_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_prediction(common.silver(spark, data_dir))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_model(common.silver(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.demand_forecast(common.silver(spark, data_dir))


def driver_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.driver_rating_prediction(common.silver(spark, data_dir), common.ratings(spark, data_dir))
