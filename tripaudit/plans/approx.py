"""Named approximate-summary queries over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.operators import approx as ops
from tripaudit.operators.fraud import clean
from tripaudit.plans.common import processed_all, processed_target


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile speed by pickup hour, clean target-year trips."""
    trips = clean(processed_target(spark, root)).withColumn(
        "hour", F.hour("pickup_time").cast("bigint"))
    return ops.quantiles_by(trips, "speed_mph", ["hour"], [0.5, 0.9], ["p50", "p90"])


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th-percentile fare per published month and fleet."""
    return ops.quantiles_by(clean(processed_all(spark, root)), "fare",
                            ["source_month", "taxi_type"], [0.5, 0.95], ["p50", "p95"])


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup-drop-off pairs per month and fleet (HyperLogLog++)."""
    return ops.distinct_routes(clean(processed_all(spark, root)))


def approx_pickup_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Pickup locations holding a large share of a month's clean trips."""
    return ops.pickup_heavy_hitters(clean(processed_all(spark, root)))
