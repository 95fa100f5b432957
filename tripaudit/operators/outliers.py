"""Trips whose speed lies far outside what is usual for their place and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.operators.fraud import clean


def quartiles(rows: DataFrame, group: str, value: str, step: float) -> DataFrame:
    """Exact lower and upper quartile of ``value`` in each group: ``group, q1, q3``.

    A quartile is the smallest value that at least one or three quarters of the
    group's rows do not exceed. Counts by ``step`` show first which step holds
    it; then only that step's values are ordered, so a group of any size is
    never sorted as a whole. Groups must be few enough to broadcast two short
    rows for each.
    """
    rows = rows.where(F.col(value).isNotNull()).select(
        group, F.col(value).alias("value"), F.floor(F.col(value) / step).alias("step"))
    steps = rows.groupBy(group, "step").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    ranks = F.array(*(F.struct(F.lit(name).alias("quartile"), F.ceil(F.col("size") * q / 4).alias("rank"))
                      for name, q in (("q1", 1), ("q3", 3))))
    wanted = (steps
              .withColumn("size", F.sum("n").over(whole))
              .withColumn("before", F.sum("n").over(whole.orderBy("step")) - F.col("n"))
              .select(group, "step", "n", "before", F.inline(ranks))
              .withColumn("rank", F.col("rank") - F.col("before"))
              .where(F.col("rank").between(1, F.col("n")))
              .select(group, "step", "quartile", "rank"))
    upto = F.sum("n").over(Window.partitionBy(group, "quartile").orderBy("value"))
    found = (rows.join(F.broadcast(wanted), [group, "step"])
             .groupBy(group, "quartile", "rank", "value").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("upto", upto)
             .where(F.col("upto") >= F.col("rank")))
    return found.groupBy(group).agg(
        *(F.min(F.when(F.col("quartile") == q, F.col("value"))).alias(q) for q in ("q1", "q3")))


def speed_outliers(processed: DataFrame, reach: float = 3.0) -> DataFrame:
    """Clean trips more than ``reach`` quartile distances off their cell's quartiles.

    A cell is one pickup location and one hour of the day; trips without a
    location form cells of their own. There are at most 24 cells for each of a
    few hundred locations, whatever the number of trips, so the limits are
    broadcast and the trips stay where they are.
    """
    trips = (clean(processed).where(F.col("speed_mph").isNotNull())
             .withColumn("hour", F.hour("pickup_time").cast("bigint"))
             .withColumn("cell", F.struct("pickup_loc", "hour")))
    width = reach * (F.col("q3") - F.col("q1"))
    limits = quartiles(trips, "cell", "speed_mph", step=0.1).select(
        "cell", (F.col("q1") - width).alias("low_limit"), (F.col("q3") + width).alias("high_limit"))
    return (trips.join(F.broadcast(limits), "cell")
            .where((F.col("speed_mph") < F.col("low_limit")) | (F.col("speed_mph") > F.col("high_limit")))
            .select("pickup_time", "dropoff_time", "pickup_loc", "dropoff_loc", "trip_distance",
                    "vendor_id", "taxi_type", "source_month", "hour", "speed_mph", "low_limit",
                    "high_limit"))
