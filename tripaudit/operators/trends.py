"""Volume, speed and tip trends over clean trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.money import implied_tip_ratio, percent
from tripaudit.functions.timecols import in_months, weekday_sunday0
from tripaudit.operators.fraud import clean


def _pickup():
    return F.col("pickup_time")


def period_trips(processed: DataFrame, years: Sequence[int] = (2024, 2025),
                 months: tuple[int, int] = (1, 3)) -> DataFrame:
    """Clean trips picked up in months ``months[0]..months[1]`` of ``years``."""
    return clean(processed).where(in_months(_pickup(), years, months[0], months[1]))


def volume_by_month(trips: DataFrame) -> DataFrame:
    """Trips per pickup year, pickup month and fleet."""
    return (trips
            .groupBy(F.year(_pickup()).cast("bigint").alias("year"),
                     F.month(_pickup()).cast("bigint").alias("month"),
                     "taxi_type")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def compare_years(volume: DataFrame, years: tuple[int, int] = (2024, 2025),
                  months: Sequence[int] = (1, 2, 3),
                  fleets: Sequence[str] = ("yellow", "green")) -> DataFrame:
    """Counts of two years side by side per month and fleet, with the change.

    Every (month, fleet) gets a row, 0 where a year has no trips; the change
    is NULL when the earlier year has none.
    """
    before, after = years
    sums = (volume
            .where(F.col("year").isin(before, after))
            .groupBy("month", "taxi_type")
            .agg(*[F.sum(F.when(F.col("year") == y, F.col("trip_count"))).alias(f"trips_{y}")
                   for y in (before, after)]))
    # The grid is months x fleets from parameters: a handful of rows.
    grid = volume.sparkSession.createDataFrame(
        [(int(m), f) for m in months for f in fleets], "month bigint, taxi_type string")
    b, a = (F.coalesce(F.col(f"trips_{y}"), F.lit(0)).cast("bigint") for y in (before, after))
    return (grid.join(sums, ["month", "taxi_type"], "left")
            .select("month", "taxi_type", b.alias(f"trips_{before}"), a.alias(f"trips_{after}"))
            .withColumn("change_pct",
                        percent(F.col(f"trips_{after}") - F.col(f"trips_{before}"),
                                F.nullif(F.col(f"trips_{before}"), F.lit(0)))))


def velocity_heatmap(trips: DataFrame) -> DataFrame:
    """Plain mean of per-trip speeds by weekday (Sunday 0) and hour of pickup."""
    return (trips
            .groupBy(weekday_sunday0(_pickup()).alias("dow"),
                     F.hour(_pickup()).cast("bigint").alias("hour"))
            .agg(F.avg("speed_mph").alias("avg_speed")))


def velocity_matrix(heatmap: DataFrame) -> DataFrame:
    """The heatmap with one column per hour, ``h00`` to ``h23``."""
    wide = heatmap.groupBy("dow").pivot("hour", list(range(24))).agg(F.max("avg_speed"))
    return wide.select("dow", *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in range(24)])


def tip_ratio(trips: DataFrame) -> DataFrame:
    """Each trip's implied tip ratio with the columns it is made from."""
    return trips.select(
        "pickup_time", "taxi_type", "fare", "total_amount", "congestion_surcharge",
        implied_tip_ratio(F.col("total_amount"), F.col("fare"),
                          F.col("congestion_surcharge")).alias("tip_ratio"))


def _tip_aggs():
    return [F.avg("congestion_surcharge").alias("avg_surcharge"),
            F.avg("fare").alias("avg_fare"),
            (F.avg("tip_ratio") * F.lit(100.0)).alias("tip_pct")]


def tip_stats(tips: DataFrame) -> DataFrame:
    """Monthly means; years merge into their calendar month."""
    return tips.groupBy(F.month(_pickup()).cast("bigint").alias("month")).agg(*_tip_aggs())


def tip_stats_by_year(tips: DataFrame) -> DataFrame:
    """Means and trip counts per pickup year, month and fleet."""
    return (tips
            .groupBy(F.year(_pickup()).cast("bigint").alias("year"),
                     F.month(_pickup()).cast("bigint").alias("month"),
                     "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"), *_tip_aggs()))
