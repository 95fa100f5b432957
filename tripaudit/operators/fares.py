"""What a trip should have cost, learned from earlier months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distances and durations that a meter can have measured; others are told by the rest of the record.
MILES, MINUTES = (0.0, 100.0), (1.0, 180.0)


def _line(*, by: str, mean: Column) -> Column:
    """Slope of the fare by one measure and the fare where it is 0."""
    slope = F.coalesce(F.try_divide(F.covar_pop(by, "paid"), F.var_pop(by)), F.lit(0.0))
    return F.struct(slope.alias("slope"), (mean - slope * F.avg(by)).alias("start"))


def fare_models(trips: DataFrame) -> DataFrame:
    """Least-squares fares by distance and duration for each ``rate_code`` and for all together.

    Everything follows from sums, so one pass with partial aggregation does.
    ``all_rates`` marks the row for all codes. With too few or too uniform
    trips for a slope, the fare is their mean.
    """
    usual = F.col("trip_distance").between(*MILES) & F.col("duration_minutes").between(*MINUTES)
    rows = trips.select("rate_code", "fare", *(F.when(usual, F.col(c)).cast("double").alias(n) for c, n in (
        ("trip_distance", "miles"), ("duration_minutes", "minutes"), ("fare", "paid"))))
    mean = F.coalesce(F.avg("paid"), F.avg("fare"))
    spread = F.var_pop("miles") * F.var_pop("minutes")
    shared = F.covar_pop("miles", "minutes")
    # The two measures must not say the same thing, or their slopes mean nothing.
    room = F.when((F.count("paid") >= 10) & (spread - shared * shared > 1e-6 * spread), spread - shared * shared)

    def slope(own: str, other: str) -> Column:
        return F.coalesce(F.try_divide(F.covar_pop(own, "paid") * F.var_pop(other)
                                       - F.covar_pop(other, "paid") * shared, room), F.lit(0.0))

    both = F.struct(slope("miles", "minutes").alias("mile"), slope("minutes", "miles").alias("minute"), (
        mean - slope("miles", "minutes") * F.coalesce(F.avg("miles"), F.lit(0.0))
        - slope("minutes", "miles") * F.coalesce(F.avg("minutes"), F.lit(0.0))).alias("start"))
    return rows.rollup("rate_code").agg(
        (F.grouping("rate_code") == 1).alias("all_rates"), mean.alias("mean"), both.alias("both"),
        _line(by="miles", mean=mean).alias("miles"), _line(by="minutes", mean=mean).alias("minutes"))


def expected_fares(trips: DataFrame, month: str) -> DataFrame:
    """Trips of ``month`` with the fare expected from earlier months, and what they cost beyond it.

    ``trips`` are clean trips with ``rate_code`` and a positive fare. No amount
    of the trip itself plays a part. A distance or duration that can't be true,
    or is missing, is passed over; a rate code never seen before is taken for
    an average one. Without earlier trips there are no rows.
    """
    models = fare_models(trips.where(F.col("source_month") < month))
    # At most one row for each rate code, a closed list of meter settings.
    by_rate = F.broadcast(models.where("not all_rates").select(F.struct("rate_code").alias("rate"), F.struct(
        "mean", "both", "miles", "minutes").alias("own")))
    overall = F.broadcast(models.where("all_rates").select("all_rates", F.struct(
        "mean", "both", "miles", "minutes").alias("overall")))
    rows = (trips.where(F.col("source_month") == month)
            .withColumn("rate", F.struct("rate_code")).withColumn("all_rates", F.lit(True))
            .join(overall, "all_rates").join(by_rate, "rate", "left")
            .withColumn("model", F.coalesce("own", "overall")))
    miles, minutes = F.col("trip_distance"), F.col("duration_minutes")
    far, long = miles.between(*MILES), minutes.between(*MINUTES)
    expected = (F.when(far & long, F.col("model.both.start") + F.col("model.both.mile") * miles
                       + F.col("model.both.minute") * minutes)
                .when(far, F.col("model.miles.start") + F.col("model.miles.slope") * miles)
                .when(long, F.col("model.minutes.start") + F.col("model.minutes.slope") * minutes))
    return (rows.withColumn("expected_fare", F.coalesce(expected, "model.mean"))
            .withColumn("excess", F.col("fare") - F.col("expected_fare"))
            .select("pickup_time", "dropoff_time", "pickup_loc", "dropoff_loc", "trip_distance", "vendor_id",
                    "fare", "expected_fare", "excess"))
