"""Surcharge zone: which trips touch it and whether they paid.

A surcharge above 0 is paid; 0 or negative is unpaid; NULL is neither, so it
lowers the compliance rate without counting as unpaid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.functions.money import percent
from tripaudit.operators.fraud import clean
from tripaudit.params import ZONE_IDS


def _surcharge() -> Column:
    return F.col("congestion_surcharge")


def touches(ids: Sequence[int]) -> Column:
    """Pickup or drop-off is one of ``ids``; a NULL location is not."""
    ids = sorted(set(int(i) for i in ids))
    return F.col("pickup_loc").isin(ids) | F.col("dropoff_loc").isin(ids)


def zone_trips(processed: DataFrame, zone_ids: Sequence[int] = ZONE_IDS) -> DataFrame:
    """Clean trips that start or end inside the zone."""
    return clean(processed).where(touches(zone_ids))


def unpaid(zone: DataFrame) -> DataFrame:
    """Zone trips charged no positive surcharge (NULL excluded)."""
    return zone.where(_surcharge() <= 0)


def _paid_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_zone_trips"),
            F.count(F.when(_surcharge() > 0, 1)).alias("compliant_trips")]


def leakage_stats(zone: DataFrame) -> DataFrame:
    """One row: zone trips, those that paid, and the paid share in percent.

    With no zone trips the row is (0, NULL, NULL).
    """
    total = F.count(F.lit(1))
    compliant = F.sum(F.when(_surcharge() > 0, 1).otherwise(0)).cast("bigint")
    return zone.agg(total.alias("total_zone_trips"),
                    compliant.alias("compliant_trips"),
                    percent(compliant, total).alias("compliance_rate"))


def missing_by_pickup(zone: DataFrame) -> DataFrame:
    """Unpaid zone trips per pickup location (which may lie outside the zone)."""
    return unpaid(zone).groupBy("pickup_loc").agg(F.count(F.lit(1)).alias("missing_count"))


def top_missing_locations(missing: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` locations with most unpaid trips; ties go to the lower id."""
    return missing.orderBy(F.desc("missing_count"), F.asc_nulls_last("pickup_loc")).limit(k)


def compliance_by(zone: DataFrame, keys: Sequence[str], with_null_count: bool) -> DataFrame:
    """Paid, unpaid and (optionally) NULL-surcharge counts per group."""
    aggs = _paid_counts() + [F.count(F.when(_surcharge() <= 0, 1)).alias("unpaid_trips")]
    if with_null_count:
        aggs.append(F.count(F.when(_surcharge().isNull(), 1)).alias("null_surcharge_trips"))
    return (zone.groupBy(*keys).agg(*aggs)
            .withColumn("compliance_rate",
                        percent(F.col("compliant_trips"), F.col("total_zone_trips"))))


def compliance_by_month(zone: DataFrame) -> DataFrame:
    """Compliance per published month and fleet."""
    return compliance_by(zone, ["source_month", "taxi_type"], with_null_count=True)


def compliance_by_vendor(zone: DataFrame) -> DataFrame:
    """Compliance per fleet and meter vendor; NULL vendor is its own group."""
    return compliance_by(zone, ["taxi_type", "vendor_id"], with_null_count=False)


def toll_compliance(zone: DataFrame, fee: str = "cbd_congestion_fee") -> DataFrame:
    """Zone toll charged per published month and fleet.

    Counts zone trips with a positive toll, with 0 or less, and without the
    field at all (files published before the toll carry none), and the
    charged share in percent.
    """
    toll = F.col(fee)
    return (zone.groupBy("source_month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("total_zone_trips"),
                 F.count(F.when(toll > 0, 1)).alias("toll_charged"),
                 F.count(F.when(toll <= 0, 1)).alias("toll_not_charged"),
                 F.count(F.when(toll.isNull(), 1)).alias("toll_missing"))
            .withColumn("toll_rate", percent(F.col("toll_charged"), F.col("total_zone_trips"))))


def compliance_alarms(daily: DataFrame, drop: float = 5.0, days: int = 7) -> DataFrame:
    """First dates of each stretch in which a fleet's compliance is down.

    ``daily`` has ``taxi_type, date, trips, paid``, one row a day. Compliance is
    down if its rate is at least ``drop`` points below that of the ``days``
    before, taken together. A day without trips, or with none before it, isn't.
    """
    in_order = Window.partitionBy("taxi_type").orderBy(F.unix_date("date"))
    before = in_order.rangeBetween(-days, -1)
    low = F.coalesce(F.col("usual_rate") - F.col("compliance_rate") >= drop - 1e-9, F.lit(False))
    return (daily.withColumn("compliance_rate", percent(F.col("paid"), F.col("trips")))
            .withColumn("usual_rate", percent(F.sum("paid").over(before), F.sum("trips").over(before)))
            .withColumn("low", low)
            .withColumn("goes_on", F.coalesce(F.max("low").over(in_order.rangeBetween(-1, -1)), F.lit(False)))
            .where("low and not goes_on").select("taxi_type", "date", "compliance_rate", "usual_rate"))


MEASURES = ("trips", "avg_speed", "avg_fare", "avg_tip")


def toll_effect(trips: DataFrame, zone_ids: Sequence[int], years: tuple[int, int],
                fleets: Sequence[str]) -> DataFrame:
    """Difference in differences: change between two years inside the zone less that outside.

    ``trips`` are clean trips of both years with their ``tip_amount``. One row
    per fleet and measure, also for a fleet without trips. ``effect_pct`` is
    NULL where a value is missing or the earlier one is 0.
    """
    inside = F.coalesce(touches(zone_ids), F.lit(False))
    sides = [(f"{area}_{year}", test & (F.year("pickup_time") == year))
             for area, test in (("inside", inside), ("outside", ~inside)) for year in years]
    values = {"trips": lambda side: F.count(F.when(side, 1)).cast("double")} | {
        name: lambda side, c=column: F.avg(F.when(side, F.col(c)))
        for name, column in (("avg_speed", "speed_mph"), ("avg_fare", "fare"), ("avg_tip", "tip_amount"))}
    by_fleet = trips.groupBy("taxi_type").agg(*(
        F.struct(*(value(test).alias(side) for side, test in sides)).alias(name)
        for name, value in values.items()))
    # One row for each fleet and measure, from parameters: a handful.
    grid = trips.sparkSession.createDataFrame([(f,) for f in fleets], "taxi_type string")
    rows = grid.join(by_fleet, "taxi_type", "left").select("taxi_type", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))))
    none = F.when(F.col("measure") == "trips", 0.0)
    rows = rows.select("taxi_type", "measure", *(
        F.coalesce(F.col("value")[side], none).alias(side) for side, _ in sides))
    change = [F.col(f"{area}_{years[1]}") / F.nullif(F.col(f"{area}_{years[0]}"), F.lit(0.0))
              for area in ("inside", "outside")]
    return rows.withColumn("effect_pct", 100 * (change[0] - change[1]))
