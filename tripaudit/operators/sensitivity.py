"""Headline figures of the audit with and without dirty records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.money import implied_tip_ratio, percent
from tripaudit.operators.fraud import clean
from tripaudit.operators.zone import touches
from tripaudit.params import ZONE_IDS


def _mean(value: Column) -> Column:
    """Mean of ``value`` over ``weight`` copies of each row, NULLs left out."""
    weight = F.when(value.isNotNull(), F.col("weight"))
    return F.try_divide(F.sum(weight * value), F.sum(weight).cast("double"))


def audit_sensitivity(processed: DataFrame, zone_ids: Sequence[int] = ZONE_IDS) -> DataFrame:
    """Five rows: the figures with nothing, repeats, refunds, strays or all of these left out.

    ``processed`` holds each distinct record once, with its number of
    ``copies``. A record then counts as often as a row of the result keeps it,
    so all five come from one pass.
    """
    refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    stray = ~F.date_format("pickup_time", "yyyy-MM").eqNullSafe(F.col("source_month"))
    kept = {"nothing": F.col("copies"), "repeats": F.lit(1).cast("long"), "refunds": F.when(~refund, F.col("copies")),
            "strays": F.when(~stray, F.col("copies")), "all": F.when(~refund & ~stray, 1).cast("long")}
    rows = clean(processed).select("*", F.inline(F.array(*(
        F.struct(F.lit(name).alias("left_out"), weight.alias("weight")) for name, weight in kept.items()))))
    zone, paid = touches(zone_ids), F.col("congestion_surcharge") > 0
    tip = implied_tip_ratio(F.col("total_amount"), F.col("fare"), F.col("congestion_surcharge"))
    figures = rows.where("weight > 0").groupBy("left_out").agg(
        F.sum("weight").alias("trips"), F.sum(F.when(zone, F.col("weight"))).alias("zone_trips"),
        F.coalesce(F.sum(F.when(zone & paid, F.col("weight"))), F.lit(0)).alias("paid"),
        _mean(F.col("speed_mph")).alias("avg_speed"), _mean(F.col("fare")).alias("avg_fare"),
        (100 * _mean(tip)).alias("tip_pct"))
    names = processed.sparkSession.createDataFrame([(name,) for name in kept], "left_out string")
    return names.join(figures, "left_out", "left").select(
        "left_out", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "zone_trips")),
        percent(F.col("paid"), F.col("zone_trips")).alias("compliance_rate"), "avg_speed", "avg_fare", "tip_pct")
