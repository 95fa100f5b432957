"""Flagged trips at every level of detail, and what they have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.money import percent
from tripaudit.operators.zone import touches
from tripaudit.params import ZONE_IDS

#: Columns to drill down by, with the flag that says a row covers all their values.
LEVELS = {"source_month": "all_months", "taxi_type": "all_fleets", "vendor_id": "all_vendors",
          "pickup_loc": "all_pickups"}
TRAITS = ("fraud_reason", "taxi_type", "vendor_id", "payment_type", "pickup_loc", "dropoff_loc", "hour")


def drilldown_table(processed: DataFrame, zone_ids: Sequence[int] = ZONE_IDS) -> DataFrame:
    """Flagged trips and surcharge compliance for every choice of ``LEVELS``.

    Trips are counted once at the finest level; all others add these counts
    up. A flag tells a total from trips whose value is unknown.
    """
    zone = (F.col("is_fraud") == 0) & touches(zone_ids)
    counts = {"trips": F.lit(1), "flagged_trips": F.when(F.col("is_fraud") == 1, 1), "zone_trips": F.when(zone, 1),
              "compliant_trips": F.when(zone & (F.col("congestion_surcharge") > 0), 1)}
    finest = processed.groupBy(*LEVELS).agg(*(F.count(c).alias(n) for n, c in counts.items()))
    return (finest.cube(*LEVELS)
            .agg(*((F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()),
                 *(F.sum(n).alias(n) for n in counts))
            .select(*LEVELS, *LEVELS.values(), *counts,
                    percent(F.col("compliant_trips"), F.col("zone_trips")).alias("compliance_rate")))


def _patterns(trips: DataFrame, traits: Sequence[str], count: str) -> DataFrame:
    """How many trips show each combination of values; ``trips`` has the count ``n`` of equal ones."""
    held = [(F.grouping(t) == 1) | F.col(t).isNotNull() for t in traits]
    complete = held[0]
    for test in held[1:]:
        complete &= test
    return (trips.cube(*traits).agg(F.sum("n").alias(count), complete.alias("complete"))
            .where("complete").drop("complete"))


def flagged_patterns(processed: DataFrame, least_percent: int = 2) -> DataFrame:
    """Every combination of traits that ``least_percent`` of the flagged trips share.

    A combination can't be more frequent than its rarest value. So values are
    counted first, and those too rare alone are blanked out; there are at most
    ``100 / least_percent`` others of each trait, which leaves few different
    trips to combine, however many there are. The result is as bounded, and
    small enough to be sent to the tasks that count its patterns among all trips.
    """
    trips = processed.withColumn("hour", F.hour("pickup_time").cast("bigint"))
    flagged = trips.where("is_fraud = 1").groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    values = flagged.select("n", F.inline(F.array(*(
        F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS))))
    counts = values.groupBy("trait", "value").agg(F.sum("n").alias("n"))
    total = F.sum(F.when(F.col("trait") == TRAITS[0], F.col("n")))
    # One row: the number of flagged trips and the short lists of frequent values.
    row = counts.agg(total.alias("total")).first()
    least = least_percent * (row["total"] or 0)
    frequent: dict[str, list[str]] = {t: [] for t in TRAITS}
    for r in counts.where((100 * F.col("n") >= least) & F.col("value").isNotNull()).collect():
        frequent[r["trait"]].append(r["value"])

    def blanked(rows: DataFrame, traits: Sequence[str]) -> DataFrame:
        return rows.select("n", *(F.when(F.col(t).cast("string").isin(frequent[t]), F.col(t)).alias(t)
                                  for t in traits)).groupBy(*traits).agg(F.sum("n").alias("n"))

    shown = _patterns(blanked(flagged, TRAITS), TRAITS, "flagged_trips").where(
        (100 * F.col("flagged_trips") >= least) & F.coalesce(*(F.col(t).cast("string") for t in TRAITS)).isNotNull())
    open_traits = TRAITS[1:]
    everything = blanked(trips.groupBy(*open_traits).agg(F.count(F.lit(1)).alias("n")), open_traits)
    similar = _patterns(everything, open_traits, "similar_trips")
    key = F.struct(*open_traits)
    return (shown.withColumn("key", key).join(similar.select(key.alias("key"), "similar_trips"), "key")
            .select(*TRAITS, "flagged_trips", "similar_trips",
                    percent(F.col("flagged_trips"), F.col("similar_trips")).alias("flag_rate")))
