"""Trip metrics and the ordered fraud rules.

A rule is a ``(reason, Column)`` pair; rules are tested in order and the
first that holds names the trip's reason. A rule whose test is NULL (a trip
without a drop-off time, say) does not hold, so such trips stay clean: clean
is "no rule fired", never "NOT (any rule)".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.money import percent
from tripaudit.functions.timecols import elapsed_seconds
from tripaudit.params import (DEFAULT, HIGH_FARE, IMPOSSIBLE_SPEED, SHORT_DURATION,
                              STATIONARY_RIDE, AuditParams)

Rule = tuple[str, Column]


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` and ``speed_mph``.

    Speed is distance over elapsed hours, 0 when elapsed time is exactly 0
    (and the distance known), negative when time runs backwards; each is
    NULL when an operand is NULL.
    """
    secs = F.col("_secs")
    dist = F.col("trip_distance")
    return (trips
            .withColumn("_secs", elapsed_seconds(F.col("pickup_time"), F.col("dropoff_time")))
            .withColumn("duration_minutes", secs / F.lit(60.0))
            .withColumn("speed_mph",
                        F.when(secs == 0, F.when(dist.isNotNull(), F.lit(0.0)))
                        .otherwise(dist / (secs / F.lit(3600.0))))
            .drop("_secs"))


def fraud_rules(params: AuditParams = DEFAULT) -> list[Rule]:
    """The four rules in test order; every limit is strict."""
    return [
        (IMPOSSIBLE_SPEED, F.col("speed_mph") > F.lit(float(params.max_speed_mph))),
        (SHORT_DURATION, F.col("duration_minutes") < F.lit(float(params.min_duration_minutes))),
        (STATIONARY_RIDE, (F.col("trip_distance") == 0) & (F.col("fare") > 0)),
        (HIGH_FARE, F.col("fare") > F.lit(float(params.max_fare))),
    ]


def first_reason(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that holds, NULL when none does."""
    expr = None
    for reason, test in rules:
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def classify(metrics: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``is_fraud`` (0/1 int) and ``fraud_reason`` to trips with metrics."""
    rules = fraud_rules() if rules is None else rules
    return (metrics
            .withColumn("fraud_reason", first_reason(rules))
            .withColumn("is_fraud", F.col("fraud_reason").isNotNull().cast("int"))
            .select(*[c for c in metrics.columns], "is_fraud", "fraud_reason"))


def suspicious_trips(metrics: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Trips for which any rule holds, with the metric columns only."""
    rules = fraud_rules() if rules is None else rules
    return metrics.where(first_reason(rules).isNotNull())


def clean(processed: DataFrame) -> DataFrame:
    """Trips that break no rule; every analysis starts from these."""
    return processed.where(F.col("is_fraud") == 0)


def flagged(processed: DataFrame) -> DataFrame:
    """Trips that break a rule, with the rule that fired."""
    return processed.where(F.col("is_fraud") == 1)


def fraud_count(processed: DataFrame) -> DataFrame:
    """One row: number of flagged trips, repeats counted, 0 when none."""
    return processed.agg(F.count(F.when(F.col("is_fraud") == 1, 1)).alias("flagged_trips"))


def reasons_by_month(processed: DataFrame) -> DataFrame:
    """Flagged trips per published month, fleet and rule."""
    return (flagged(processed)
            .groupBy("source_month", "taxi_type", "fraud_reason")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def rate_by_vendor(processed: DataFrame) -> DataFrame:
    """Share of each fleet's meter vendors' trips that break a rule."""
    return (processed
            .groupBy("taxi_type", "vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(F.col("is_fraud") == 1, 1)).alias("flagged"))
            .withColumn("flagged_pct", percent(F.col("flagged"), F.col("trips"))))
