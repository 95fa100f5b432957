"""Meter messages that belong together: refunds and their charges, trips charged again.

A charge has a positive total, a refund a negative one. Money is compared in
whole cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.functions.graph import smallest_reachable
from tripaudit.functions.timecols import microseconds

ROUTE = ["vendor_id", "pickup_loc", "dropoff_loc"]


def _cents(amount: str) -> Column:
    return F.round(F.col(amount) * 100).cast("long")


def refund_matches(messages: DataFrame) -> DataFrame:
    """Each refund with the charge it cancels: ``refund_id, charge_id, refunded``.

    Refunds choose in the order they were sent; each takes the latest earlier
    charge of the same vendor, route and amount that is still free, or none.
    So the free charges of an amount form a stack: a charge is put on top, a
    refund takes the top away. A message's place in the stack follows from
    running sums, and a refund cancels the message before it at its own place.

    The sums are taken within hours and carried from hour to hour, so even if
    a third of all messages name one route and amount, no task sees more of
    them than one hour's, or one row per hour. Messages without vendor or
    location fit each other like equal ones.
    """
    key, first = [*ROUTE, "cents"], Window.unboundedPreceding
    order = ["sent_at", "message_id"]
    sent = messages.where(F.col("total_amount") != 0).select(
        *(F.coalesce(c, F.lit(-1)).alias(c) for c in ROUTE), F.abs(_cents("total_amount")).alias("cents"),
        (F.col("total_amount") < 0).alias("refund"), *order,
        F.floor(microseconds(F.col("sent_at")) / F.lit(3.6e9)).alias("hour"))
    step = F.when(F.col("refund"), -1).otherwise(1)
    in_hour = Window.partitionBy(*key, "hour").orderBy(*order)
    sent = (sent.withColumn("height", F.sum(step).over(in_hour.rowsBetween(first, 0)))
            .withColumn("lowest", F.min("height").over(in_hour.rowsBetween(first, -1))))

    by_hour = Window.partitionBy(*key).orderBy("hour")
    before, after = by_hour.rowsBetween(first, -1), by_hour.rowsBetween(1, Window.unboundedFollowing)
    low = F.col("base") + F.col("low")
    hours = (sent.groupBy(*key, "hour").agg(F.sum(step).alias("change"), F.min("height").alias("low"))
             .withColumn("base", F.coalesce(F.sum("change").over(before), F.lit(0)))
             .select(*key, "hour", "base", F.least(F.lit(0), F.min(low).over(before)).alias("bottom"),
                     F.min(low).over(after).alias("ahead")))

    # A refund that finds the stack empty lowers its bottom and has place 0.
    height = F.col("base") + F.col("height")
    bottom = F.least("bottom", F.col("base") + F.col("lowest"))
    placed = sent.join(hours, [*key, "hour"]).select(
        *key, "hour", "refund", *order, (height - bottom + F.col("refund").cast("int")).alias("place"),
        (F.col("ahead") < height).alias("taken_later"))
    same_place = Window.partitionBy(*key, "hour", "place").orderBy(*order)
    placed = (placed.withColumn("charge_id", F.lag("message_id").over(same_place))
              .withColumn("last", F.lead("message_id").over(same_place).isNull()))

    open_refund = F.col("refund") & (F.col("place") > 0) & F.col("charge_id").isNull()
    open_charge = ~F.col("refund") & F.col("last") & F.coalesce("taken_later", F.lit(False))
    across = Window.partitionBy(*key, "place").orderBy(*order)
    later = (placed.where(open_refund | open_charge)
             .withColumn("charge_id", F.lag("message_id").over(across)).where("refund"))
    at_once = placed.where(F.col("refund") & ~open_refund).withColumn(
        "charge_id", F.when(F.col("place") > 0, F.col("charge_id")))
    return at_once.unionByName(later).select(
        F.col("message_id").alias("refund_id"), "charge_id", (F.col("cents") / 100).alias("refunded"))


def resent_trips(messages: DataFrame, seconds: int = 120, cents: int = 100) -> DataFrame:
    """Pairs of charges that look like one trip: ``first_id, second_id, fare_difference``.

    Same vendor and route, pickup and drop-off times at most ``seconds`` apart
    each, fares at most ``cents``. Charges are laid out in squares of pickup
    and drop-off time; each is compared with those in its own square and half
    of the squares around it, so every pair meets exactly once and a busy
    route is spread over as many squares as it has times.
    """
    times = [microseconds(F.col(c)) for c in ("pickup_time", "dropoff_time")]
    charges = messages.where((F.col("total_amount") > 0) & F.col("fare_amount").isNotNull()
                             & F.col("pickup_time").isNotNull() & F.col("dropoff_time").isNotNull()).select(
        *ROUTE, *(F.floor(t / F.lit(seconds * 1e6)).alias(c) for t, c in zip(times, "xy")),
        F.struct(F.col("message_id").alias("id"), times[0].alias("pickup"), times[1].alias("dropoff"),
                 _cents("fare_amount").alias("fare")).alias("m"))
    around = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                       for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    others = charges.select("*", F.inline(around)).select(
        *ROUTE, (F.col("x") - F.col("i")).alias("x"), (F.col("y") - F.col("j")).alias("y"),
        ((F.col("i") == 0) & (F.col("j") == 0)).alias("same_square"), F.col("m").alias("o"))

    def apart(field: str) -> Column:
        return F.abs(F.col("m")[field] - F.col("o")[field])

    fit = ((apart("pickup") <= seconds * 1_000_000) & (apart("dropoff") <= seconds * 1_000_000)
           & (apart("fare") <= cents) & (~F.col("same_square") | (F.col("m.id") < F.col("o.id"))))
    sign = F.when(F.col("m.id") < F.col("o.id"), 1).otherwise(-1)
    return charges.join(others, [*ROUTE, "x", "y"]).where(fit).select(
        F.least("m.id", "o.id").alias("first_id"), F.greatest("m.id", "o.id").alias("second_id"),
        (sign * (F.col("o.fare") - F.col("m.fare")) / 100).alias("fare_difference"))


def double_billing(messages: DataFrame, pairs: DataFrame, refunds: DataFrame) -> DataFrame:
    """Trips with two or more charges that no refund has cancelled.

    ``pairs`` (of ``resent_trips``) link charges into trips, also through
    cancelled ones; ``refunds`` come from ``refund_matches``. ``overbilled`` is
    what was charged beyond the version sent last.
    """
    linked = smallest_reachable(pairs.select(F.col("first_id").alias("a"), F.col("second_id").alias("b")))
    members = linked.union(linked.select("component_id", "component_id").distinct())
    cancelled = refunds.where("charge_id is not null").select(F.col("charge_id").alias("message_id"))
    charged = (messages.select("message_id", "sent_at", _cents("total_amount").alias("cents"))
               .join(members.withColumnRenamed("id", "message_id"), "message_id")
               .join(cancelled, "message_id", "left_anti"))
    last = F.max_by("cents", F.struct("sent_at", "message_id"))
    return (charged.groupBy(F.col("component_id").alias("trip_id"))
            .agg(F.count("*").alias("charges"), (F.sum("cents") / 100).alias("billed"),
                 ((F.sum("cents") - last) / 100).alias("overbilled"))
            .where("charges > 1"))
