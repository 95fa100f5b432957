"""How many trips are under way at each minute, by a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.functions.timecols import at_minute, next_full_minute

DAY = 1440


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Number of trips under way at each full minute that has any.

    A trip counts from the first full minute at or after its pickup until its
    drop-off; one without a drop-off time never does. Trips are first reduced
    to the change that each minute brings. The changes are summed within each
    day, on top of what the days before carry over, so no task sees more than
    one day's minutes, whatever the number or length of the trips. Only the
    list of days, a row each, is put in order as a whole.
    """
    start, end = next_full_minute(F.col("pickup_time")), next_full_minute(F.col("dropoff_time"))
    changes = (trips.select(start.alias("start"), end.alias("end")).where(F.col("end") > F.col("start"))
               .select(F.inline(F.array(F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
                                        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))))
               .groupBy("minute").agg(F.sum("change").alias("change"))
               .withColumn("day", F.floor(F.col("minute") / DAY)))
    in_order, in_day = Window.orderBy("day"), Window.partitionBy("day").orderBy("minute")
    days = (changes.groupBy("day").agg(F.sum("change").alias("total"), F.min("minute").alias("opening"))
            .select("day", (F.sum("total").over(in_order) - F.col("total")).alias("carried"),
                    F.lead("opening").over(in_order).alias("next_opening")))
    counts = (changes.join(days, "day")
              .select("minute", (F.col("carried") + F.sum("change").over(in_day)).alias("trips"),
                      F.coalesce(F.lead("minute").over(in_day), "next_opening").alias("until"))
              .where(F.col("trips") > 0))
    # The number holds until the next change; long stretches are cut so that no row unfolds into many days.
    last = F.col("until") - 1
    return (counts.select("trips", last.alias("last"), F.explode(F.sequence("minute", last, F.lit(DAY))).alias("m"))
            .select("trips", F.explode(F.sequence("m", F.least(F.col("m") + DAY - 1, "last"))).alias("m"))
            .select(at_minute(F.col("m")).alias("minute"), "trips"))
