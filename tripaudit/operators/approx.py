"""Approximate summaries: quantiles, distinct routes and heavy pickup spots.

Quantiles use Spark's mergeable Greenwald-Khanna sketch (``percentile_approx``)
and distinct counts HyperLogLog++; both aggregate partially on each split, so
a hot group never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: a rank error of at most 1/1000 of a group's rows, well
# inside the 1% the summaries promise.
QUANTILE_ACCURACY = 1000
# Relative standard deviation for distinct counts: 5% is five standard errors.
DISTINCT_RSD = 0.01


def quantiles_by(trips: DataFrame, value: str, keys: list, probs: list[float],
                 names: list[str]) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group; NULLs skipped."""
    q = F.percentile_approx(F.col(value), probs, QUANTILE_ACCURACY)
    out = (trips.where(F.col(value).isNotNull())
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")))
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Approximate number of distinct pickup-drop-off pairs per month and fleet."""
    pair = F.struct("pickup_loc", "dropoff_loc")
    return (trips.where(F.col("pickup_loc").isNotNull() & F.col("dropoff_loc").isNotNull())
            .groupBy("source_month", "taxi_type")
            .agg(F.approx_count_distinct(pair, DISTINCT_RSD).alias("routes")))


def pickup_heavy_hitters(trips: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Pickup locations holding at least ``min_share`` of a month's trips.

    Location ids form a small closed domain (a few hundred zones), so exact
    counts per (month, location) are cheaper than a frequency sketch: the
    partial aggregate leaves at most one row per location and month on each
    split, and the month totals come from that small result. Counts are
    therefore exact; the default share sits between the 4% a location must
    exceed to be worth reporting and the 5% that must always be reported.
    """
    per_loc = trips.groupBy("source_month", "pickup_loc").agg(F.count(F.lit(1)).alias("est_count"))
    month_total = F.sum("est_count").over(Window.partitionBy("source_month"))
    return (per_loc.withColumn("_total", month_total)
            .where(F.col("pickup_loc").isNotNull()
                   & (F.col("est_count") >= F.col("_total") * F.lit(min_share)))
            .select("source_month", "pickup_loc", "est_count"))
