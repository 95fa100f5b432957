"""Border effect: drop-offs just outside the zone, year by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.timecols import in_months
from tripaudit.operators.fraud import clean
from tripaudit.params import BORDER_IDS


def border_trips(processed: DataFrame, border_ids: Sequence[int] = BORDER_IDS) -> DataFrame:
    """Clean trips whose drop-off is a border location; pickup does not matter."""
    return clean(processed).where(F.col("dropoff_loc").isin(sorted(set(border_ids))))


def border_stats(border: DataFrame) -> DataFrame:
    """Drop-offs per border location and calendar year of pickup."""
    return (border
            .groupBy("dropoff_loc", F.year("pickup_time").cast("bigint").alias("year"))
            .agg(F.count(F.lit(1)).alias("dropoff_count")))


def border_years_side_by_side(border: DataFrame, border_ids: Sequence[int] = BORDER_IDS,
                              years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """One row per border location with a count column per pickup year.

    Every location in ``border_ids`` gets a row, 0 where it has no trips.
    """
    years = list(years)
    counts = (border
              .where(in_months(F.col("pickup_time"), years, 1, 12))
              .groupBy("dropoff_loc")
              .agg(*[F.count(F.when(F.year("pickup_time") == y, 1)).alias(f"trips_{y}")
                     for y in years]))
    # Both join sides hold at most one row per border id (a short parameter
    # list), so the join is tiny whatever the trip volume.
    ids = border.sparkSession.createDataFrame([(int(i),) for i in sorted(set(border_ids))],
                                              "dropoff_loc bigint")
    return (ids.join(counts, "dropoff_loc", "left")
            .select("dropoff_loc",
                    *[F.coalesce(F.col(f"trips_{y}"), F.lit(0)).cast("bigint").alias(f"trips_{y}")
                      for y in years]))
