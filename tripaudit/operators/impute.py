"""Missing-month imputation: stand-in rows sampled from donor months.

A missing month is rebuilt from earlier months of the same calendar month:
each donor row is kept with the donor's rate and moved forward by whole
years. Imputed rows are marked, and the landed files are never written to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.functions.sampling import sample_fraction
from tripaudit.functions.timecols import add_years
from tripaudit.params import DEFAULT, AuditParams


def shift_years(trips: DataFrame, years: int, new_month: str | None = None) -> DataFrame:
    """Move both timestamps forward by ``years`` calendar years.

    Month, day and time of day stay; 29 February becomes the 28th; NULL stays
    NULL. ``new_month`` replaces ``source_month``. Column order is kept.
    """
    out = (trips
           .withColumn("pickup_time", add_years(F.col("pickup_time"), years))
           .withColumn("dropoff_time", add_years(F.col("dropoff_time"), years)))
    if new_month is not None:
        out = out.withColumn("source_month", F.lit(new_month))
    return out


def fleets_needing_imputation(trips: DataFrame, params: AuditParams = DEFAULT) -> DataFrame:
    """Imputed fleets whose target month is absent and every donor present.

    One row per qualifying fleet: at most ``len(params.impute_fleets)`` rows.
    """
    target, donors = params.impute_target, params.donor_months
    month = F.col("source_month")
    relevant = trips.where(F.col("taxi_type").isin(list(params.impute_fleets))
                           & month.isin([target, *donors]))
    present = relevant.groupBy("taxi_type").agg(
        F.max(month == target).alias("_has_target"),
        *[F.max(month == d).alias(f"_has_{i}") for i, d in enumerate(donors)])
    ready = reduce(lambda a, b: a & b, [F.col(f"_has_{i}") for i in range(len(donors))],
                   ~F.col("_has_target"))
    return present.where(ready).select("taxi_type")


def impute_month(trips: DataFrame, params: AuditParams = DEFAULT, key: str | None = None) -> DataFrame:
    """Imputed rows of the target month, marked ``is_imputed``.

    Empty when the target month already has rows or a donor month has none
    (checked per fleet). Each donor is sampled independently with its own
    seed; ``key`` makes the sample reproducible regardless of partitioning
    (see ``sample_fraction``).
    """
    target_year = int(params.impute_target[:4])
    fleets = list(params.impute_fleets)
    parts = []
    for i, (donor, rate) in enumerate(params.impute_donors):
        rows = trips.where(F.col("taxi_type").isin(fleets) & (F.col("source_month") == donor))
        rows = sample_fraction(rows, rate, params.impute_seed + i, key)
        parts.append(shift_years(rows, target_year - int(donor[:4]), params.impute_target))
    donors = reduce(lambda a, b: a.unionByName(b), parts)
    # The qualifying-fleet side is bounded by the number of imputed fleets,
    # so the semi join broadcasts it and never shuffles the donor rows.
    ready = F.broadcast(fleets_needing_imputation(trips, params))
    out = donors.join(ready, "taxi_type", "left_semi").withColumn("is_imputed", F.lit(True))
    return out.select(*[c for c in trips.columns if c != key], "is_imputed")
