"""Checks on what has landed: repeated records, file profiles, missing months."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.params import DEFAULT, AuditParams
from tripaudit.schemas import CHARGE_PARTS, COLUMN_MAPS, TRIP_COLUMNS
from tripaudit.sources.trips import month_of_file, normalize

NEEDS_IMPUTATION = "needs_imputation"
NOT_RELEASED = "not_released"
HISTORICAL_MISSING = "historical_missing"

# Records that one task compares; with both steps of the count they take some 150 MB.
RECORDS_A_TASK = 250_000


def count_copies(records: DataFrame) -> DataFrame:
    """Each distinct record once, with its number of ``copies``. NULLs compare equal.

    Hardly any record has a copy, so a task holds nearly all that it counts.
    Records are therefore dealt out by their values before they are counted, to
    more tasks the more there are, so a task's memory doesn't grow with the
    table. Copies of one record meet in one task, which holds it once.
    """
    columns = records.columns
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, math.ceil(records.count() / RECORDS_A_TASK))
    return records.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Trip records in the common shape that occur more than once. NULLs compare equal."""
    return count_copies(trips.select(*TRIP_COLUMNS)).where(F.col("copies") > 1)


def file_quality_profile(raw: DataFrame, fleet: str) -> DataFrame:
    """Per landed file: rows, distinct rows, stray timestamps, NULLs, negatives.

    One shuffle brings identical records (over every landed column) together,
    the second only the counts of these by file.
    """
    by_target = {v: k for k, v in COLUMN_MAPS[fleet].items()}
    pickup, dropoff = F.col(by_target["pickup_time"]), F.col(by_target["dropoff_time"])
    cols = [c for c in raw.columns if not c.startswith("_")]
    groups = count_copies(raw.select(*cols))
    month = month_of_file(F.col("source_file"))
    n = F.col("copies")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return (groups
            .groupBy("source_file")
            .agg(F.sum(n).cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 rows_where(F.date_format(pickup, "yyyy-MM") != month).alias("stray_rows"),
                 rows_where(dropoff.isNull()).alias("null_dropoff"),
                 rows_where(F.col("congestion_surcharge").isNull()).alias("null_surcharge"),
                 rows_where(F.col("fare_amount") < 0).alias("negative_fare"))
            .select("source_file", F.lit(fleet).alias("taxi_type"),
                    month_of_file(F.col("source_file")).alias("source_month"),
                    "rows", "distinct_rows", "stray_rows", "null_dropoff", "null_surcharge",
                    "negative_fare"))


def expected_months(spark, params: AuditParams = DEFAULT) -> DataFrame:
    """Expected (taxi_type, source_month) pairs: fleets x target year + donors."""
    return spark.createDataFrame(
        [(f, m) for f in params.fleets for m in params.expected_months()],
        "taxi_type string, source_month string")


def missing_status(params: AuditParams = DEFAULT):
    """What the absence of a month means: impute it, wait for it, or note it."""
    month = F.col("source_month")
    return (F.when(month == params.impute_target, F.lit(NEEDS_IMPUTATION))
            .when(month.startswith(f"{params.target_year}-"), F.lit(NOT_RELEASED))
            .otherwise(F.lit(HISTORICAL_MISSING)))


def missing_trip_months(trips: DataFrame, params: AuditParams = DEFAULT) -> DataFrame:
    """Expected fleet-months with no landed record, labelled by status.

    Only the file-name month of each record is read; the present months are
    reduced to distinct pairs map-side before the (tiny) anti join.
    """
    present = trips.select("taxi_type", "source_month").distinct()
    grid = expected_months(trips.sparkSession, params)
    return (grid.join(present, ["taxi_type", "source_month"], "left_anti")
            .withColumn("status", missing_status(params)))


def unreconciled_charges(raw: DataFrame, fleet: str) -> DataFrame:
    """Landed records whose charged total is not the sum of its parts, to the cent.

    A NULL part counts as 0; a record without a total is passed over.
    """
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_PARTS[fleet]), F.lit(0.0))
    trips = normalize(raw.withColumn("parts", parts), fleet, extra=["parts"])
    return (trips
            .withColumn("parts_total", F.round("parts", 2))
            .withColumn("difference", F.round(F.col("total_amount") - F.col("parts"), 2))
            .where(F.col("difference") != 0)
            .select("taxi_type", "source_month", "vendor_id", "pickup_time", "pickup_loc",
                    "dropoff_loc", "total_amount", "parts_total", "difference"))
