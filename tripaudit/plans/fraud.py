"""Named fraud queries over the trip tables under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators import fraud as ops
from tripaudit.operators.outliers import speed_outliers
from tripaudit.plans.common import all_trips, processed_all, processed_target
from tripaudit.plans.trips_sql import ALL_PROCESSED_CTES, TARGET_PROCESSED_CTES, TRIP_COLS_SQL


def trip_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its duration in minutes and speed in mph."""
    return ops.with_metrics(all_trips(spark, root))


TRIP_METRICS_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM metrics"


def fraud_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the first fraud rule it breaks."""
    return processed_all(spark, root)


FRAUD_CLASSIFY_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM processed"


def suspicious_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips breaking at least one rule, without the flag columns."""
    return ops.suspicious_trips(ops.with_metrics(all_trips(spark, root)))


SUSPICIOUS_TRIPS_SQL = (f"WITH {ALL_PROCESSED_CTES} SELECT {TRIP_COLS_SQL}, duration_minutes, "
                        f"speed_mph FROM processed WHERE is_fraud = 1")


def fraud_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of flagged trips."""
    return ops.fraud_count(processed_all(spark, root))


FRAUD_COUNT_SQL = (f"WITH {ALL_PROCESSED_CTES} SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) "
                   f"AS BIGINT) AS flagged_trips FROM processed")


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips breaking no rule."""
    return ops.clean(processed_all(spark, root))


CLEAN_TRIPS_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM clean"


def flagged_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips breaking a rule, with the rule that fired."""
    return ops.flagged(processed_all(spark, root))


FLAGGED_TRIPS_SQL = f"WITH {ALL_PROCESSED_CTES} SELECT * FROM processed WHERE is_fraud = 1"


def fraud_reasons_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Flagged trips per published month, fleet and rule."""
    return ops.reasons_by_month(processed_all(spark, root))


FRAUD_REASONS_BY_MONTH_SQL = (
    f"WITH {ALL_PROCESSED_CTES} SELECT source_month, taxi_type, fraud_reason, "
    f"CAST(count(*) AS BIGINT) AS trip_count FROM processed WHERE is_fraud = 1 "
    f"GROUP BY ALL")


def fraud_rate_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Flagged share per fleet and meter vendor."""
    return ops.rate_by_vendor(processed_all(spark, root))


FRAUD_RATE_BY_VENDOR_SQL = (
    f"WITH {ALL_PROCESSED_CTES} SELECT taxi_type, vendor_id, CAST(count(*) AS BIGINT) AS trips, "
    f"CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS flagged, "
    f"CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) * 100.0 / count(*) AS flagged_pct "
    f"FROM processed GROUP BY ALL")


def trip_speed_outliers_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Clean target-year trips far faster or slower than usual for their pickup location and hour."""
    return speed_outliers(processed_target(spark, root))


TRIP_SPEED_OUTLIERS_BY_ZONE_SQL = f"""
WITH {TARGET_PROCESSED_CTES},
timed AS (SELECT *, CAST(hour(pickup_time) AS BIGINT) AS hour FROM clean WHERE speed_mph IS NOT NULL),
ranked AS (
  SELECT pickup_loc, hour, speed_mph, count(*) OVER (PARTITION BY pickup_loc, hour) AS size,
         count(*) OVER (PARTITION BY pickup_loc, hour ORDER BY speed_mph) AS upto
  FROM timed),
quartiles AS (
  SELECT pickup_loc, hour, min(speed_mph) FILTER (WHERE 4 * upto >= size) AS q1,
         min(speed_mph) FILTER (WHERE 4 * upto >= 3 * size) AS q3
  FROM ranked GROUP BY ALL),
limits AS (SELECT *, q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit FROM quartiles)
SELECT pickup_time, dropoff_time, t.pickup_loc, dropoff_loc, trip_distance, vendor_id, taxi_type,
       source_month, t.hour, speed_mph, low_limit, high_limit
FROM timed t JOIN limits l ON t.pickup_loc IS NOT DISTINCT FROM l.pickup_loc
  AND t.hour IS NOT DISTINCT FROM l.hour
WHERE speed_mph < low_limit OR speed_mph > high_limit"""
