"""Reference SQL (DuckDB dialect) for the trip tables in their common shape.

Queries' own reference SQL is built from these common table expressions.
The SQL runs over views named after the input tables (``yellow_trips``,
``green_trips``, ``weather_payloads``, ``listing_pages``) and states what the
Spark plans must return; tests compare the two.
"""

from __future__ import annotations

# Both fleets, every file, in the common shape.
ALL_TRIPS_SQL = r"""
SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
       CAST(PULocationID AS BIGINT) AS pickup_loc, CAST(DOLocationID AS BIGINT) AS dropoff_loc,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       CAST(VendorID AS BIGINT) AS vendor_id, 'yellow' AS taxi_type,
       NULLIF(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1), '') AS source_month
FROM yellow_trips
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       CAST(trip_distance AS DOUBLE), CAST(fare_amount AS DOUBLE),
       CAST(total_amount AS DOUBLE), CAST(congestion_surcharge AS DOUBLE),
       CAST(VendorID AS BIGINT), 'green',
       NULLIF(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1), '')
FROM green_trips
"""

TRIP_COLS_SQL = ("pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, "
                 "total_amount, congestion_surcharge, vendor_id, taxi_type, source_month")

# Trips with metrics and the ordered fraud rules, given a CTE named trips.
_PROCESSED_CTES = f"""
secs AS (
  SELECT *, CAST(epoch_us(dropoff_time) - epoch_us(pickup_time) AS DOUBLE) / 1e6 AS _secs
  FROM trips),
metrics AS (
  SELECT {TRIP_COLS_SQL},
         _secs / 60.0::DOUBLE AS duration_minutes,
         CASE WHEN _secs = 0 THEN CASE WHEN trip_distance IS NOT NULL THEN 0.0::DOUBLE END
              ELSE trip_distance / (_secs / 3600.0::DOUBLE) END AS speed_mph
  FROM secs),
reasons AS (
  SELECT *,
         CASE WHEN speed_mph > 65 THEN 'Impossible Speed'
              WHEN duration_minutes < 1 THEN 'Short Duration'
              WHEN trip_distance = 0 AND fare > 0 THEN 'Stationary Ride'
              WHEN fare > 1000 THEN 'High Fare' END AS fraud_reason
  FROM metrics),
processed AS (
  SELECT {TRIP_COLS_SQL}, duration_minutes, speed_mph,
         CAST(CASE WHEN fraud_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_fraud,
         fraud_reason
  FROM reasons),
clean AS (SELECT * FROM processed WHERE is_fraud = 0)
"""

# CTEs trips, metrics, processed and clean over every file.
ALL_PROCESSED_CTES = f"trips AS ({ALL_TRIPS_SQL}),{_PROCESSED_CTES}"

# The same over the target year's files (2025) only.
TARGET_PROCESSED_CTES = (
    f"trips AS (SELECT * FROM ({ALL_TRIPS_SQL}) WHERE substr(source_month, 1, 4) = '2025'),"
    f"{_PROCESSED_CTES}")

# Zone ids, as a SQL list.
ZONE_LIST_SQL = ("4, 24, 79, 107, 113, 114, 137, 140, 141, 142, 143, 144, 148, 151, 161, 162, 163, "
                 "164, 170, 186, 229, 230, 231, 233, 236, 237, 238, 239, 246, 249, 261, 262, 263")

# Clean target-year zone trips, given the target-year CTEs.
ZONE_CTE = (f"zone AS (SELECT * FROM clean WHERE pickup_loc IN ({ZONE_LIST_SQL}) "
            f"OR dropoff_loc IN ({ZONE_LIST_SQL}))")
