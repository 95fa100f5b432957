"""Named zone-compliance and border queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators import border as border_ops
from tripaudit.operators import occupancy
from tripaudit.operators import zone as ops
from tripaudit.params import DEFAULT
from tripaudit.plans.common import process, processed_all, processed_target
from tripaudit.sources.trips import scan_trips
from tripaudit.plans.trips_sql import (ALL_PROCESSED_CTES, TARGET_PROCESSED_CTES, ZONE_CTE,
                                       ZONE_LIST_SQL)

_TARGET_ZONE = f"WITH {TARGET_PROCESSED_CTES}, {ZONE_CTE}"


def _zone(spark: SparkSession, root: str) -> DataFrame:
    return ops.zone_trips(processed_target(spark, root), DEFAULT.zone_ids)


def zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean target-year trips starting or ending in the zone."""
    return _zone(spark, root)


ZONE_TRIPS_SQL = f"{_TARGET_ZONE} SELECT * FROM zone"


def unpaid_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Zone trips without a positive surcharge."""
    return ops.unpaid(_zone(spark, root))


UNPAID_ZONE_TRIPS_SQL = f"{_TARGET_ZONE} SELECT * FROM zone WHERE congestion_surcharge <= 0"


def leakage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Share of zone trips that paid the surcharge."""
    return ops.leakage_stats(_zone(spark, root))


LEAKAGE_STATS_SQL = (
    f"{_TARGET_ZONE} SELECT CAST(count(*) AS BIGINT) AS total_zone_trips, "
    f"CAST(sum(CASE WHEN congestion_surcharge > 0 THEN 1 ELSE 0 END) AS BIGINT) AS compliant_trips, "
    f"CAST(sum(CASE WHEN congestion_surcharge > 0 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 "
    f"/ NULLIF(count(*), 0) AS compliance_rate FROM zone")


def missing_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid zone trips per pickup location."""
    return ops.missing_by_pickup(_zone(spark, root))


MISSING_BY_PICKUP_SQL = (f"{_TARGET_ZONE} SELECT pickup_loc, CAST(count(*) AS BIGINT) AS missing_count "
                         f"FROM zone WHERE congestion_surcharge <= 0 GROUP BY pickup_loc")


def top_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    """The three pickup locations with most unpaid zone trips."""
    return ops.top_missing_locations(ops.missing_by_pickup(_zone(spark, root)), DEFAULT.top_k)


TOP_MISSING_LOCATIONS_SQL = (
    f"{_TARGET_ZONE} SELECT pickup_loc, CAST(count(*) AS BIGINT) AS missing_count "
    f"FROM zone WHERE congestion_surcharge <= 0 GROUP BY pickup_loc "
    f"ORDER BY missing_count DESC, pickup_loc ASC LIMIT 3")


def compliance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Zone compliance per published month and fleet."""
    return ops.compliance_by_month(_zone(spark, root))


COMPLIANCE_BY_MONTH_SQL = (
    f"{_TARGET_ZONE} SELECT source_month, taxi_type, CAST(count(*) AS BIGINT) AS total_zone_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS compliant_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge <= 0) AS BIGINT) AS unpaid_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge IS NULL) AS BIGINT) AS null_surcharge_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) * 100.0 / count(*) "
    f"AS compliance_rate FROM zone GROUP BY ALL")


def compliance_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Zone compliance per fleet and meter vendor."""
    return ops.compliance_by_vendor(_zone(spark, root))


COMPLIANCE_BY_VENDOR_SQL = (
    f"{_TARGET_ZONE} SELECT taxi_type, vendor_id, CAST(count(*) AS BIGINT) AS total_zone_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS compliant_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge <= 0) AS BIGINT) AS unpaid_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) * 100.0 / count(*) "
    f"AS compliance_rate FROM zone GROUP BY ALL")


def _border(spark: SparkSession, root: str) -> DataFrame:
    return border_ops.border_trips(processed_all(spark, root), DEFAULT.border_ids)


_ALL_BORDER = f"WITH {ALL_PROCESSED_CTES}, border AS (SELECT * FROM clean WHERE dropoff_loc IN (142, 143, 238, 239))"


def border_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of every file ending at a border location."""
    return _border(spark, root)


BORDER_TRIPS_SQL = f"{_ALL_BORDER} SELECT * FROM border"


def border_stats(spark: SparkSession, root: str) -> DataFrame:
    """Border drop-offs per location and pickup year."""
    return border_ops.border_stats(_border(spark, root))


BORDER_STATS_SQL = (f"{_ALL_BORDER} SELECT dropoff_loc, CAST(year(pickup_time) AS BIGINT) AS year, "
                    f"CAST(count(*) AS BIGINT) AS dropoff_count FROM border GROUP BY ALL")


def border_years_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Border drop-offs of 2024 and 2025 side by side per location."""
    return border_ops.border_years_side_by_side(_border(spark, root), DEFAULT.border_ids, (2024, 2025))


BORDER_YEARS_SIDE_BY_SIDE_SQL = (
    f"{_ALL_BORDER} SELECT ids.dropoff_loc, "
    f"CAST(count(b.dropoff_loc) FILTER (WHERE year(b.pickup_time) = 2024) AS BIGINT) AS trips_2024, "
    f"CAST(count(b.dropoff_loc) FILTER (WHERE year(b.pickup_time) = 2025) AS BIGINT) AS trips_2025 "
    f"FROM (SELECT unnest([142, 143, 238, 239])::BIGINT AS dropoff_loc) ids "
    f"LEFT JOIN border b ON b.dropoff_loc = ids.dropoff_loc GROUP BY ids.dropoff_loc")


def zone_toll_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean target-year zone trips charged the zone toll, by month and fleet.

    The toll is its own landed column (``cbd_congestion_fee``), separate from
    the older congestion surcharge the other compliance queries read.
    """
    trips = scan_trips(spark, root, years=[DEFAULT.target_year], extra=("cbd_congestion_fee",))
    return ops.toll_compliance(ops.zone_trips(process(trips), DEFAULT.zone_ids))


ZONE_TOLL_COMPLIANCE_SQL = (
    "WITH fees AS ("
    "SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_time, "
    "tpep_dropoff_datetime AS dropoff_time, trip_distance, fare_amount AS fare, "
    "CAST(PULocationID AS BIGINT) AS pickup_loc, CAST(DOLocationID AS BIGINT) AS dropoff_loc, "
    "cbd_congestion_fee, regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS source_month "
    "FROM yellow_trips UNION ALL "
    "SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_amount, "
    "CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), cbd_congestion_fee, "
    "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) FROM green_trips), "
    "m AS (SELECT *, CAST(epoch_us(dropoff_time) - epoch_us(pickup_time) AS DOUBLE) / 1e6 AS s "
    "FROM fees WHERE source_month LIKE '2025-%'), "
    "c AS (SELECT * FROM m WHERE NOT coalesce("
    "(CASE WHEN s = 0 THEN CASE WHEN trip_distance IS NOT NULL THEN 0.0 END "
    "ELSE trip_distance / (s / 3600.0) END) > 65 "
    "OR s / 60.0 < 1 OR (trip_distance = 0 AND fare > 0) OR fare > 1000, false) "
    f"AND (pickup_loc IN ({ZONE_LIST_SQL}) OR dropoff_loc IN ({ZONE_LIST_SQL}))) "
    "SELECT source_month, taxi_type, CAST(count(*) AS BIGINT) AS total_zone_trips, "
    "CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS toll_charged, "
    "CAST(count(*) FILTER (WHERE cbd_congestion_fee <= 0) AS BIGINT) AS toll_not_charged, "
    "CAST(count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS BIGINT) AS toll_missing, "
    "CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS DOUBLE) * 100.0 / count(*) AS toll_rate "
    "FROM c GROUP BY ALL")


def surcharge_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Compliance of every pickup and drop-off pair touching the zone, to find where it is skipped."""
    return ops.compliance_by(_zone(spark, root), ["pickup_loc", "dropoff_loc"], with_null_count=False)


SURCHARGE_BY_ROUTE_SQL = (
    f"{_TARGET_ZONE} SELECT pickup_loc, dropoff_loc, CAST(count(*) AS BIGINT) AS total_zone_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS compliant_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge <= 0) AS BIGINT) AS unpaid_trips, "
    f"CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) * 100.0 / count(*) "
    f"AS compliance_rate FROM zone GROUP BY ALL")


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Trips under way in the zone at every minute, to see how full its streets are."""
    return occupancy.trips_under_way(zone_trips(spark, root))


TRIPS_UNDER_WAY_SQL = f"""
WITH {TARGET_PROCESSED_CTES}, {ZONE_CTE},
minutes AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 minute, pickup_time), dropoff_time, INTERVAL 1 minute)) AS minute,
         pickup_time, dropoff_time FROM zone WHERE dropoff_time > pickup_time)
SELECT minute, CAST(count(*) AS BIGINT) AS trips FROM minutes
WHERE pickup_time <= minute AND minute < dropoff_time GROUP BY minute"""
