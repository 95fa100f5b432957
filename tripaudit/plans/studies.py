"""Named studies on top of the audit: patterns of flagged trips, robustness, fares, chance and change."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripaudit.operators import bootstrap, breaks, drilldown, fares, sensitivity
from tripaudit.operators.fraud import clean
from tripaudit.operators.quality import count_copies
from tripaudit.operators.trends import period_trips
from tripaudit.params import DEFAULT
from tripaudit.plans.common import process, processed_target
from tripaudit.plans.trips_sql import TARGET_PROCESSED_CTES, ZONE_LIST_SQL
from tripaudit.sources.trips import normalize, read_fleet, scan_trips, union_fleets

_IN_ZONE = f"(pickup_loc IN ({ZONE_LIST_SQL}) OR dropoff_loc IN ({ZONE_LIST_SQL}))"


def drilldown_table(spark: SparkSession, root: str) -> DataFrame:
    """Flagged trips and compliance at every level of month, fleet, vendor and pickup location."""
    return drilldown.drilldown_table(processed_target(spark, root), DEFAULT.zone_ids)


DRILLDOWN_TABLE_SQL = f"""
WITH {TARGET_PROCESSED_CTES}
SELECT source_month, taxi_type, vendor_id, pickup_loc, grouping(source_month) = 1 AS all_months,
       grouping(taxi_type) = 1 AS all_fleets, grouping(vendor_id) = 1 AS all_vendors,
       grouping(pickup_loc) = 1 AS all_pickups, count(*) AS trips, count(*) FILTER (WHERE is_fraud = 1) AS flagged_trips,
       count(*) FILTER (WHERE is_fraud = 0 AND {_IN_ZONE}) AS zone_trips,
       count(*) FILTER (WHERE is_fraud = 0 AND {_IN_ZONE} AND congestion_surcharge > 0) AS compliant_trips,
       compliant_trips * 100.0::DOUBLE / NULLIF(zone_trips, 0) AS compliance_rate
FROM processed GROUP BY CUBE (source_month, taxi_type, vendor_id, pickup_loc) HAVING count(*) > 0"""


def flagged_trip_patterns(spark: SparkSession, root: str) -> DataFrame:
    """What flagged trips have in common, and how often trips like these are flagged."""
    trips = scan_trips(spark, root, years=[DEFAULT.target_year], fleets=DEFAULT.fleets, extra=["payment_type"])
    return drilldown.flagged_patterns(process(trips))


def audit_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """The audit's headline figures without repeated, refunded or misfiled records."""
    fleets = []
    for fleet in DEFAULT.fleets:
        raw = read_fleet(spark, root, fleet, years=[DEFAULT.target_year])
        fleets.append(normalize(count_copies(raw), fleet, extra=["copies"]))
    return sensitivity.audit_sensitivity(process(union_fleets(fleets)), DEFAULT.zone_ids)


def expected_fares(spark: SparkSession, root: str) -> DataFrame:
    """What each yellow trip of the latest month should have cost, learned from earlier months."""
    trips = scan_trips(spark, root, fleets=("yellow",), extra=["RatecodeID"])
    usable = clean(process(trips)).where("fare > 0").withColumnRenamed("RatecodeID", "rate_code")
    return fares.expected_fares(usable, DEFAULT.forecast_month)


def toll_effect_limits(spark: SparkSession, root: str) -> DataFrame:
    """The effects of the toll study with 95 % limits around them."""
    trips = process(scan_trips(spark, root, extra=["tip_amount"]))
    return bootstrap.toll_effect_limits(
        period_trips(trips, DEFAULT.period_years, DEFAULT.period_months), DEFAULT.zone_ids, DEFAULT.period_years,
        DEFAULT.fleets)


def demand_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which yellow demand at a pickup location shifted to a new level."""
    trips = scan_trips(spark, root, fleets=("yellow",))
    ends = trips.agg(F.min("source_month"), F.max("source_month")).first()
    if ends[0] is None:
        return spark.createDataFrame([], "pickup_loc long, break_date date, trips_before double, trips_after double")
    (year, month), (last_year, last_month) = (map(int, m.split("-")) for m in ends)
    on_file = clean(process(trips)).where(F.date_format("pickup_time", "yyyy-MM") == F.col("source_month"))
    return breaks.demand_breaks(on_file, date(year, month, 1),
                                date(last_year, last_month, monthrange(last_year, last_month)[1]))
