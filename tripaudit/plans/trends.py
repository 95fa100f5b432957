"""Named volume, speed and tip queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators import demand
from tripaudit.operators import trends as ops
from tripaudit.operators.fraud import clean
from tripaudit.operators.zone import touches
from tripaudit.operators.zone import zone_trips as zone_of
from tripaudit.params import DEFAULT
from tripaudit.plans.common import process, processed_all, processed_target
from tripaudit.plans.trips_sql import (ALL_PROCESSED_CTES, TARGET_PROCESSED_CTES, ZONE_CTE,
                                       ZONE_LIST_SQL)
from tripaudit.sources.trips import scan_trips

_PERIOD_CTE = ("period AS (SELECT * FROM clean WHERE "
               "(pickup_time >= TIMESTAMP '2024-01-01' AND pickup_time < TIMESTAMP '2024-04-01') OR "
               "(pickup_time >= TIMESTAMP '2025-01-01' AND pickup_time < TIMESTAMP '2025-04-01'))")
_ALL_PERIOD = f"WITH {ALL_PROCESSED_CTES}, {_PERIOD_CTE}"
_VOLUME_SELECT = ("SELECT CAST(year(pickup_time) AS BIGINT) AS year, "
                  "CAST(month(pickup_time) AS BIGINT) AS month, taxi_type, "
                  "CAST(count(*) AS BIGINT) AS trip_count")


def _period(spark: SparkSession, root: str) -> DataFrame:
    return ops.period_trips(processed_all(spark, root), DEFAULT.period_years, DEFAULT.period_months)


def period_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of every file picked up in the first quarter of 2024 or 2025."""
    return _period(spark, root)


PERIOD_TRIPS_SQL = f"{_ALL_PERIOD} SELECT * FROM period"


def yearly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """First-quarter trip counts by year, month and fleet, city-wide."""
    return ops.volume_by_month(_period(spark, root))


YEARLY_COMPARISON_SQL = f"{_ALL_PERIOD} {_VOLUME_SELECT} FROM period GROUP BY ALL"


def zone_yearly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """First-quarter zone trip counts by year, month and fleet."""
    return ops.volume_by_month(_period(spark, root).where(touches(DEFAULT.zone_ids)))


ZONE_YEARLY_COMPARISON_SQL = (
    f"{_ALL_PERIOD} {_VOLUME_SELECT} FROM period WHERE pickup_loc IN ({ZONE_LIST_SQL}) "
    f"OR dropoff_loc IN ({ZONE_LIST_SQL}) GROUP BY ALL")


def compare_years(spark: SparkSession, root: str) -> DataFrame:
    """First-quarter counts of 2024 and 2025 side by side per month and fleet."""
    first, last = DEFAULT.period_months
    return ops.compare_years(ops.volume_by_month(_period(spark, root)), (2024, 2025),
                             list(range(first, last + 1)), DEFAULT.fleets)


COMPARE_YEARS_SQL = (
    f"{_ALL_PERIOD}, vol AS ({_VOLUME_SELECT} FROM period GROUP BY ALL), "
    f"grid AS (SELECT m::BIGINT AS month, t AS taxi_type FROM unnest([1, 2, 3]) AS a(m), "
    f"unnest(['yellow', 'green']) AS b(t)), "
    f"side AS (SELECT g.month, g.taxi_type, "
    f"CAST(coalesce(sum(v.trip_count) FILTER (WHERE v.year = 2024), 0) AS BIGINT) AS trips_2024, "
    f"CAST(coalesce(sum(v.trip_count) FILTER (WHERE v.year = 2025), 0) AS BIGINT) AS trips_2025 "
    f"FROM grid g LEFT JOIN vol v ON v.month = g.month AND v.taxi_type = g.taxi_type "
    f"GROUP BY g.month, g.taxi_type) "
    f"SELECT month, taxi_type, trips_2024, trips_2025, "
    f"CASE WHEN trips_2024 = 0 THEN NULL ELSE "
    f"CAST(trips_2025 - trips_2024 AS DOUBLE) * 100.0 / trips_2024 END AS change_pct FROM side")


_HEATMAP_SELECT = ("SELECT CAST(dayofweek(pickup_time) AS BIGINT) AS dow, "
                   "CAST(hour(pickup_time) AS BIGINT) AS hour, avg(speed_mph) AS avg_speed")


def velocity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed by weekday and hour over clean target-year trips."""
    return ops.velocity_heatmap(clean(processed_target(spark, root)))


VELOCITY_HEATMAP_SQL = f"WITH {TARGET_PROCESSED_CTES} {_HEATMAP_SELECT} FROM clean GROUP BY ALL"


def velocity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The speed heatmap with one column per hour."""
    return ops.velocity_matrix(velocity_heatmap(spark, root))


VELOCITY_MATRIX_SQL = (
    f"WITH {TARGET_PROCESSED_CTES}, hm AS ({_HEATMAP_SELECT} FROM clean GROUP BY ALL) "
    "SELECT dow, " + ", ".join(f"max(avg_speed) FILTER (WHERE hour = {h}) AS h{h:02d}"
                               for h in range(24)) + " FROM hm GROUP BY dow")


def zone_velocity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed by weekday and hour over zone trips."""
    return ops.velocity_heatmap(zone_of(processed_target(spark, root), DEFAULT.zone_ids))


ZONE_VELOCITY_HEATMAP_SQL = f"WITH {TARGET_PROCESSED_CTES}, {ZONE_CTE} {_HEATMAP_SELECT} FROM zone GROUP BY ALL"

_TIP_RATIO_EXPR = ("CASE WHEN total_amount > 0 THEN "
                   "(total_amount - fare - congestion_surcharge) / NULLIF(fare, 0) ELSE 0.0::DOUBLE END")


def tip_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Implied tip ratio of each clean target-year trip."""
    return ops.tip_ratio(clean(processed_target(spark, root)))


TIP_RATIO_SQL = (f"WITH {TARGET_PROCESSED_CTES} SELECT pickup_time, taxi_type, fare, total_amount, "
                 f"congestion_surcharge, {_TIP_RATIO_EXPR} AS tip_ratio FROM clean")


def tip_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean surcharge, fare and implied tip percentage."""
    return ops.tip_stats(ops.tip_ratio(clean(processed_target(spark, root))))


TIP_STATS_SQL = (f"WITH {TARGET_PROCESSED_CTES} SELECT CAST(month(pickup_time) AS BIGINT) AS month, "
                 f"avg(congestion_surcharge) AS avg_surcharge, avg(fare) AS avg_fare, "
                 f"avg({_TIP_RATIO_EXPR}) * 100 AS tip_pct FROM clean GROUP BY ALL")


def tip_stats_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean surcharge, fare and implied tip by year, month and fleet, every file."""
    return ops.tip_stats_by_year(ops.tip_ratio(clean(processed_all(spark, root))))


TIP_STATS_BY_YEAR_SQL = (
    f"WITH {ALL_PROCESSED_CTES} SELECT CAST(year(pickup_time) AS BIGINT) AS year, "
    f"CAST(month(pickup_time) AS BIGINT) AS month, taxi_type, CAST(count(*) AS BIGINT) AS trips, "
    f"avg(congestion_surcharge) AS avg_surcharge, avg(fare) AS avg_fare, "
    f"avg({_TIP_RATIO_EXPR}) * 100 AS tip_pct FROM clean GROUP BY ALL")


def forecast_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each location's daily yellow trips in the latest month, beside what happened."""
    return demand.forecast_daily_demand(
        clean(process(scan_trips(spark, root, fleets=["yellow"]))), DEFAULT.forecast_month)
