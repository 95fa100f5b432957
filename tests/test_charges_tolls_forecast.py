"""Speed outliers, charge checks, the toll study and the demand forecast."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from helpers import assert_same_as_sql, duck, rows_of
from tripaudit.operators import border as border_ops
from tripaudit.operators.demand import forecast_daily_demand
from tripaudit.operators.outliers import quartiles
from tripaudit.operators.zone import toll_effect
from tripaudit.params import DEFAULT
from tripaudit.plans import fraud, jobs, trends
from tripaudit.plans.common import processed_all
from tripaudit.plans.trips_sql import ALL_PROCESSED_CTES
from tripaudit.schemas import PROCESSED_COLUMNS


@pytest.mark.parametrize("query, sql", [
    (fraud.trip_speed_outliers_by_zone, fraud.TRIP_SPEED_OUTLIERS_BY_ZONE_SQL),
    (jobs.toll_impact_study, jobs.TOLL_IMPACT_STUDY_SQL),
    (jobs.verify_published_results, jobs.VERIFY_PUBLISHED_RESULTS_SQL),
])
def test_same_as_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same_as_sql(query(spark, odd), odd, sql)


def test_quartiles_of_small_and_tied_groups(spark):
    groups = {"one": [5.0], "tied": [1.0] * 9 + [7.0], "four": [4.0, 1.0, 3.0, 2.0], "close": [1.01, 1.02, 1.03, -2.5],
              None: [2.0, 1.0], "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    found = {r.s.g: (r.q1, r.q3) for r in quartiles(rows.selectExpr("struct(g) AS s", "v"), "s", "v", 0.1).collect()}
    assert found == {"one": (5.0, 5.0), "tied": (1.0, 1.0), "four": (1.0, 3.0), "close": (-2.5, 1.02), None: (1.0, 2.0)}


def test_toll_effect_by_hand(spark):
    # Trips made up for the test: the zone is location 4.
    rows = [("yellow", year, loc, speed, 10.0, tip) for year, loc, speed, tip, n in [
        (2024, 4, 8.0, 2.0, 4), (2025, 4, 10.0, 1.0, 2), (2024, 9, 20.0, None, 2), (2025, 9, 20.0, 3.0, 2)]
        for _ in range(n)]
    trips = spark.createDataFrame(
        [(f, datetime(y, 2, 1), loc, None, s, fare, tip) for f, y, loc, s, fare, tip in rows],
        "taxi_type string, pickup_time timestamp_ntz, pickup_loc long, dropoff_loc long, speed_mph double, "
        "fare double, tip_amount double")
    found = {(r[0], r[1]): tuple(r[2:]) for r in toll_effect(trips, [4], (2024, 2025), ["yellow", "green"]).collect()}
    assert len(found) == 8
    assert found["yellow", "trips"] == (4.0, 2.0, 2.0, 2.0, -50.0)
    assert found["yellow", "avg_speed"] == (8.0, 10.0, 20.0, 20.0, 25.0)
    assert found["yellow", "avg_tip"] == (2.0, 1.0, None, 3.0, None)
    assert found["green", "trips"] == (0.0, 0.0, 0.0, 0.0, None)
    assert found["green", "avg_fare"] == (None,) * 5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_months_weekday_mean(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = {(r.date, r.pickup_loc): (r.forecast_trips, r.actual_trips)
             for r in trends.forecast_daily_demand(spark, root).collect()}
    trips = duck(root).sql(f"WITH {ALL_PROCESSED_CTES} SELECT CAST(pickup_time AS DATE), pickup_loc, source_month "
                           "FROM clean WHERE taxi_type = 'yellow'").fetchall()
    days = [date(2025, 11, d) for d in range(1, 31)]
    october = [date(2025, 10, d) for d in range(1, 32)]
    actual = Counter((d, loc) for d, loc, month in trips if month == "2025-11")
    known = Counter((d, loc) for d, loc, month in trips if month < "2025-11")
    assert set(found) == {(d, loc) for d in days for loc in {loc for _, loc in known}}
    errors = [0.0, 0.0]
    for (day, loc), (forecast, happened) in found.items():
        assert happened == actual[day, loc] and forecast >= 0
        same = [known[d, loc] for d in october if d.weekday() == day.weekday()]
        errors[0] += (forecast - happened) ** 2
        errors[1] += (sum(same) / len(same) - happened) ** 2
    assert errors[0] < errors[1]


def test_forecast_reads_only_earlier_records(spark):
    # Trips made up for the test: two a day at one location, one single trip long ago at another.
    start = datetime(2025, 8, 1, 12)
    past = [(start + timedelta(days=i // 2), 7, "2025-10") for i in range(184)] + [(datetime(2024, 1, 1), 8, "2024-01")]
    schema = "pickup_time timestamp_ntz, pickup_loc long, source_month string"
    now = [(datetime(2025, 11, 3), 7, "2025-11")] * 50 + [(datetime(2025, 11, 3), 99, "2025-11")]

    def forecasts(rows):
        found = forecast_daily_demand(spark.createDataFrame(rows, schema), "2025-11").collect()
        return {(r.date.day, r.pickup_loc): round(r.forecast_trips, 9) for r in found}

    assert forecasts(past) == forecasts(past + now) == {(d, loc): v for d in range(1, 31) for loc, v in ((7, 2.0), (8, 0.0))}


def test_audit_compares_years_over_every_landed_file_and_the_imputed_month(spark, sf001, scratch):
    audited = jobs.run_audit(spark, sf001, scratch)
    trips = audited.select(*PROCESSED_COLUMNS).unionByName(
        processed_all(spark, sf001).where("source_month not like '2025-%'"))
    border = spark.read.parquet(f"{scratch}/border_stats.parquet")
    assert rows_of(border) == rows_of(border_ops.border_stats(border_ops.border_trips(trips, DEFAULT.border_ids)))
    assert rows_of(spark.read.parquet(f"{scratch}/compare_years.parquet")) == rows_of(trends.compare_years(spark, sf001))
