"""Hand-made trips that pin down every rule boundary and NULL case."""

from datetime import date, datetime, timedelta

import pytest

from tripaudit.operators import border, demand, fraud, trends, zone
from tripaudit.schemas import TRIP

# Trips made up for the test.
# id, fleet, pickup, seconds to drop-off (None: no drop-off), pickup loc,
# drop-off loc, miles, fare, total, surcharge, expected speed, expected reason
GOLDEN = [
    (1, "yellow", "2025-01-05 08:00:00", 600, 161, 238, 2.0, 10.0, 15.0, 2.5, 12.0, None),
    (2, "yellow", "2025-01-05 08:30:00", 1200, 161, 50, 6.0, 20.0, 24.0, 0.0, 18.0, None),
    (3, "green", "2025-01-06 09:00:00", 900, 7, 142, 3.0, 12.0, 14.0, None, 12.0, None),
    (4, "yellow", "2025-01-06 10:00:00", 600, 161, 162, 20.0, 50.0, 55.0, 2.5, 120.0, "Impossible Speed"),
    (5, "yellow", "2025-01-06 11:00:00", 0, 161, 162, 1.0, 5.0, 8.0, 2.5, 0.0, "Short Duration"),
    (6, "yellow", "2025-01-06 12:00:00", -120, 161, 162, 1.0, 5.0, 8.0, 2.5, -30.0, "Short Duration"),
    (7, "yellow", "2025-01-06 13:00:00", 300, 161, 162, 0.0, 8.0, 11.0, 2.5, 0.0, "Stationary Ride"),
    (8, "yellow", "2025-01-06 14:00:00", 3600, 161, 162, 30.0, 1500.0, 1510.0, 2.5, 30.0, "High Fare"),
    (9, "yellow", "2025-01-06 15:00:00", 30, 161, 162, 1.0, 2000.0, 2010.0, 2.5, 120.0, "Impossible Speed"),
    (10, "yellow", "2025-02-03 07:00:00", 3600, 4, 50, 65.0, 1000.0, 1102.5, 2.5, 65.0, None),
    (11, "green", "2025-02-03 07:10:00", 60, 7, 143, 0.5, 0.0, 3.0, 0.0, 30.0, None),
    (12, "yellow", "2025-02-04 18:00:00", 600, 161, 238, 1.0, -10.0, -12.5, -2.5, 6.0, None),
    (13, "green", "2024-01-07 08:00:00", 600, 7, 238, 1.0, 10.0, 13.75, 2.75, 6.0, None),
    (14, "green", "2025-04-01 23:55:00", None, 7, 8, 2.0, 10.0, 12.0, 0.0, None, None),
    (15, "yellow", "2025-03-09 01:50:00", 4800, 48, 50, 8.0, 40.0, 50.5, 2.5, 6.0, None),
]

# Daily precipitation made up for the test.
WEATHER = [(date(2025, 1, 5), 4.0), (date(2025, 1, 6), 0.0), (date(2025, 1, 7), 9.0),
           (date(2025, 2, 3), 6.0), (date(2025, 2, 4), 2.0), (date(2025, 3, 9), None)]


def _rows():
    for (i, fleet, pickup, secs, pu, do, miles, fare, total, sur, _, _) in GOLDEN:
        start = datetime.fromisoformat(pickup)
        end = None if secs is None else start + timedelta(seconds=secs)
        yield (start, end, pu, do, miles, fare, total, sur, 1, fleet, start.strftime("%Y-%m"))


@pytest.fixture(scope="module")
def processed(spark):
    trips = spark.createDataFrame(list(_rows()), TRIP)
    return fraud.classify(fraud.with_metrics(trips), fraud.fraud_rules()).cache()


@pytest.fixture(scope="module")
def weather(spark):
    return spark.createDataFrame(WEATHER, "date date, precipitation double")


def test_speed_and_reason(processed):
    got = [(r.speed_mph, r.fraud_reason, r.is_fraud) for r in
           processed.orderBy("pickup_time").collect()]
    expected = [(g[10], g[11], 0 if g[11] is None else 1)
                for g in sorted(GOLDEN, key=lambda g: g[2])]
    assert [(None if s is None else round(s, 9), r, f) for s, r, f in got] == expected


def test_clean_plus_flagged_is_everything(processed):
    assert fraud.clean(processed).count() + fraud.flagged(processed).count() == len(GOLDEN)
    assert fraud.fraud_count(processed).collect()[0].flagged_trips == 6
    assert fraud.suspicious_trips(fraud.with_metrics(processed.drop("is_fraud", "fraud_reason"))
                                  ).count() == 6


def test_leakage_and_top_missing(processed):
    z = zone.zone_trips(processed)
    stats = zone.leakage_stats(z).collect()[0]
    assert (stats.total_zone_trips, stats.compliant_trips) == (7, 3)
    assert round(stats.compliance_rate, 6) == 42.857143
    top = zone.top_missing_locations(zone.missing_by_pickup(z), 3).collect()
    assert [(r.pickup_loc, r.missing_count) for r in top] == [(161, 2), (7, 1)]


def test_leakage_of_nothing(processed):
    empty = zone.zone_trips(processed.where("1 = 0"))
    assert tuple(zone.leakage_stats(empty).collect()[0]) == (0, None, None)


def test_compliance_counts_add_up(processed):
    for r in zone.compliance_by_month(zone.zone_trips(processed)).collect():
        assert r.compliant_trips + r.unpaid_trips + r.null_surcharge_trips == r.total_zone_trips


def test_yearly_comparison(processed):
    got = sorted(tuple(r) for r in trends.volume_by_month(trends.period_trips(processed)).collect())
    assert got == [(2024, 1, "green", 1), (2025, 1, "green", 1), (2025, 1, "yellow", 2),
                   (2025, 2, "green", 1), (2025, 2, "yellow", 2), (2025, 3, "yellow", 1)]


def test_compare_years_fills_every_cell(processed):
    got = {(r.month, r.taxi_type): (r.trips_2024, r.trips_2025, r.change_pct) for r in
           trends.compare_years(trends.volume_by_month(trends.period_trips(processed))).collect()}
    assert len(got) == 6
    assert got[(1, "green")] == (1, 1, 0.0)
    assert got[(2, "yellow")] == (0, 2, None)


def test_border_stats(processed):
    got = sorted(tuple(r) for r in border.border_stats(border.border_trips(processed)).collect())
    assert got == [(142, 2025, 1), (143, 2025, 1), (238, 2024, 1), (238, 2025, 2)]
    side = sorted(tuple(r) for r in
                  border.border_years_side_by_side(border.border_trips(processed)).collect())
    assert side == [(142, 0, 1), (143, 0, 1), (238, 1, 2), (239, 0, 0)]


def test_velocity_heatmap(processed):
    got = sorted((r.dow, r.hour, None if r.avg_speed is None else round(r.avg_speed, 6))
                 for r in trends.velocity_heatmap(fraud.clean(processed)).collect())
    assert got == [(0, 1, 6.0), (0, 8, 12.0), (1, 7, 47.5), (1, 9, 12.0), (2, 18, 6.0), (2, 23, None)]
    matrix = {r.dow: r for r in trends.velocity_matrix(trends.velocity_heatmap(
        fraud.clean(processed))).collect()}
    assert matrix[1].h07 == 47.5 and matrix[1].h08 is None


def test_tip_stats(processed):
    got = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in
                 trends.tip_stats(trends.tip_ratio(fraud.clean(processed))).collect())
    assert got == [(1, 1.75, 13.0, 18.333333), (2, 0.0, 330.0, 5.0), (3, 2.5, 40.0, 20.0),
                   (4, 0.0, 10.0, 20.0)]


def test_daily_weather_join_and_score(processed, weather):
    daily = demand.daily_trips(fraud.clean(processed))
    assert sorted(tuple(r) for r in daily.collect()) == [
        (date(2024, 1, 7), 1), (date(2025, 1, 5), 2), (date(2025, 1, 6), 1), (date(2025, 2, 3), 2),
        (date(2025, 2, 4), 1), (date(2025, 3, 9), 1), (date(2025, 4, 1), 1)]
    matched = demand.weather_trips(daily, weather)
    assert sorted(tuple(r) for r in matched.collect()) == [
        (date(2025, 1, 5), 2, 4.0), (date(2025, 1, 6), 1, 0.0), (date(2025, 2, 3), 2, 6.0),
        (date(2025, 2, 4), 1, 2.0), (date(2025, 3, 9), 1, None)]
    score = demand.rain_elasticity(matched).collect()[0]
    assert round(score.rain_elasticity, 6) == 0.894427 and score.joined_days == 4


def test_score_is_null_when_undefined(spark, processed):
    daily = demand.daily_trips(fraud.clean(processed))
    constant = spark.createDataFrame([(date(2025, 1, 5), 0.0), (date(2025, 2, 3), 0.0)],
                                     "date date, precipitation double")
    assert demand.rain_elasticity(demand.weather_trips(daily, constant)).collect()[0][0] is None
    assert demand.rain_elasticity(demand.weather_trips(daily.where("1 = 0"), constant)
                                  ).collect()[0][0] is None


def test_rain_demand_model_matches_least_squares(spark):
    import numpy as np
    # Synthetic daily demand made up for the test.
    rng = np.random.default_rng(7)
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(60)]
    rain = rng.gamma(1.0, 3.0, size=60).round(1)
    trips = (1000 - 12 * rain + rng.normal(0, 20, 60)).round().astype(int)
    matched = spark.createDataFrame([(d, int(t), float(r)) for d, t, r in zip(days, trips, rain)],
                                    "date date, trip_count bigint, precipitation double")
    got = {r.term: r.coefficient for r in demand.rain_demand_model(matched).collect()}
    dow = np.array([(d.isoweekday() % 7) for d in days])
    x = np.column_stack([np.ones(60), rain] + [(dow == k).astype(float) for k in range(1, 7)])
    beta = np.linalg.lstsq(x, trips.astype(float), rcond=None)[0]
    assert list(got) == demand.MODEL_TERMS
    assert np.allclose([got[t] for t in demand.MODEL_TERMS], beta, rtol=1e-7, atol=1e-6)
    # Fewer days than terms: the fit is not unique, so no rows.
    assert demand.rain_demand_model(matched.limit(5)).count() == 0
