"""Sampling and missing-month imputation."""

import math
from datetime import datetime
from tripaudit.operators import impute
from tripaudit.schemas import TRIP


def _within(n, p, total):
    return abs(n - p * total) <= 5 * math.sqrt(p * (1 - p) * total) + 1


def _trip(month: str, fleet="yellow"):
    """A trip made up for the test, published in ``month``."""
    ts = datetime.fromisoformat(f"{month}-15 10:00:00")
    return (ts, ts, 1, 2, 1.0, 5.0, 6.0, 0.0, 1, fleet, month)


def test_impute_month_guards(spark):
    both = [_trip("2023-12"), _trip("2024-12")]
    many = spark.createDataFrame(both * 200, TRIP)
    assert _within(impute.impute_month(many).count(), 0.5, 400)
    with_target = spark.createDataFrame(both + [_trip("2025-12")], TRIP)
    assert impute.impute_month(with_target).count() == 0
    one_donor = spark.createDataFrame([_trip("2024-12")] * 50, TRIP)
    assert impute.impute_month(one_donor).count() == 0
    green_only = spark.createDataFrame([_trip("2023-12", "green"), _trip("2024-12", "green")] * 20, TRIP)
    assert impute.impute_month(green_only).count() == 0


def test_shift_years_clamps_leap_day(spark):
    leap = _trip("2024-02")
    row = (datetime(2024, 2, 29, 23, 59, 59),) + (datetime(2024, 2, 29, 23, 59, 59),) + leap[2:]
    shifted = impute.shift_years(spark.createDataFrame([row, _trip("2024-12")[:1] + (None,)
                                                        + _trip("2024-12")[2:]], TRIP), 1, "2025-12")
    got = [(r.pickup_time, r.dropoff_time, r.source_month) for r in shifted.collect()]
    assert got[0] == (datetime(2025, 2, 28, 23, 59, 59), datetime(2025, 2, 28, 23, 59, 59), "2025-12")
    assert got[1][1] is None
