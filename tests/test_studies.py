"""The studies against plain counting, exhaustive search and redrawing of single trips."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tripaudit.operators import breaks, drilldown, fares, quality
from tripaudit.operators.trends import period_trips
from tripaudit.params import ZONE_IDS
from tripaudit.plans import jobs, studies, trends
from tripaudit.plans.common import process
from tripaudit.plans.trips_sql import TARGET_PROCESSED_CTES, ZONE_LIST_SQL
from tripaudit.sources.trips import scan_trips


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_of_flagged_trips_by_enumeration(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    trips = [(r.is_fraud, [r.fraud_reason, r.taxi_type, r.vendor_id, r.payment_type, r.pickup_loc, r.dropoff_loc,
                           r.pickup_time.hour]) for r in process(scan_trips(
                               spark, root, years=[2025], extra=["payment_type"])).collect()]
    flagged, similar = Counter(), Counter()
    sets = [c for n in range(1, 8) for c in combinations(range(7), n)]
    for fraud, values in trips:
        for held in sets if fraud else ():
            if all(values[i] is not None for i in held):
                flagged[tuple(v if i in held else None for i, v in enumerate(values))] += 1
    least = 0.02 * sum(fraud for fraud, _ in trips)
    expected = {k: n for k, n in flagged.items() if n >= least}
    for _, values in trips:
        for held in [(), *sets]:
            if 0 not in held and all(values[i] is not None for i in held):
                similar[tuple(v if i in held else None for i, v in enumerate(values))[1:]] += 1
    found = studies.flagged_trip_patterns(spark, root).collect()
    assert {tuple(r)[:7]: r.flagged_trips for r in found} == expected and len(found) == len(expected) > 20
    assert all(r.similar_trips == similar[tuple(r)[1:7]] for r in found)
    assert all(math.isclose(r.flag_rate, 100 * r.flagged_trips / r.similar_trips) for r in found)


def test_no_patterns_or_levels_without_trips(spark, sf001):
    none = process(scan_trips(spark, sf001, years=[1999], extra=["payment_type"]))
    assert drilldown.flagged_patterns(none).count() == drilldown.drilldown_table(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_without_dirty_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = {r.left_out: tuple(r)[1:] for r in studies.audit_sensitivity(spark, root).collect()}
    total, month = "total_amount", "strftime({}, '%Y-%m') = regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1)"
    for name, distinct, refunds, strays in (("nothing", "", 1, 1), ("repeats", "DISTINCT", 1, 1), ("refunds", "", 0, 1),
                                            ("strays", "", 1, 0), ("all", "DISTINCT", 0, 0)):
        con = duckdb.connect()
        for fleet, pickup in (("yellow", "tpep_pickup_datetime"), ("green", "lpep_pickup_datetime")):
            tests = [] if refunds else [f"coalesce({total} >= 0, true)"]
            tests += [] if strays else [month.format(pickup)]
            con.execute(f"CREATE VIEW {fleet}_trips AS SELECT {distinct} * FROM read_parquet("
                        f"'{root}/{fleet}_trips.parquet') WHERE {' AND '.join(tests) or 'true'}")
        expected = con.sql(f"""
            WITH {TARGET_PROCESSED_CTES}, marked AS (SELECT *, pickup_loc IN ({ZONE_LIST_SQL})
              OR dropoff_loc IN ({ZONE_LIST_SQL}) AS zone FROM clean)
            SELECT count(*), count(*) FILTER (WHERE zone),
                   100.0 * count(*) FILTER (WHERE zone AND congestion_surcharge > 0) / count(*) FILTER (WHERE zone),
                   avg(speed_mph), avg(fare), 100 * avg(CASE WHEN total_amount > 0 THEN
                     (total_amount - fare - congestion_surcharge) / NULLIF(fare, 0) ELSE 0 END) FROM marked""").fetchall()[0]
        assert found[name] == pytest.approx(tuple(map(float, expected)))


def test_figures_deal_records_out_before_comparing_them(spark, sf001, monkeypatch, capsys):
    before = sorted(studies.audit_sensitivity(spark, sf001).collect())
    monkeypatch.setattr(quality, "RECORDS_A_TASK", 50)
    figures = studies.audit_sensitivity(spark, sf001)
    figures.explain()
    plan = capsys.readouterr().out.split("FileScan")[:-1]  # what stands above each table
    dealt = [re.findall(r"HashAggregate|hashpartitioning.* (\d+)\), REPARTITION_BY_NUM", part)[-1] for part in plan]
    assert len(dealt) == 2 and int(dealt[0]) >= 20  # the yellow records of the year are over 1000
    for a, b in zip(before, sorted(figures.collect()), strict=True):
        assert a.left_out == b.left_out and tuple(a)[1:] == pytest.approx(tuple(b)[1:])


def test_figures_of_no_records(spark, scratch):
    rows = studies.audit_sensitivity(spark, scratch).collect()
    assert sorted(tuple(r) for r in rows) == [(n, 0, 0, None, None, None, None)
                                              for n in ("all", "nothing", "refunds", "repeats", "strays")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_expected_fares_beat_the_mean_of_similar_trips(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = scan_trips(spark, root, fleets=("yellow",), extra=["RatecodeID"])
    usable = process(rows).where("is_fraud = 0 and fare > 0").select(
        F.struct("RatecodeID", F.floor("trip_distance")).alias("like"), "source_month", "fare")
    earlier = usable.where("source_month < '2025-11'")
    mean = earlier.agg(F.avg("fare")).first()[0]
    plain = usable.where("source_month = '2025-11'").join(earlier.groupBy("like").agg(F.avg("fare").alias("m")), "like",
                                                          "left")
    allowed = plain.agg(F.sum(F.abs(F.col("fare") - F.coalesce("m", F.lit(mean)))), F.count("*")).first()
    found = studies.expected_fares(spark, root).agg(F.sum(F.abs("excess")), F.count("expected_fare")).first()
    assert found[1] == allowed[1] and found[0] < 0.9 * allowed[0]


def test_expected_fares_of_few_and_odd_trips(spark):
    trips = [("2025-10", 1, 5.0, 10.0, 20.0), ("2025-11", 1, 5.0, 10.0, 21.0), ("2025-11", None, None, None, 5.0)]
    df = spark.createDataFrame(trips, "source_month string, rate_code long, trip_distance double, "
                                      "duration_minutes double, fare double")
    for c in ("pickup_time", "dropoff_time", "pickup_loc", "dropoff_loc", "vendor_id"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    assert sorted(r.excess for r in fares.expected_fares(df, "2025-11").collect()) == [-15.0, 1.0]
    assert fares.expected_fares(df, "2025-10").count() == 0


def _cheapest(series, shortest, penalty):
    """Least cost of any division, by trying them all."""
    price, n = penalty * np.var(series) * math.log(len(series)), len(series)

    def cost(cuts):
        edges = [0, *cuts, n]
        return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) \
            + price * len(cuts)

    fits = [c for k in range(n // shortest) for c in combinations(range(shortest, n - shortest + 1), k)
            if all(b - a >= shortest for a, b in zip(c, c[1:]))]
    return min(map(cost, fits)), cost


def test_breaks_are_the_cheapest_division():
    draw = np.random.default_rng(4)
    for _ in range(30):
        series = np.repeat(draw.integers(0, 40, 4), draw.integers(3, 8, 4)) + draw.integers(0, 6, 1)
        series = series + draw.integers(0, 5, len(series))
        least, cost = _cheapest(series, 4, 0.5)
        assert cost(breaks.find_breaks(series, 4, 0.5)) == pytest.approx(least, rel=1e-9)
    assert breaks.find_breaks(np.full(100, 7.0)) == breaks.find_breaks(np.zeros(20)) == []


def test_planted_breaks_are_found(spark, sf001):
    start = date(2025, 1, 1)
    days = [(start + timedelta(days=d), n) for d in range(120) for n in range(3 + 9 * (d >= 50) + d % 2)]
    trips = spark.createDataFrame([(5, d) for d, _ in days], "pickup_loc long, pickup_time date")
    [row] = breaks.demand_breaks(trips, start, start + timedelta(days=119)).collect()
    assert (row.pickup_loc, row.break_date, row.trips_before, row.trips_after) == (5, date(2025, 2, 20), 3.5, 12.5)
    assert studies.demand_breaks(spark, sf001).columns == ["pickup_loc", "break_date", "trips_before", "trips_after"]


def test_places_without_breaks_have_no_row(spark):
    start = date(2025, 1, 1)
    days = [(place, start + timedelta(days=d)) for place in (5, 6, 7) for d in range(120)
            for _ in range(2 + 8 * (place == 6 and d >= 60))]
    trips = spark.createDataFrame(days, "pickup_loc long, pickup_time date")
    found = breaks.demand_breaks(trips, start, start + timedelta(days=119))
    assert [tuple(r) for r in found.collect()] == [(6, date(2025, 3, 2), 2.0, 10.0)]
    assert found.where("pickup_loc != 6").count() == 0


def test_breaks_in_landed_trips(spark, sf01):
    [(first, last)] = duckdb.sql(f"""SELECT min(m)::DATE, last_day(max(m)) FROM (SELECT DISTINCT strptime(regexp_extract(
        source_file, '(\\d{{4}}-\\d{{2}})', 1), '%Y-%m') AS m FROM '{sf01}/yellow_trips.parquet')""").fetchall()
    clean = process(scan_trips(spark, sf01, fleets=("yellow",))).where("is_fraud = 0")
    daily = Counter((r.pickup_loc, r.pickup_time.date()) for r in clean.collect()
                    if f"{r.pickup_time:%Y-%m}" == r.source_month)
    expected = {}
    for place in {p for p, _ in daily}:
        series = np.array([float(daily[place, first + timedelta(days=d)]) for d in range((last - first).days + 1)])
        edges = [0, *breaks.find_breaks(series), len(series)]
        for a, b, c in zip(edges, edges[1:], edges[2:]):
            expected[place, first + timedelta(days=b)] = (series[a:b].mean(), series[b:c].mean())
    found = {(r.pickup_loc, r.break_date): (r.trips_before, r.trips_after)
             for r in studies.demand_breaks(spark, sf01).collect()}
    assert found == expected and len({p for p, _ in daily}) > len({p for p, _ in found}) > 0


def test_limits_match_redrawing_single_trips(spark, sf01):
    found = {(r.taxi_type, r.measure): r for r in studies.toll_effect_limits(spark, sf01).collect()}
    study = {(r.taxi_type, r.measure): r.effect_pct for r in jobs.toll_impact_study(spark, sf01).collect()}
    assert len(found) == 8 and all(r.effect_pct == pytest.approx(study[k]) for k, r in found.items())
    trips = period_trips(process(scan_trips(spark, sf01, extra=["tip_amount"]))).where("taxi_type = 'yellow'")
    rows = trips.select("pickup_loc", "dropoff_loc", F.year("pickup_time").alias("year"), F.lit(1.0).alias("trips"),
                        F.col("speed_mph").alias("avg_speed"), F.col("fare").alias("avg_fare"),
                        F.col("tip_amount").alias("avg_tip")).toPandas()
    inside = rows["pickup_loc"].isin(ZONE_IDS) | rows["dropoff_loc"].isin(ZONE_IDS)
    side = (2 * inside + (rows["year"] == 2025)).to_numpy()
    draw, size = np.random.default_rng(1), len(rows)
    drawn = [np.bincount(draw.integers(0, size, size), minlength=size) for _ in range(1500)]
    for measure in ("trips", "avg_speed", "avg_fare", "avg_tip"):
        value = rows[measure].to_numpy()
        known, effects = ~np.isnan(value), []
        for n in drawn:
            total = np.bincount(side[known], (n * value)[known], 4)
            if measure != "trips":
                total = total / np.bincount(side[known], n[known], 4)
            effects.append(100 * (total[3] / total[2] - total[1] / total[0]))
        low, high = np.percentile(effects, [2.5, 97.5])
        row = found["yellow", measure]
        assert row.low_95 == pytest.approx(low, abs=0.15 * (high - low))
        assert row.high_95 == pytest.approx(high, abs=0.15 * (high - low))


def test_limits_without_trips(spark, scratch):
    rows = studies.toll_effect_limits(spark, scratch).collect()
    assert len(rows) == 8 and all(r.effect_pct is r.low_95 is r.high_95 is None for r in rows)
    assert studies.demand_breaks(spark, scratch).count() == 0
    assert trends.period_trips(spark, scratch).count() == 0
