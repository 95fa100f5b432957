"""Summaries of single months that add up to results over any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.functions.money import implied_tip_ratio, percent
from tripaudit.functions.timecols import weekday_sunday0
from tripaudit.operators.zone import top_missing_locations, touches
from tripaudit.params import AuditParams

KEYS = ("taxi_type", "source_month")
#: Sizes of the sketches: about 0.3 % error in rank, and 0.8 % in distinct counts.
QUANTILE_SIZE, DISTINCT_SIZE = 1000, 14


def monthly_sketches(clean_trips: DataFrame) -> DataFrame:
    """Per fleet and published month: trips, and sketches of routes, fares and speeds."""
    route = F.xxhash64("pickup_loc", "dropoff_loc")
    return clean_trips.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, DISTINCT_SIZE).alias("routes"),
        *(F.kll_sketch_agg_double(c, QUANTILE_SIZE).alias(n) for c, n in (("fare", "fares"), ("speed_mph", "speeds"))))


def month_ranges(sketches: DataFrame) -> DataFrame:
    """Trips, routes, fares and speeds of every range of months, from their sketches alone.

    Ranges that begin in one month are built on each other, so each costs one
    merge. A quantile is a value that occurs, within 1 % of its rank.
    """
    months = sketches.select("taxi_type", F.col("source_month").alias("first_month"))
    so_far = Window.partitionBy("taxi_type", "first_month").orderBy("source_month")
    merged = sketches.join(months, "taxi_type").where("first_month <= source_month").select(
        "taxi_type", "first_month", F.col("source_month").alias("last_month"), F.sum("trips").over(so_far).alias("trips"),
        F.hll_union_agg("routes").over(so_far).alias("routes"),
        *(F.kll_merge_agg_double(c).over(so_far).alias(c) for c in ("fares", "speeds")))

    def quantile(sketch: str, rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

    return merged.select(
        "taxi_type", "first_month", "last_month", "trips", F.hll_sketch_estimate("routes").alias("routes"),
        quantile("fares", 0.5).alias("fare_p50"), quantile("fares", 0.95).alias("fare_p95"),
        quantile("speeds", 0.5).alias("speed_p50"))


def monthly_parts(processed: DataFrame, params: AuditParams) -> DataFrame:
    """Per fleet and published month: what the audit's results are added up from.

    ``level`` says by what else a row is grouped: nothing (``month``), the
    pickup location, the border location and year, the year and month of
    pickup, or its weekday and hour. All levels are counted in one pass.
    """
    clean = F.col("is_fraud") == 0
    zone = clean & touches(params.zone_ids)
    surcharge = F.col("congestion_surcharge")
    border = F.when(F.col("dropoff_loc").isin(sorted(params.border_ids)), F.col("dropoff_loc"))
    tip = implied_tip_ratio(F.col("total_amount"), F.col("fare"), surcharge)
    counts = {"flagged_trips": F.col("is_fraud") == 1, "clean_trips": clean, "zone_trips": zone,
              "compliant_trips": zone & (surcharge > 0), "unpaid_trips": zone & (surcharge <= 0),
              "border_dropoffs": clean & border.isNotNull()}
    values = {"speed": F.col("speed_mph"), "fare": F.col("fare"), "surcharge": surcharge, "tip": tip}
    rows = processed.select(
        *KEYS, "pickup_loc", border.alias("border_loc"), F.year("pickup_time").cast("long").alias("year"),
        F.month("pickup_time").cast("long").alias("month"), weekday_sunday0(F.col("pickup_time")).alias("dow"),
        F.hour("pickup_time").cast("long").alias("hour"),
        *(F.when(test, 1).alias(n) for n, test in counts.items()),
        *(F.when(clean, v).alias(n) for n, v in values.items()))
    levels = {"pickup": ["pickup_loc"], "border": ["border_loc", "year"], "period": ["year", "month"],
              "hour": ["dow", "hour"], "month": []}
    own = ["pickup_loc", "border_loc", "year", "month", "dow", "hour"]
    level = F.lit("month")
    for name, column in (("period", "month"), ("pickup", "pickup_loc"), ("border", "border_loc"), ("hour", "hour")):
        level = F.when(F.grouping(column) == 0, name).otherwise(level)
    return rows.groupingSets([[*KEYS, *columns] for columns in levels.values()], *KEYS, *own).agg(
        level.alias("level"), F.count(F.lit(1)).alias("trips"), *(F.count(n).alias(n) for n in counts),
        *(F.count(n).alias(f"{n}_count") for n in values), *(F.sum(n).alias(f"{n}_sum") for n in values))


def _mean(value: str) -> Column:
    return F.try_divide(F.sum(f"{value}_sum"), F.sum(f"{value}_count"))


def month_results(parts: DataFrame) -> DataFrame:
    """One row per fleet and published month: its headline counts and means."""
    return parts.where("level = 'month'").select(
        *KEYS, "trips", "flagged_trips", "zone_trips", "compliant_trips", "border_dropoffs",
        *(F.try_divide(f"{v}_sum", f"{v}_count").alias(f"avg_{v}") for v in ("speed", "fare")))


def audit_results(parts: DataFrame, params: AuditParams) -> dict[str, DataFrame]:
    """The audit's six result tables by name, added up from the parts of all months."""
    target = F.col("source_month").startswith(f"{params.target_year}-")

    def level(name: str, *tests: Column | str) -> DataFrame:
        rows = parts.where(F.col("level") == name)
        for test in tests:
            rows = rows.where(test)
        return rows

    total, paid = F.coalesce(F.sum("zone_trips"), F.lit(0)), F.sum("compliant_trips")
    missing = level("pickup", target, "unpaid_trips > 0").groupBy("pickup_loc").agg(
        F.sum("unpaid_trips").alias("missing_count"))
    period = F.col("year").isin(*params.period_years) & F.col("month").between(*params.period_months)
    return {
        "leakage_stats": level("month", target).agg(
            total.alias("total_zone_trips"), F.when(total > 0, paid).alias("compliant_trips"),
            percent(paid, total).alias("compliance_rate")),
        "top_missing_surcharge_locs": top_missing_locations(missing, params.top_k),
        "yearly_comparison": level("period", "clean_trips > 0", period).groupBy("year", "month", "taxi_type").agg(
            F.sum("clean_trips").alias("trip_count")),
        "border_stats": level("border", "border_dropoffs > 0").groupBy(
            F.col("border_loc").alias("dropoff_loc"), "year").agg(F.sum("border_dropoffs").alias("dropoff_count")),
        "velocity_heatmap": level("hour", target, "clean_trips > 0").groupBy("dow", "hour").agg(
            _mean("speed").alias("avg_speed")),
        "tip_stats": level("period", target, "clean_trips > 0").groupBy("month").agg(
            _mean("surcharge").alias("avg_surcharge"), _mean("fare").alias("avg_fare"),
            (100 * _mean("tip")).alias("tip_pct")),
    }
