"""Daily demand against daily rain."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripaudit.functions.stats import pearson
from tripaudit.functions.timecols import weekday_sunday0
from tripaudit.session import shared_dir
from tripaudit.sources.weather import flatten_weather


def daily_weather(payloads: DataFrame, latitude: float, longitude: float, year: int) -> DataFrame:
    """One precipitation value per day of ``year`` at the given station.

    The station filter runs before any JSON is parsed. When several payloads
    cover a day, the latest fetched (then the higher payload id) wins, even
    if its value is NULL. Days without a usable payload have no row.
    """
    station = payloads.where((F.col("latitude") == F.lit(float(latitude)))
                             & (F.col("longitude") == F.lit(float(longitude))))
    days = flatten_weather(station, keep=("fetched_at",)).where(F.year("date") == year)
    latest = F.max(F.struct("fetched_at", "payload_id", "precipitation"))
    return (days.groupBy("date").agg(latest.alias("_w"))
            .select("date", F.col("_w.precipitation").alias("precipitation")))


def daily_trips(trips: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trips per calendar day of pickup (and ``keys``)."""
    return (trips.groupBy(F.to_date("pickup_time").alias("date"), *keys)
            .agg(F.count(F.lit(1)).alias("trip_count")))


def weather_trips(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Days present in both the trip counts and the weather series.

    The weather side is one row per day of one year for one station (at most
    366 rows whatever the trip volume), so it is broadcast and the daily
    counts are never shuffled for the join.
    """
    return (daily.join(F.broadcast(weather), "date", "inner")
            .select("date", *[c for c in daily.columns if c != "date"], "precipitation"))


def rain_elasticity(matched: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Correlation of daily trips and precipitation over days with both.

    ``joined_days`` counts the days used. The score is NULL with fewer than
    two days or a constant side.
    """
    both = matched.where(F.col("trip_count").isNotNull() & F.col("precipitation").isNotNull())
    x = F.col("trip_count").cast("double")
    y = F.col("precipitation")
    return (both.groupBy(*keys)
            .agg(pearson(x, y).alias("rain_elasticity"),
                 F.count(F.lit(1)).alias("joined_days")))


def rain_elasticity_by_fleet(daily_by_fleet: DataFrame, weather: DataFrame) -> DataFrame:
    """The score per fleet; a fleet with trips but no matched day scores NULL."""
    joined = daily_by_fleet.join(F.broadcast(weather), "date", "left")
    matched = F.col("trip_count").isNotNull() & F.col("precipitation").isNotNull()
    x = F.when(matched, F.col("trip_count").cast("double"))
    y = F.when(matched, F.col("precipitation"))
    return joined.groupBy("taxi_type").agg(pearson(x, y).alias("rain_elasticity"),
                                           F.count(x).alias("joined_days"))


MODEL_TERMS = ["intercept", "precipitation"] + [f"dow_{d}" for d in range(1, 7)]


def rain_demand_model(matched: DataFrame) -> DataFrame:
    """Least squares of daily trips on precipitation and weekday dummies.

    The distributed part is one aggregate of the cross-product sums X'X and
    X'y (45 + 9 numbers, whatever the number of days); only that single row
    reaches Python, where the 9x9 system is solved. Sunday is the baseline
    weekday. Returns no rows when the fit is not unique.
    """
    dow = weekday_sunday0(F.col("date"))
    feats = [F.lit(1.0), F.col("precipitation")] + \
        [F.when(dow == d, 1.0).otherwise(0.0) for d in range(1, 7)]
    y = F.col("trip_count").cast("double")
    rows = matched.where(F.col("precipitation").isNotNull() & F.col("trip_count").isNotNull())
    k = len(feats)
    terms = list(MODEL_TERMS)

    # Defined here so it travels to the Python workers by value.
    def solve(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                xtx = np.array([[row[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(k)]
                                for i in range(k)], dtype=float)
                xty = np.array([row[f"xy_{i}"] for i in range(k)], dtype=float)
                if row["n"] < k or np.linalg.matrix_rank(xtx) < k:
                    continue
                yield pd.DataFrame({"term": terms, "coefficient": np.linalg.solve(xtx, xty)})

    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(feats[i] * feats[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(feats[i] * y).alias(f"xy_{i}") for i in range(k)]
    return rows.agg(*sums).mapInPandas(solve, "term string, coefficient double")


def forecast_daily_demand(trips: DataFrame, month: str, weeks: int = 13) -> DataFrame:
    """Expected and actual trips per day of ``month`` (YYYY-MM) and pickup location.

    The forecast is the location's mean day over the last ``weeks`` weeks, times
    the whole fleet's weekday profile over the same weeks, times the change that
    the same month brought a year earlier. It reads only records published
    before ``month``. Every location with such a record has a row for each day;
    trips without a location are left out.
    """
    shared_dir(trips.sparkSession)
    first = date.fromisoformat(f"{month}-01")
    start, last_year = F.lit(first), F.lit(first.replace(year=first.year - 1))
    # One row for each location and day, however many trips there are; the trips are read once.
    days = (trips.where(F.col("pickup_loc").isNotNull())
            .groupBy("pickup_loc", F.to_date("pickup_time").alias("date"))
            .agg(F.count(F.when(F.col("source_month") < month, 1)).alias("known"),
                 F.count(F.when(F.col("source_month") == month, 1)).alias("actual_trips"))
            .checkpoint())

    def known(since, until):
        return F.sum(F.when((F.col("date") >= since) & (F.col("date") < until), F.col("known")).otherwise(0))

    span = 7 * weeks
    recent = known(F.date_sub(start, span), start)
    # Seven rows, so the window over all of them is small.
    week = Window.partitionBy(F.lit(0))
    profile = (days.groupBy(weekday_sunday0(F.col("date")).alias("dow"))
               .agg(recent.alias("recent"), known(last_year, F.add_months(last_year, 1)).alias("then"),
                    known(F.date_sub(last_year, span), last_year).alias("before")))
    weekday = 7 * F.col("recent") / F.nullif(F.sum("recent").over(week), F.lit(0))
    length = F.datediff(F.add_months(last_year, 1), last_year)
    season = (F.sum("then").over(week) / length) / F.nullif(F.sum("before").over(week) / span, F.lit(0.0))
    season = F.coalesce(F.nullif(season, F.lit(0.0)), F.lit(1.0))
    profile = profile.select("dow", (weekday * season).alias("factor"))

    locations = days.where("known > 0").groupBy("pickup_loc").agg((recent / span).alias("level"))
    month_days = F.sequence(start, F.last_day(start))
    return (locations.select("pickup_loc", "level", F.explode(month_days).alias("date"))
            .withColumn("dow", weekday_sunday0(F.col("date")))
            .join(F.broadcast(profile), "dow", "left")
            .join(days.select("pickup_loc", "date", "actual_trips"), ["pickup_loc", "date"], "left")
            .select("date", "pickup_loc",
                    (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_trips"),
                    F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips")))
