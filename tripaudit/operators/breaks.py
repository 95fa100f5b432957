"""Dates on which a daily series moves to a new level."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, PENALTY = 28, 3.0


def find_breaks(series: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Starts of new stretches in the cheapest division of ``series``.

    A division costs the squared distance of every value from its stretch's
    mean, and ``penalty * variance * ln(n)`` for each break. All divisions into
    stretches of at least ``shortest`` values are weighed, number of breaks by
    number of breaks; the fewest breaks within 1e-9 of the least cost win.
    """
    n = len(series)
    if n < 2 * shortest:
        return []
    x = series - np.round(series.mean())  # small numbers keep the sums exact
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    length = np.arange(n + 1)[:, None] - np.arange(n + 1)[None, :]  # of the stretch from column to row
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[:, None] - squares[None, :] - (sums[:, None] - sums[None, :]) ** 2 / length
    cost[length < shortest] = np.inf
    best, froms, totals = cost[:, 0], [], [cost[n, 0]]
    price, ways = penalty * series.var() * math.log(n), np.empty_like(cost)
    while len(totals) < n // shortest:
        np.add(best, cost, out=ways)  # the choices for one end lie side by side, which makes the search fast
        froms.append(ways.argmin(1))
        best = ways[np.arange(n + 1), froms[-1]]
        totals.append(best[n] + price * len(froms))
    least = min(totals)
    count = next(k for k, t in enumerate(totals) if t <= least + 1e-9 * abs(least))
    at, out = n, []
    for k in range(count - 1, -1, -1):
        at = int(froms[k][at])
        out.append(at)
    return out[::-1]


def demand_breaks(trips: DataFrame, first: date, last: date, shortest: int = SHORTEST,
                  penalty: float = PENALTY) -> DataFrame:
    """Breaks in the daily trips of each pickup location between two dates.

    Trips are counted by day before anything is grouped, so a task holds at
    most one number a day for a location, however busy.
    """
    days = (last - first).days + 1
    spread = trips.sparkSession.sparkContext.defaultParallelism  # few rows, but long work on each place
    daily = (trips.groupBy("pickup_loc", F.datediff(F.to_date("pickup_time"), F.lit(first)).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("day").between(0, days - 1)))

    def search(place: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[place["day"].to_numpy()] = place["n"]
        starts = find_breaks(series, shortest, penalty)
        edges = [0, *starts, days]
        means = [series[a:b].mean() for a, b in zip(edges, edges[1:])]
        # without breaks, pandas would take the empty column for numbers, which are no dates
        dates = pd.Series([first + timedelta(days=s) for s in starts], dtype=object)
        return pd.DataFrame({"pickup_loc": place["pickup_loc"].iloc[0], "break_date": dates,
                             "trips_before": means[:-1], "trips_after": means[1:]})

    return daily.repartition(spread, "pickup_loc").groupBy("pickup_loc").applyInPandas(
        search, "pickup_loc long, break_date date, trips_before double, trips_after double")
