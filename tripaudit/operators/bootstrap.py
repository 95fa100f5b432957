"""How far chance in single trips could move the effects of the toll study."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.operators.zone import MEASURES, touches

REDRAWS = 1000


def _redraw(cells: Iterator[pd.DataFrame], redraws: int) -> Iterator[pd.DataFrame]:
    """Trips and value totals of each group in every redraw, summed over the cells of a task.

    Redraw 0 is the sample itself. How often the trips of a cell are drawn
    depends on the cell alone, so a task that runs again draws the same.
    """
    groups: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros((2, redraws + 1)))
    for batch in cells:
        for key, seed, n, total in zip(zip(batch["taxi_type"], batch["measure"], batch["side"]), batch["seed"],
                                       batch["n"], batch["total"]):
            drawn = np.random.Generator(np.random.PCG64(seed + 2 ** 63)).poisson(n, redraws + 1)
            drawn[0] = n
            groups[key] += np.outer([1, total / n], drawn)
    for (fleet, measure, side), (n, total) in groups.items():
        yield pd.DataFrame({"taxi_type": fleet, "measure": measure, "side": side, "redraw": range(redraws + 1),
                            "n": n, "total": total})


def toll_effect_limits(trips: DataFrame, zone_ids: Sequence[int], years: tuple[int, int],
                       fleets: Sequence[str], redraws: int = REDRAWS, step: float = 0.1) -> DataFrame:
    """Effects of the toll study with 95 % limits from redrawing the trips with replacement.

    ``trips`` are clean trips of both years with their ``tip_amount``. Drawing
    many trips with replacement takes each a Poisson number of times, and trips
    of one group with the same value, to the ``step``, can be drawn together.
    So trips are counted by value once, and the redraws cost the same for any
    number of trips. Limits are NULL where the effect is.
    """
    inside = F.coalesce(touches(zone_ids), F.lit(False))
    side = F.concat(F.when(inside, "inside").otherwise("outside"), F.when(
        F.year("pickup_time") == years[0], "_before").otherwise("_after"))
    values = dict(zip(MEASURES, (F.lit(1.0), F.col("speed_mph"), F.col("fare"), F.col("tip_amount"))))
    cells = (trips.select("taxi_type", side.alias("side"), F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in values.items()))))
        .where(F.col("value").isNotNull())
        .groupBy("taxi_type", "measure", "side", F.round(F.col("value") / step).alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        .withColumn("seed", F.xxhash64("taxi_type", "measure", "side", "cell")).drop("cell"))
    drawn = cells.mapInPandas(lambda batches: _redraw(batches, redraws),
                              "taxi_type string, measure string, side string, redraw int, n double, total double")
    names = [f"{area}_{when}" for area in ("inside", "outside") for when in ("before", "after")]

    def held(name: str):
        n, total = (F.sum(F.when(F.col("side") == name, F.col(c))) for c in ("n", "total"))
        return F.when(F.col("measure") == "trips", F.coalesce(n, F.lit(0.0))).otherwise(F.try_divide(total, n))

    def change(area: str):
        return F.try_divide(F.col(f"{area}_after"), F.col(f"{area}_before"))

    effects = (drawn.groupBy("taxi_type", "measure", "redraw").agg(*(held(n).alias(n) for n in names))
               .withColumn("effect", 100 * (change("inside") - change("outside"))))
    sample, chance = (F.when(test, F.col("effect")) for test in (F.col("redraw") == 0, F.col("redraw") > 0))
    limits = effects.groupBy("taxi_type", "measure").agg(
        F.max(sample).alias("effect_pct"), F.percentile(chance, F.lit(0.025)).alias("low_95"),
        F.percentile(chance, F.lit(0.975)).alias("high_95"))
    grid = trips.sparkSession.createDataFrame([(f, m) for f in fleets for m in MEASURES],
                                              "taxi_type string, measure string")
    known = F.col("effect_pct").isNotNull()
    return grid.join(limits, ["taxi_type", "measure"], "left").select(
        "taxi_type", "measure", "effect_pct",
        *(F.when(known, F.coalesce(c, "effect_pct")).alias(c) for c in ("low_95", "high_95")))
