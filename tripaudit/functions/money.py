"""Fare expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_tip_ratio(total: Column, fare: Column, surcharge: Column) -> Column:
    """What was paid beyond fare and surcharge, relative to the fare.

    No tip column is read: the residual includes every other fee. It is 0
    when the total is not positive (refunds, voids, NULL totals), and NULL
    when the total is positive but the fare is 0 or NULL or the surcharge is
    NULL.
    """
    return (F.when(total > 0, F.try_divide(total - fare - surcharge, fare))
            .otherwise(F.lit(0.0)))


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
