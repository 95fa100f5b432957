"""Statistical aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation from population moments, as an aggregate.

    Feed it rows where both sides are non-NULL. Unlike ``corr`` under ANSI
    mode it never raises: it is NULL with fewer than two rows or when either
    side is constant.
    """
    denom = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(F.count(x) >= 2, F.try_divide(F.covar_pop(x, y), F.nullif(denom, F.lit(0.0))))
