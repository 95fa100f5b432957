"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once a row, however often it is used.

    Unlike a column of its own, the value stays bound when the optimizer moves
    a later filter below the step that uses it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
