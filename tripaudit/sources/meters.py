"""Charges and refunds as the meters of the yellow fleet send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.schemas import METER_MESSAGES
from tripaudit.sources.trips import read_parquet_or_empty, table_path


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """All meter messages under ``root``; none if the table is absent."""
    return read_parquet_or_empty(spark, table_path(root, "meter_messages"), METER_MESSAGES)
