"""Inputs shared by the named queries: trips read from a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripaudit.operators.fraud import classify, fraud_rules, with_metrics
from tripaudit.params import DEFAULT, AuditParams
from tripaudit.sources.trips import scan_trips


def target_trips(spark: SparkSession, root: str, params: AuditParams = DEFAULT) -> DataFrame:
    """Both fleets' records from files naming a target-year month."""
    return scan_trips(spark, root, years=[params.target_year], fleets=params.fleets)


def all_trips(spark: SparkSession, root: str, params: AuditParams = DEFAULT) -> DataFrame:
    """Both fleets' records from every file."""
    return scan_trips(spark, root, years=None, fleets=params.fleets)


def process(trips: DataFrame, params: AuditParams = DEFAULT) -> DataFrame:
    """Trips with metrics, fraud flag and reason."""
    return classify(with_metrics(trips), fraud_rules(params))


def processed_target(spark: SparkSession, root: str, params: AuditParams = DEFAULT) -> DataFrame:
    """Classified target-year trips."""
    return process(target_trips(spark, root, params), params)


def processed_all(spark: SparkSession, root: str, params: AuditParams = DEFAULT) -> DataFrame:
    """Classified trips of every file."""
    return process(all_trips(spark, root, params), params)
