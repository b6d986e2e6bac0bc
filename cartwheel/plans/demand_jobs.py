"""Demand jobs.  Each ``*_job(spark, base_dir)`` reads the tables in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import demand
from cartwheel.plans.customers import sold_items
from cartwheel.plans.inputs import load_catalog, load_category_map, load_records


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sold_items(
        load_records(spark, base_dir), load_catalog(spark, base_dir), load_category_map(spark, base_dir)
    )


def demand_shifts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each main category's demand moved to another lasting level."""
    return demand.demand_shifts(_sales(spark, base_dir))


def demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly demand of each main category for a quarter ahead, next to what then sold."""
    return demand.demand_forecast(_sales(spark, base_dir))
