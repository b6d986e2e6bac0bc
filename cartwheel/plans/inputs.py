"""Loading the three input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.labels import DEFAULT_SEED
from cartwheel.plans.purchases import flatten_purchases
from cartwheel.sources.tables import (
    read_catalog_lines,
    read_category_map,
    read_user_records,
    table_path,
)

USER_RECORDS = "user_records"
PRODUCT_CATALOG = "product_catalog"
CATEGORY_MAP = "category_map"


def load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_user_records(spark, table_path(base_dir, USER_RECORDS))


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_catalog_lines(spark, table_path(base_dir, PRODUCT_CATALOG))


def load_category_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_category_map(spark, table_path(base_dir, CATEGORY_MAP))


def load_facts(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Purchase facts of the tables in ``base_dir`` (computed, not stored)."""
    return flatten_purchases(
        load_records(spark, base_dir),
        load_catalog(spark, base_dir),
        load_category_map(spark, base_dir),
        seed=seed,
    )
