"""Rolling leaf categories up to main categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Main category of anything the taxonomy does not list, NULL included ("other").
OTHER_CATEGORY = "其他"


def map_taxonomy(
    df: DataFrame,
    category_map: DataFrame,
    category_col: str = "category",
    out_col: str = "main_category",
    default: str = OTHER_CATEGORY,
) -> DataFrame:
    """Add ``out_col``: the main category of ``category_col`` by exact match.

    Case and white space matter.  Unknown, padded and NULL categories get
    ``default``, so the result is never NULL.

    A leaf listed more than once belongs to the first of its main categories
    by name, so every row of ``df`` is kept exactly once.
    """
    tax = (
        category_map.where(F.col("leaf_category").isNotNull())
        .groupBy(F.col("leaf_category").alias("_leaf"))
        .agg(F.min("main_category").alias("_main"))
    )
    joined = df.join(tax, F.col(category_col) == F.col("_leaf"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_main"), F.lit(default))).drop(
        "_leaf", "_main"
    )
