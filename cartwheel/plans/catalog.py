"""The product catalog: unnesting, taxonomy, conflicts and a merged product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.taxonomy import OTHER_CATEGORY, map_taxonomy
from cartwheel.plans.purchases import catalog_entries

PRODUCT_TABLE_COLUMNS = ["product_id", "category", "price", "batch_id", "n_entries", "conflicting"]


def read_catalog(catalog_lines: DataFrame) -> DataFrame:
    """One row per product entry as exported, with its line's batch and time."""
    return catalog_entries(catalog_lines).select(
        "product_id", "category", "price", "batch_id", "exported_at"
    )


def taxonomy_of_catalog(catalog_lines: DataFrame, category_map: DataFrame) -> DataFrame:
    """Each distinct catalog category (NULL included) with its main category."""
    cats = catalog_entries(catalog_lines).select("category").distinct()
    return map_taxonomy(cats, category_map, "category", "main_category", OTHER_CATEGORY)


def _entry_stats(entries: DataFrame) -> DataFrame:
    """Per product id: entries, distinct (category, price) pairs and extremes."""
    return entries.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.collect_set(F.struct("category", "price")).alias("_variants"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def catalog_conflicts(catalog_lines: DataFrame) -> DataFrame:
    """Product ids listed more than once whose entries disagree on category or price.

    NULL equals NULL; text is compared exactly.  ``collect_set`` keeps NULL
    fields inside the struct, so a NULL price is a variant of its own.
    """
    stats = _entry_stats(catalog_entries(catalog_lines))
    return stats.where((F.col("n_entries") >= 2) & (F.size("_variants") > 1)).select(
        "product_id", "n_entries", "categories", "min_price", "max_price"
    )


def product_state(entries: DataFrame) -> DataFrame:
    """Product-table rows from catalog entries (with hidden merge columns).

    The winner is the entry with the latest export, then the greatest batch,
    then the later array position.  ``_variants`` keeps the distinct
    (category, price) pairs, so a later merge can tell whether entries of
    different batches disagree.
    """
    best = F.max(
        F.struct(
            F.col("exported_at").alias("t"),
            F.col("batch_id").alias("b"),
            F.col("entry_pos").alias("p"),
            F.col("category").alias("category"),
            F.col("price").alias("price"),
        )
    )
    return entries.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        best.alias("_w"),
        F.count(F.lit(1)).alias("n_entries"),
        F.collect_set(F.struct("category", "price")).alias("_variants"),
    )


def merge_products(table: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge catalog entries into a product table keyed by product id.

    Winner choice, entry counts and the set of variants are all associative,
    so applying catalog lines in any grouping or order gives the same table.
    """
    incoming = product_state(entries)
    if table is None:
        return incoming
    both = table.select("product_id", "_w", "n_entries", "_variants").unionByName(incoming)
    return both.groupBy("product_id").agg(
        F.max("_w").alias("_w"),
        F.sum("n_entries").alias("n_entries"),
        F.array_distinct(F.flatten(F.collect_list("_variants"))).alias("_variants"),
    )


def public_products(state: DataFrame) -> DataFrame:
    """The product table as users see it."""
    return state.select(
        "product_id",
        F.col("_w.category").alias("category"),
        F.col("_w.price").alias("price"),
        F.col("_w.b").alias("batch_id"),
        F.col("n_entries").cast("long").alias("n_entries"),
        (F.size("_variants") > 1).alias("conflicting"),
    )


def merge_catalog_products(catalog_lines: DataFrame) -> DataFrame:
    """One current entry per product id, the latest export winning."""
    return public_products(merge_products(None, catalog_entries(catalog_lines)))
