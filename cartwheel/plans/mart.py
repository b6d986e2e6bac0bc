"""The reporting tables: versioned users, current products and purchased items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.taxonomy import OTHER_CATEGORY, map_taxonomy
from cartwheel.operators.asof import latest_mark
from cartwheel.plans import sql_macros as M
from cartwheel.plans.catalog import merge_catalog_products
from cartwheel.plans.inputs import load_catalog, load_category_map, load_records
from cartwheel.plans.profiles import profile_history
from cartwheel.plans.purchases import record_items
from cartwheel.plans.user_jobs import PROFILE_HISTORY_SQL
from cartwheel.session import run_dir
from cartwheel.sources.sinks import write_table
from cartwheel.sources.versions import next_version, publish


def purchase_facts(
    records: DataFrame, users: DataFrame, products: DataFrame, category_map: DataFrame
) -> DataFrame:
    """One row per purchased item, tied to its product and to the buyer's profile of that time.

    ``users`` is a profile history and ``products`` a product table.
    ``version_from`` is the start of the version that held when the record was
    sent (NULL without a timestamp).  Records equal in every column are one
    purchase, so sending a record again changes nothing.
    """
    starts = users.select("id", F.col("valid_from").alias("timestamp")).distinct()
    once = records.distinct().select("id", "timestamp", "purchase_history")
    dated = latest_mark(once, starts, "id", "timestamp", "version_from")
    items = record_items(dated, ["id", "timestamp", "version_from"], with_category=False)
    current = map_taxonomy(products, category_map).select(
        F.col("product_id").alias("_product"), "price", "main_category"
    )
    return items.join(current, F.col("item_id") == F.col("_product"), "left").select(
        "id",
        "timestamp",
        "item_pos",
        "item_id",
        F.col("_product").isNotNull().alias("known"),
        "price",
        F.coalesce("main_category", F.lit(OTHER_CATEGORY)).alias("main_category"),
        "version_from",
    )


def check_references(facts: DataFrame, users: DataFrame, products: DataFrame) -> None:
    """Raise ValueError if a fact names a user version or a product that isn't in its table."""
    versions = users.select("id", F.col("valid_from").alias("version_from"))
    named = facts.where("version_from is not null").select("id", "version_from").distinct()
    sold = facts.where("known").select(F.col("item_id").alias("product_id")).distinct()
    lost = {
        "user versions": named.join(versions, ["id", "version_from"], "left_anti").count(),
        "products": sold.join(products, "product_id", "left_anti").count(),
    }
    if any(lost.values()):
        missing = ", ".join(f"{n} {what}" for what, n in lost.items() if n)
        raise ValueError(f"the facts name {missing} that their table does not hold")


def build_mart(
    records: DataFrame, catalog_lines: DataFrame, category_map: DataFrame, folder: str
) -> DataFrame:
    """Write the tables ``users``, ``products`` and ``facts`` and return the facts.

    All three lie in one new version ``v=<n>`` of ``folder``.  It counts as
    finished, and so takes the place of the one before, only once its references
    are checked: readers never see tables of different runs.
    """
    spark = records.sparkSession
    target = next_version(spark, folder)
    users = write_table(profile_history(records), f"{target}/users")
    products = write_table(merge_catalog_products(catalog_lines), f"{target}/products")
    facts = write_table(purchase_facts(records, users, products, category_map), f"{target}/facts")
    check_references(facts, users, products)
    publish(spark, target)
    return facts


def purchase_mart_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Build the reporting tables in ``folder``; without one, in a fresh run folder."""
    return build_mart(
        load_records(spark, base_dir),
        load_catalog(spark, base_dir),
        load_category_map(spark, base_dir),
        folder or f"{run_dir(spark, 'purchase_mart')}/mart",
    )


PURCHASE_MART_SQL = f"""
WITH versions AS ({PROFILE_HISTORY_SQL}),
entries AS (
    SELECT exported_at, batch_id, unnest(products) AS p, unnest(range(len(products))) AS pos
    FROM product_catalog),
products AS (
    SELECT p.id AS product_id, p.category AS category, p.price AS price FROM entries WHERE p.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.id ORDER BY exported_at DESC, batch_id DESC, pos DESC) = 1),
once AS (SELECT *, {M.PURCHASE_JSON} AS j FROM (SELECT DISTINCT * FROM user_records))
SELECT i.id, i.timestamp, CAST(i.item_pos AS INTEGER) AS item_pos, i.item_id,
    p.product_id IS NOT NULL AS known, p.price,
    coalesce(m.main_category, '{OTHER_CATEGORY}') AS main_category, v.valid_from AS version_from
FROM {M.items_from('once')} i
LEFT JOIN products p ON i.item_id = p.product_id
LEFT JOIN category_map m ON p.category = m.leaf_category
LEFT JOIN versions v ON v.id = i.id AND i.timestamp >= v.valid_from
    AND (v.valid_to IS NULL OR i.timestamp < v.valid_to)
"""
