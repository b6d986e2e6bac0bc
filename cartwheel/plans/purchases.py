"""Purchase facts: one row per purchased item, enriched from the catalog.

The purchase JSON is parsed once per record.  The catalog side (a dimension
that does not grow with the records) is unnested and rolled up to main
categories; Spark broadcasts it or shuffles both sides, by its size in bytes.  Labels are seeded hashes of the row key, so the facts
are the same however the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import utc_date
from cartwheel.functions.labels import DEFAULT_SEED, payment_label, refund_label
from cartwheel.functions.purchase import with_purchase
from cartwheel.functions.taxonomy import OTHER_CATEGORY, map_taxonomy
from cartwheel.session import attach_one_row
from cartwheel.sources.tables import PROFILE_COLUMNS

FACT_COLUMNS = [
    "id",
    "timestamp",
    *PROFILE_COLUMNS,
    "item_pos",
    "item_id",
    "category",
    "price",
    "main_category",
    "payment_method",
    "purchase_date",
    "purchase_status",
]


def catalog_entries(catalog_lines: DataFrame) -> DataFrame:
    """Every product entry of every catalog line, as exported.

    Columns: product_id, category, price, batch_id, exported_at, entry_pos.
    Lines whose ``products`` is NULL or empty give no rows; repeats are kept.
    """
    return catalog_lines.select(
        "batch_id", "exported_at", F.posexplode("products").alias("entry_pos", "p")
    ).select(
        F.col("p.id").alias("product_id"),
        F.col("p.category").alias("category"),
        F.col("p.price").alias("price"),
        "batch_id",
        "exported_at",
        "entry_pos",
    )


def record_items(
    records: DataFrame, keep: list[str] | None = None, with_category: bool = True
) -> DataFrame:
    """One row per element of ``items`` in each record's purchase JSON.

    ``item_pos`` counts from 0; ``item_id`` is NULL when the element's id is
    absent or not a JSON integer; ``purchase_category`` is the record's own
    JSON category, left out without ``with_category``.  Malformed, NULL or '' text and NULL, empty or missing
    ``items`` give no rows.  ``keep`` lists record columns to carry along.
    """
    keep = keep if keep is not None else ["id", "timestamp"]
    category = [F.col("_p.category").alias("purchase_category")] if with_category else []
    fields = ["items", "category"] if with_category else ["items"]
    exploded = with_purchase(records, *keep, fields=fields).select(
        *keep, F.posexplode("_p.items").alias("item_pos", "_item"), *category
    )
    return exploded.select(
        *keep, "item_pos", F.col("_item.id").alias("item_id"), *exploded.columns[len(keep) + 2 :]
    )


def enriched_catalog(catalog_lines: DataFrame, category_map: DataFrame) -> DataFrame:
    """Catalog entries keyed by product id with their main category."""
    entries = catalog_entries(catalog_lines).select(
        F.col("product_id").alias("_product_id"), "category", "price"
    )
    return map_taxonomy(entries, category_map, "category", "main_category")


def join_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of item rows (``item_id``) to catalog entries (``_product_id``).

    Unknown and NULL ids keep one row with NULL catalog fields; an id listed
    k times gives k rows.  When the catalog is too large to broadcast, adaptive
    execution splits a hot id.
    """
    return items.join(catalog, items["item_id"] == catalog["_product_id"], "left").drop("_product_id")


def flatten_purchases(
    records: DataFrame,
    catalog_lines: DataFrame,
    category_map: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Purchase facts with ``FACT_COLUMNS``.

    One row per item element per catalog entry with its id (an id listed k
    times gives k rows); an item without a catalog entry keeps one row with
    NULL category and price.  ``main_category`` is the taxonomy's main
    category of the catalog category, else other; ``purchase_date`` is the
    UTC date of the record; ``payment_method`` and ``purchase_status`` are
    seeded labels of ``(id, timestamp, item_pos)``.
    """
    items = record_items(records, ["id", "timestamp", *PROFILE_COLUMNS], with_category=False)
    joined = join_catalog(items, enriched_catalog(catalog_lines, category_map))
    return joined.select(
        "id",
        "timestamp",
        *PROFILE_COLUMNS,
        "item_pos",
        "item_id",
        "category",
        "price",
        F.coalesce(F.col("main_category"), F.lit(OTHER_CATEGORY)).alias("main_category"),
        payment_label("id", "timestamp", "item_pos", seed).alias("payment_method"),
        utc_date("timestamp").alias("purchase_date"),
        refund_label("id", "timestamp", "item_pos", seed).alias("purchase_status"),
    )


def label_items(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Item elements with both seeded labels, without the catalog."""
    items = record_items(records, with_category=False)
    return items.select(
        "id",
        "timestamp",
        "item_pos",
        payment_label("id", "timestamp", "item_pos", seed).alias("payment_method"),
        refund_label("id", "timestamp", "item_pos", seed).alias("purchase_status"),
    )


# ---------------------------------------------------------------- reports


def high_value_payments(facts: DataFrame, min_price: float = 5000.0) -> DataFrame:
    """Item rows priced strictly above ``min_price`` per payment method, largest first."""
    return (
        facts.where((F.col("price") > min_price) & F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("payment_method").asc())
    )


_GRAINS = {
    "quarter": F.quarter,
    "month": F.month,
    "weekday": F.dayofweek,
}


def calendar_counts(facts: DataFrame, grain: str = "quarter") -> DataFrame:
    """Item rows per calendar ``grain`` of the purchase date and main category.

    Years are pooled; a NULL date is a group of its own, sorted first.
    ``weekday`` runs from Sunday = 1 to Saturday = 7.
    """
    part = _GRAINS[grain](F.col("purchase_date")).cast("int")
    return (
        facts.groupBy(part.alias(grain), F.col("main_category"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col(grain).asc_nulls_first(), F.col("main_category").asc())
    )


def seasonality(facts: DataFrame) -> DataFrame:
    """Item rows per quarter and main category."""
    return calendar_counts(facts, "quarter")


def category_price_summary(facts: DataFrame) -> DataFrame:
    """Rows, priced rows and min/avg/max catalog price per main category."""
    return facts.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


REFUNDED = "已退款"
PARTLY_REFUNDED = "部分退款"


def refund_rate_by_category(facts: DataFrame) -> DataFrame:
    """Refunded and partly refunded rows per main category, with their share."""
    status = F.col("purchase_status")
    return (
        facts.groupBy("main_category")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(status == REFUNDED).alias("n_refunded"),
            F.count_if(status == PARTLY_REFUNDED).alias("n_partial"),
        )
        .withColumn(
            "refund_share",
            (F.col("n_refunded") + F.col("n_partial")) / F.col("n_rows"),
        )
    )


def province_category_mix(facts: DataFrame) -> DataFrame:
    """Fact rows and distinct buyers per buyer province and main category.

    The province is the address prefix ending in the province character
    ('' when none, NULL for no address).  Distinct buyers are de-duplicated
    per (province, category, user) map-side, so a heavy user costs one row
    per task.
    """
    from cartwheel.functions.text import extract_province

    return facts.groupBy(
        extract_province("chinese_address").alias("province"), F.col("main_category")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_users"))


def monthly_refund_trend(facts: DataFrame) -> DataFrame:
    """Refunded and partly refunded fact rows per purchase month, with the share.

    ``month`` is the first day of the purchase month; facts without a date
    form one group with a NULL month.
    """
    status = F.col("purchase_status")
    return (
        facts.groupBy(F.trunc("purchase_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(status == REFUNDED).alias("n_refunded"),
            F.count_if(status == PARTLY_REFUNDED).alias("n_partial"),
        )
        .withColumn("refund_share", (F.col("n_refunded") + F.col("n_partial")) / F.col("n_rows"))
    )


def approx_distinct_buyers(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct users per main category."""
    return facts.groupBy("main_category").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("n_users_approx")
    )


def approx_price_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketched median and 90th-percentile price per main category."""
    q = F.percentile_approx("price", F.array(F.lit(0.5), F.lit(0.9)), F.lit(accuracy))
    return (
        facts.where(F.col("price").isNotNull())
        .groupBy("main_category")
        .agg(q.alias("q"))
        .select("main_category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def user_purchase_summary(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Per user: records, fact rows, spend at catalog prices, first and last dates.

    Both sides are aggregated to one row per user before they meet, so the
    join is between two per-user tables, never between raw rows.
    """
    per_record = records.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(utc_date("timestamp")).alias("first_date"),
        F.max(utc_date("timestamp")).alias("last_date"),
    )
    per_fact = facts.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_fact_rows"), F.sum("price").alias("spend")
    )
    return per_record.join(per_fact, "id", "left").select(
        "id",
        "n_records",
        F.coalesce(F.col("n_fact_rows"), F.lit(0)).cast("long").alias("n_fact_rows"),
        "spend",
        "first_date",
        "last_date",
    )


def daily_active_buyers(records: DataFrame) -> DataFrame:
    """Records and distinct users per UTC purchase day (NULL day included)."""
    return records.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_users")
    )


def unmatched_items(records: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Item ids the catalog does not know, with their occurrence counts.

    Occurrences are counted per id first (a partial aggregation, so a hot id
    costs one row per task), then anti-joined with the catalog's ids.
    """
    counts = (
        record_items(records, keep=[], with_category=False)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = catalog_entries(catalog_lines).select(F.col("product_id").alias("item_id")).distinct()
    return counts.join(known, "item_id", "left_anti")


def describe_purchase_columns(facts: DataFrame) -> DataFrame:
    """count/mean/stddev/min/max of payment method and main category, as text."""
    clean = facts.where(
        F.col("payment_method").isNotNull() & F.col("main_category").isNotNull()
    ).select("payment_method", "main_category")
    return clean.describe("payment_method", "main_category")


def audit_basket_inputs(
    facts: DataFrame, key: str = "payment_method", item: str = "main_category"
) -> DataFrame:
    """One row of checks on a basket input before mining.

    Rows, rows with a NULL key, rows with a NULL item, the number of baskets
    (distinct keys with both present) and baskets holding no item.
    """
    # One small row per pair gives every figure, so the facts are read once.
    pairs = facts.groupBy(key, item).agg(F.count(F.lit(1)).alias("n"))
    no_key, no_item = F.col(key).isNull(), F.col(item).isNull()
    zero = F.lit(0).cast("long")
    return pairs.agg(
        F.coalesce(F.sum("n"), zero).alias("n_rows"),
        F.coalesce(F.sum(F.when(no_key, F.col("n"))), zero).alias("null_payment"),
        F.coalesce(F.sum(F.when(no_item, F.col("n"))), zero).alias("null_category"),
        F.count_distinct(F.when(~no_item, F.col(key))).alias("n_baskets"),
        # A basket exists through its items, so none can be empty.
        zero.alias("empty_baskets"),
    )


def top_products(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product ids making up at least ``min_share`` of all item occurrences.

    Counts are exact per id (partial aggregation keeps a hot id to one row
    per task); the total comes from the same per-id counts.
    """
    counts = (
        record_items(records, keep=[], with_category=False)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_approx"))
    )
    total = counts.agg(F.sum("n_approx").alias("_t"))
    return (
        attach_one_row(counts, total)
        .where(F.col("n_approx") >= F.lit(min_share) * F.col("_t"))
        .drop("_t")
    )
