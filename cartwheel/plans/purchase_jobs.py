"""Jobs over purchase facts and the catalog.

Each ``*_job(spark, base_dir)`` reads the tables in ``base_dir``; the
``*_SQL`` constants state the same result in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import catalog as cat
from cartwheel.plans import purchases as P
from cartwheel.plans import sql_macros as M
from cartwheel.plans import users
from cartwheel.plans.inputs import load_catalog, load_category_map, load_facts, load_records
from cartwheel.session import run_dir
from cartwheel.sources.versions import merge_into
from cartwheel.sources.sinks import write_table

FACTS = M.FACTS


def flatten_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase facts with seeded labels, written as a table and returned."""
    return write_table(load_facts(spark, base_dir), f"{run_dir(spark, 'flatten_purchases')}/facts")


FLATTEN_PURCHASES_SQL = f"SELECT * FROM {FACTS}"


def record_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per purchased item element with its position."""
    items = P.record_items(load_records(spark, base_dir))
    return items.select("id", "timestamp", "item_pos", "item_id", F.col("purchase_category").alias("category"))


RECORD_ITEMS_SQL = (
    f"SELECT id, timestamp, CAST(item_pos AS INTEGER) AS item_pos, item_id, "
    f"{M.json_text('j', '$.category')} AS category FROM {M.items_from(M.PARSED_RECORDS)}"
)


def assign_payment_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded payment method per item element."""
    return P.label_items(load_records(spark, base_dir)).select(
        "id", "timestamp", F.col("item_pos").cast("int").alias("item_pos"), "payment_method"
    )


ASSIGN_PAYMENT_LABELS_SQL = (
    f"SELECT id, timestamp, CAST(item_pos AS INTEGER) AS item_pos, {M.payment()} AS payment_method "
    f"FROM {M.items_from(M.PARSED_RECORDS)}"
)


def assign_refund_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded refund status per item element."""
    return P.label_items(load_records(spark, base_dir)).select(
        "id", "timestamp", F.col("item_pos").cast("int").alias("item_pos"), "purchase_status"
    )


ASSIGN_REFUND_STATUS_SQL = (
    f"SELECT id, timestamp, CAST(item_pos AS INTEGER) AS item_pos, {M.status()} AS purchase_status "
    f"FROM {M.items_from(M.PARSED_RECORDS)}"
)


# ----------------------------------------------------------------- catalog

_ENTRIES = "(SELECT p.id AS product_id, p.category, p.price, batch_id, exported_at FROM (SELECT batch_id, exported_at, unnest(products) AS p FROM product_catalog))"


def read_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalog entry as exported."""
    return cat.read_catalog(load_catalog(spark, base_dir))


READ_CATALOG_SQL = f"SELECT * FROM {_ENTRIES}"


def map_taxonomy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main category of each distinct catalog category."""
    return cat.taxonomy_of_catalog(load_catalog(spark, base_dir), load_category_map(spark, base_dir))


MAP_TAXONOMY_SQL = (
    f"SELECT c.category, coalesce(m.main_category, '其他') AS main_category FROM "
    f"(SELECT DISTINCT category FROM {_ENTRIES}) c LEFT JOIN category_map m ON c.category = m.leaf_category"
)


def catalog_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products listed more than once with disagreeing entries."""
    return cat.catalog_conflicts(load_catalog(spark, base_dir))


CATALOG_CONFLICTS_SQL = (
    "SELECT product_id, count(*) AS n_entries, list_sort(list_distinct(list(category))) AS categories, "
    f"min(price) AS min_price, max(price) AS max_price FROM {_ENTRIES} WHERE product_id IS NOT NULL "
    "GROUP BY product_id HAVING count(*) >= 2 AND count(DISTINCT (category, price)) > 1"
)


def merge_catalog_products_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Current entry per product id, merged into the product table in ``folder``.

    Without a folder the job starts a new table.
    """
    entries = P.catalog_entries(load_catalog(spark, base_dir))
    folder = folder or f"{run_dir(spark, 'merge_catalog_products')}/products"
    return cat.public_products(
        merge_into(spark, folder, lambda table: cat.merge_products(table, entries))
    )


def unmatched_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item ids the catalog does not know, with their counts."""
    return P.unmatched_items(load_records(spark, base_dir), load_catalog(spark, base_dir))


UNMATCHED_ITEMS_SQL = (
    f"SELECT item_id, count(*) AS n FROM {M.items_from(M.PARSED_RECORDS)} WHERE item_id IS NOT NULL "
    f"AND item_id NOT IN (SELECT product_id FROM {_ENTRIES} WHERE product_id IS NOT NULL) GROUP BY item_id"
)


def approx_top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids with at least 1% of all item occurrences."""
    return P.top_products(load_records(spark, base_dir), 0.01)


# ------------------------------------------------------------ fact reports


def high_value_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items priced above 5000 per payment method."""
    return P.high_value_payments(load_facts(spark, base_dir))


HIGH_VALUE_PAYMENTS_SQL = (
    f"SELECT payment_method, count(*) AS n FROM {FACTS} WHERE price > 5000 "
    "GROUP BY 1 ORDER BY n DESC, payment_method"
)


def seasonality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows per quarter and main category."""
    return P.seasonality(load_facts(spark, base_dir))


SEASONALITY_SQL = (
    f"SELECT CAST(quarter(purchase_date) AS INTEGER) AS quarter, main_category, count(*) AS n "
    f"FROM {FACTS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"
)


def monthly_category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows per month and main category."""
    return P.calendar_counts(load_facts(spark, base_dir), "month")


MONTHLY_CATEGORY_COUNTS_SQL = (
    f"SELECT CAST(month(purchase_date) AS INTEGER) AS month, main_category, count(*) AS n FROM {FACTS} GROUP BY 1, 2"
)


def weekday_category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows per weekday (Sunday = 1) and main category."""
    return P.calendar_counts(load_facts(spark, base_dir), "weekday")


WEEKDAY_CATEGORY_COUNTS_SQL = (
    f"SELECT CAST(dayofweek(purchase_date) + 1 AS INTEGER) AS weekday, main_category, count(*) AS n "
    f"FROM {FACTS} GROUP BY 1, 2"
)


def category_price_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price profile per main category."""
    return P.category_price_summary(load_facts(spark, base_dir))


CATEGORY_PRICE_SUMMARY_SQL = (
    "SELECT main_category, count(*) AS n_rows, count(price) AS n_priced, min(price) AS min_price, "
    f"avg(price) AS avg_price, max(price) AS max_price FROM {FACTS} GROUP BY 1"
)


def refund_rate_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refund counts and share per main category."""
    return P.refund_rate_by_category(load_facts(spark, base_dir))


REFUND_RATE_BY_CATEGORY_SQL = (
    "SELECT main_category, count(*) AS n_rows, CAST(count_if(purchase_status = '已退款') AS BIGINT) AS n_refunded, "
    "CAST(count_if(purchase_status = '部分退款') AS BIGINT) AS n_partial, "
    "(count_if(purchase_status = '已退款') + count_if(purchase_status = '部分退款')) / count(*) AS refund_share "
    f"FROM {FACTS} GROUP BY 1"
)


def province_category_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional demand: fact rows and buyers per province and main category."""
    return P.province_category_mix(load_facts(spark, base_dir))


PROVINCE_CATEGORY_MIX_SQL = (
    f"SELECT {M.PROVINCE} AS province, main_category, count(*) AS n_rows, count(DISTINCT id) AS n_users "
    f"FROM {FACTS} GROUP BY 1, 2"
)


def monthly_refund_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refund counts and share per purchase month."""
    return P.monthly_refund_trend(load_facts(spark, base_dir))


MONTHLY_REFUND_TREND_SQL = (
    "SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS n_rows, "
    "CAST(count_if(purchase_status = '已退款') AS BIGINT) AS n_refunded, "
    "CAST(count_if(purchase_status = '部分退款') AS BIGINT) AS n_partial, "
    "(count_if(purchase_status = '已退款') + count_if(purchase_status = '部分退款')) / count(*) AS refund_share "
    f"FROM {FACTS} GROUP BY 1"
)


def approx_distinct_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per main category."""
    return P.approx_distinct_buyers(load_facts(spark, base_dir))


def approx_price_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median and p90 price per main category."""
    return P.approx_price_quantiles(load_facts(spark, base_dir))


def user_purchase_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user records, fact rows, spend and first/last dates."""
    return P.user_purchase_summary(load_records(spark, base_dir), load_facts(spark, base_dir))


USER_PURCHASE_SUMMARY_SQL = (
    f"SELECT r.id, r.n_records, coalesce(f.n_fact_rows, 0) AS n_fact_rows, f.spend, r.first_date, r.last_date FROM "
    f"(SELECT id, count(*) AS n_records, min({M.utc_date('timestamp')}) AS first_date, "
    f"max({M.utc_date('timestamp')}) AS last_date FROM user_records GROUP BY id) r LEFT JOIN "
    f"(SELECT id, count(*) AS n_fact_rows, sum(price) AS spend FROM {FACTS} GROUP BY id) f ON r.id = f.id"
)


def segment_category_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-category demand inside and outside the exact high-value segment."""
    records = load_records(spark, base_dir)
    t = users.segment_thresholds(users.clean_users(records, users.DEFAULT_AS_OF), exact=True)
    return users.segment_category_mix(load_facts(spark, base_dir), t)


def _segment_mix_sql() -> str:
    from cartwheel.plans.user_jobs import CLEAN_USERS_SQL

    thresholds = (
        f"(SELECT quantile_disc(income, 0.8) AS ti, quantile_disc(credit_score, 0.8) AS tc, "
        f"quantile_disc(reg_days, 0.2) AS td FROM ({CLEAN_USERS_SQL}) WHERE income > 0)"
    )
    clean_income = "CASE WHEN f.income < 0 THEN 0.0 ELSE f.income END"
    reg_days = f"CAST(DATE '{users.DEFAULT_AS_OF}' - {M.date_of('f.registration_date')} AS INTEGER)"
    flag = (
        f"coalesce({clean_income} > 0 AND {clean_income} >= t.ti AND f.credit_score >= t.tc "
        f"AND {reg_days} <= t.td, false)"
    )
    return (
        f"SELECT {flag} AS in_segment, f.main_category, count(*) AS n FROM {FACTS} f, {thresholds} t "
        "GROUP BY 1, 2"
    )


SEGMENT_CATEGORY_MIX_SQL = _segment_mix_sql()


def audit_basket_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks on the payment-basket input."""
    return P.audit_basket_inputs(load_facts(spark, base_dir))


AUDIT_BASKET_INPUTS_SQL = (
    "SELECT count(*) AS n_rows, CAST(count_if(payment_method IS NULL) AS BIGINT) AS null_payment, "
    "CAST(count_if(main_category IS NULL) AS BIGINT) AS null_category, "
    "count(DISTINCT CASE WHEN payment_method IS NOT NULL AND main_category IS NOT NULL THEN payment_method END) AS n_baskets, "
    f"CAST(0 AS BIGINT) AS empty_baskets FROM {FACTS}"
)


def describe_purchase_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """count/mean/stddev/min/max of payment method and main category."""
    return P.describe_purchase_columns(load_facts(spark, base_dir))


_BOTH = f"(SELECT * FROM {FACTS} WHERE payment_method IS NOT NULL AND main_category IS NOT NULL)"
DESCRIBE_PURCHASE_COLUMNS_SQL = (
    "SELECT 'count' AS summary, CAST(count(payment_method) AS VARCHAR) AS payment_method, "
    f"CAST(count(main_category) AS VARCHAR) AS main_category FROM {_BOTH} "
    "UNION ALL SELECT 'mean', NULL, NULL UNION ALL SELECT 'stddev', NULL, NULL "
    f"UNION ALL SELECT 'min', min(payment_method), min(main_category) FROM {_BOTH} "
    f"UNION ALL SELECT 'max', max(payment_method), max(main_category) FROM {_BOTH}"
)
