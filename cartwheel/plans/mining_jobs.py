"""Jobs of the purchase-mining analyses, and the mining report.

Each ``*_job(spark, base_dir)`` reads the tables in ``base_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import mining
from cartwheel.plans import purchases as P
from cartwheel.plans import sql_macros as M
from cartwheel.plans.inputs import load_facts, load_records
from cartwheel.session import run_dir
from cartwheel.sources.sinks import read_jsonl, replace_jsonl, write_table
from cartwheel.sources.tables import read_catalog_json


def _itemsets_sql(baskets: str, min_support: float) -> str:
    """Frequent itemsets by enumerating every subset of every basket.

    Only suitable for small baskets (category baskets); ``baskets`` must give
    a column ``items`` of sorted distinct items.
    """
    return (
        f"WITH b AS ({baskets}), n AS (SELECT count(*) AS n FROM b), "
        "s AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items "
        "FROM b, range(1, CAST(1 AS BIGINT) << len(items)) r(m)) "
        "SELECT items, count(*) AS freq FROM s GROUP BY items "
        f"HAVING count(*) >= (SELECT ceil(CAST({min_support!r} AS DOUBLE) * n) FROM n)"
    )


def _rules_sql(baskets: str, min_support: float, min_confidence: float) -> str:
    """Association rules X => {y} from the enumerated frequent itemsets."""
    return (
        f"WITH f AS ({_itemsets_sql(baskets, min_support)}), n AS (SELECT count(*) AS n FROM ({baskets})), "
        "r AS (SELECT list_filter(f.items, lambda x: x <> t.y) AS antecedent, [t.y] AS consequent, "
        "f.freq AS fxy FROM f, unnest(f.items) AS t(y) WHERE len(f.items) >= 2) "
        "SELECT r.antecedent, r.consequent, fxy / fx.freq AS confidence, "
        "(fxy / fx.freq) / (fy.freq / n.n) AS lift, fxy / n.n AS support "
        "FROM r JOIN f fx ON fx.items = r.antecedent JOIN f fy ON fy.items = r.consequent, n "
        f"WHERE fxy / fx.freq >= CAST({min_confidence!r} AS DOUBLE)"
    )


_USER_BASKETS = f"SELECT id, list_sort(list_distinct(list(main_category))) AS items FROM {M.FACTS} GROUP BY id"
_REFUND_BASKETS = (
    f"SELECT id, list_sort(list_distinct(list(main_category))) AS items FROM {M.FACTS} "
    "WHERE purchase_status IN ('已退款', '部分退款') GROUP BY id"
)
_PAYMENT_BASKETS = (
    f"SELECT payment_method, list_sort(list_distinct(list(main_category))) AS items FROM {M.FACTS} "
    "WHERE payment_method IS NOT NULL GROUP BY payment_method"
)
_RECORD_CATEGORY_BASKETS = (
    "SELECT id, list_sort(list_distinct(list(cat))) AS items FROM "
    f"(SELECT id, {M.json_text('j', '$.category')} AS cat FROM {M.PARSED_RECORDS} "
    "WHERE json_type(j, '$.items') = 'ARRAY' AND json_array_length(j, '$.items') > 0) "
    "WHERE cat IS NOT NULL GROUP BY id"
)


def user_category_baskets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.user_category_baskets(load_facts(spark, base_dir))


USER_CATEGORY_BASKETS_SQL = (
    "SELECT id, list_sort(list_distinct(list(main_category))) AS items, "
    f"CAST(count(DISTINCT main_category) AS INTEGER) AS n_items FROM {M.FACTS} GROUP BY id"
)


def user_category_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.user_category_sequences(load_facts(spark, base_dir))


USER_CATEGORY_SEQUENCES_SQL = (
    "SELECT id, list(main_category ORDER BY purchase_date NULLS FIRST, timestamp NULLS FIRST, "
    f"item_pos, main_category) AS sequence, CAST(count(*) AS INTEGER) AS n_steps FROM {M.FACTS} GROUP BY id"
)


def frequent_itemsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.category_itemsets(load_facts(spark, base_dir), 0.05)


FREQUENT_ITEMSETS_SQL = _itemsets_sql(_USER_BASKETS, 0.05)


def user_category_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.user_category_rules(load_facts(spark, base_dir), 0.05, 0.5)


USER_CATEGORY_RULES_SQL = _rules_sql(_USER_BASKETS, 0.05, 0.5)


def recommend_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.recommend_categories(load_facts(spark, base_dir), 0.05, 0.5)


RECOMMEND_CATEGORIES_SQL = (
    f"WITH b AS ({_USER_BASKETS}), r AS ({_rules_sql(_USER_BASKETS, 0.05, 0.5)}) "
    "SELECT b.id, b.items, coalesce(list_sort(list_distinct(list(r.consequent[1]) FILTER "
    "(WHERE r.consequent[1] IS NOT NULL AND NOT list_contains(b.items, r.consequent[1])))), "
    "CAST([] AS VARCHAR[])) AS recommended "
    "FROM b LEFT JOIN r ON list_has_all(b.items, r.antecedent) GROUP BY b.id, b.items"
)


def category_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.category_rules(load_records(spark, base_dir))


CATEGORY_RULES_SQL = (
    f"SELECT * FROM ({_rules_sql(_RECORD_CATEGORY_BASKETS, 0.02, 0.5)}) "
    f"WHERE list_contains(antecedent, '{mining.ELECTRONICS}') OR list_contains(consequent, '{mining.ELECTRONICS}')"
)


def payment_category_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.payment_category_rules(load_facts(spark, base_dir))


PAYMENT_CATEGORY_RULES_SQL = _rules_sql(_PAYMENT_BASKETS, 0.01, 0.6)


def payment_pair_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.payment_pair_rules(load_facts(spark, base_dir))


PAYMENT_PAIR_RULES_SQL = (
    "WITH r AS (SELECT 'pay:' || payment_method AS a, 'cat:' || main_category AS b FROM "
    f"{M.FACTS}), pr AS (SELECT a, b, count(*) AS f FROM r GROUP BY 1, 2), "
    "n AS (SELECT sum(f) AS n FROM pr), fa AS (SELECT a, sum(f) AS fa FROM pr GROUP BY a), "
    "fb AS (SELECT b, sum(f) AS fb FROM pr GROUP BY b), "
    "x AS (SELECT pr.*, fa, fb, n FROM pr JOIN fa USING (a) JOIN fb USING (b), n WHERE f >= ceil(0.01 * n)) "
    "SELECT * FROM (SELECT [a] AS antecedent, [b] AS consequent, f / fa AS confidence, (f / fa) / (fb / n) AS lift, "
    "f / n AS support FROM x UNION ALL SELECT [b], [a], f / fb, (f / fb) / (fa / n), f / n FROM x) "
    "WHERE confidence >= 0.2"
)


def product_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.product_rules(load_records(spark, base_dir))


def refund_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.refund_rules(load_facts(spark, base_dir))


REFUND_RULES_SQL = _rules_sql(_REFUND_BASKETS, 0.005, 0.4)


def purchase_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.purchase_sequences(load_facts(spark, base_dir))


def record_category_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mining.record_category_sequences(load_records(spark, base_dir))


EXPORTED_RULES = "antecedent string, consequent string, confidence double, lift double, support double"


def export_refund_rules_jsonl_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Refund rules exported as JSON Lines, read back from the export.

    An export to the same ``folder`` takes the place of the last.
    """
    folder = folder or f"{run_dir(spark, 'export_refund_rules_jsonl')}/refund_patterns"
    replace_jsonl(mining.refund_rules(load_facts(spark, base_dir)), folder)
    return read_jsonl(spark, folder, EXPORTED_RULES)


# The fact columns that the report's analyses read.
REPORT_COLUMNS = [
    "id",
    "timestamp",
    "item_pos",
    "price",
    "main_category",
    "payment_method",
    "purchase_date",
    "purchase_status",
]


# Per result of the mining report: its folder, its analysis and the fields of its lines.
REPORT_RESULTS = {
    "payment_category_association_rules": (mining.payment_category_rules, EXPORTED_RULES),
    "high_value_payment_method": (P.high_value_payments, "payment_method string, n bigint"),
    "seasonality_analysis": (P.seasonality, "quarter int, main_category string, n bigint"),
    "seasonal_patterns": (mining.purchase_sequences, "sequence string, freq bigint"),
    "refund_patterns": (mining.refund_rules, EXPORTED_RULES),
}


def export_report(facts: DataFrame, folder: str) -> None:
    """Run the report's analyses on purchase facts and export each below ``folder``.

    The facts are written once and every analysis reads them back, so the
    JSON parsing, catalog join and labelling run a single time and a lost
    executor never forces them again.
    """
    stored = f"{run_dir(facts.sparkSession, 'purchase_mining')}/facts"
    facts = write_table(facts.select(*REPORT_COLUMNS), stored)
    for name, (analyse, _) in REPORT_RESULTS.items():
        replace_jsonl(analyse(facts), f"{folder}/{name}", sort_sets=True)


def purchase_mining_report_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Export five analyses of the purchases below ``folder``; returns the lines of each.

    A report in the same ``folder`` takes the place of the last.
    """
    folder = folder or run_dir(spark, "purchase_mining_report")
    export_report(load_facts(spark, base_dir), folder)
    counts = [(name, spark.read.text(f"{folder}/{name}").count()) for name in REPORT_RESULTS]
    return spark.createDataFrame(counts, "result string, n bigint")


def run_purchase_mining(
    records: DataFrame, catalog_files: str, category_map: DataFrame, folder: str | None = None
) -> DataFrame:
    """Mine purchases with a product catalog in JSON files and return every finding.

    ``catalog_files`` hold one object ``{"products": [...]}`` per line; a line
    that can't be read fails the job.  The five exports lie below ``folder``
    and take the place of an earlier run's.  Each exported line comes back as a
    row with its ``result`` and the ``path`` of its folder; fields that a
    result doesn't have are NULL.
    """
    spark = records.sparkSession
    folder = folder or run_dir(spark, "run_purchase_mining")
    export_report(P.flatten_purchases(records, read_catalog_json(spark, catalog_files), category_map), folder)
    findings = [
        read_jsonl(spark, f"{folder}/{name}", fields).select(
            F.lit(name).alias("result"), F.lit(f"{folder}/{name}").alias("path"), "*"
        )
        for name, (_, fields) in REPORT_RESULTS.items()
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), findings)
    rules = ["antecedent", "consequent", "confidence", "lift", "support"]
    counts = ["sequence", "freq", "payment_method", "quarter", "main_category", "n"]
    return union.select("result", "path", *rules, *counts)


def category_rules_by_province_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category rules of each province's users, to compare regional baskets."""
    return mining.category_rules_by_province(load_facts(spark, base_dir), 0.05, 0.5)


CATEGORY_RULES_BY_PROVINCE_SQL = f"""
WITH baskets AS (
    SELECT province, id, list_sort(list_distinct(list(main_category))) AS items
    FROM (SELECT *, {M.PROVINCE} AS province FROM {M.FACTS}) GROUP BY province, id),
sizes AS (SELECT province, count(*) AS n_users FROM baskets GROUP BY province),
subsets AS (
    SELECT province, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
    FROM baskets, range(1, CAST(1 AS BIGINT) << len(items)) r(m)),
frequent AS (
    SELECT s.province, items, count(*) AS freq, any_value(n_users) AS n_users
    FROM subsets s JOIN sizes z ON s.province IS NOT DISTINCT FROM z.province
    GROUP BY s.province, items HAVING count(*) >= ceil(CAST(0.05 AS DOUBLE) * any_value(n_users))),
split AS (
    SELECT f.*, list_filter(f.items, lambda x: x <> t.y) AS antecedent, [t.y] AS consequent
    FROM frequent f, unnest(f.items) AS t(y) WHERE len(f.items) >= 2)
SELECT s.province, antecedent, consequent, s.freq / a.freq AS confidence,
    s.freq / a.freq / (c.freq / s.n_users) AS lift, s.freq / s.n_users AS support, s.n_users
FROM split s
JOIN frequent a ON a.items = antecedent AND a.province IS NOT DISTINCT FROM s.province
JOIN frequent c ON c.items = consequent AND c.province IS NOT DISTINCT FROM s.province
WHERE s.freq / a.freq >= 0.5
"""


def similar_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the ten that a product page would suggest with it."""
    return mining.similar_products(load_records(spark, base_dir))


SIMILAR_PRODUCTS_SQL = f"""
WITH records AS (
    SELECT *, row_number() OVER () AS basket, {M.PURCHASE_JSON} AS j
    FROM (SELECT DISTINCT * FROM user_records)),
bought AS (SELECT DISTINCT basket, item_id FROM {M.items_from('records')} WHERE item_id IS NOT NULL),
sold AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_together
    FROM bought a JOIN bought b ON a.basket = b.basket AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 2),
scored AS (
    SELECT p.*, n_together / (s.n + t.n - n_together) AS similarity
    FROM pairs p JOIN sold s ON s.item_id = p.item_id JOIN sold t ON t.item_id = p.similar_id)
SELECT item_id, CAST(row_number() OVER (
    PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
    similar_id, n_together, similarity
FROM scored QUALIFY rank <= 10
"""
