"""Pattern-mining analyses over purchase facts and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.purchase import with_purchase
from cartwheel.functions.text import extract_province
from cartwheel.operators.baskets import build_baskets, build_sequences
from cartwheel.operators.grouped_rules import grouped_rules
from cartwheel.operators.rules import (
    RULE_COLUMNS,
    association_rules,
    fit_fpgrowth,
    frequent_itemsets,
    recommend,
    rules_involving,
)
from cartwheel.operators.sequences import frequent_sequences
from cartwheel.plans.purchases import PARTLY_REFUNDED, REFUNDED
from cartwheel.session import checkpointed

ELECTRONICS = "电子产品"

# Step order of a user's purchase sequence; steps that tie follow by the item itself.
FACT_STEP_ORDER = ["timestamp", "item_pos"]


def user_category_baskets(facts: DataFrame) -> DataFrame:
    """Per user, the sorted distinct main categories and their number."""
    return build_baskets(facts, "id", "main_category").withColumn(
        "n_items", F.size("items").cast("int")
    )


def user_category_sequences(facts: DataFrame) -> DataFrame:
    """Per user, main categories in purchase order, one step per fact row."""
    seqs = build_sequences(facts, "id", [F.col(c) for c in FACT_STEP_ORDER], "main_category")
    return seqs.withColumn("n_steps", F.size("sequence").cast("int"))


def category_itemsets(facts: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Frequent sets of main categories over users' baskets."""
    return frequent_itemsets(user_category_baskets(facts), "items", min_support)


def user_category_rules(
    facts: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Rules among the main categories each user bought."""
    return association_rules(user_category_baskets(facts), "items", min_support, min_confidence)


def category_rules_by_province(
    facts: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Category rules within each province, with its number of users.

    A user with addresses in two provinces has a basket in each; no address and
    an address without a province are provinces too.
    """
    placed = facts.select("id", "main_category", extract_province("chinese_address").alias("province"))
    baskets = build_baskets(placed, ["province", "id"], "main_category")
    rules = grouped_rules(baskets, "province", "items", min_support, min_confidence)
    return rules.withColumnRenamed("n_baskets", "n_users")


def recommend_categories(
    facts: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Per user, categories suggested by the category rules and not yet bought."""
    baskets = user_category_baskets(facts).select("id", "items")
    model = fit_fpgrowth(baskets, "items", min_support, min_confidence)
    return recommend(model, baskets).select("id", "items", "recommended")


def record_category_baskets(records: DataFrame) -> DataFrame:
    """Per user, the distinct JSON categories of records that list items."""
    rec = with_purchase(records, "id", fields=["category", "items"]).where(F.size("_p.items") > 0)
    return build_baskets(rec.select("id", F.col("_p.category").alias("category")), "id", "category")


def category_rules(
    records: DataFrame,
    focus: str = ELECTRONICS,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Rules between record-level categories that involve ``focus``."""
    rules = association_rules(record_category_baskets(records), "items", min_support, min_confidence)
    return rules_involving(rules, focus)


def payment_category_rules(
    facts: DataFrame, min_support: float = 0.01, min_confidence: float = 0.6
) -> DataFrame:
    """Rules among main categories with one basket per payment method."""
    baskets = build_baskets(
        facts.where(F.col("payment_method").isNotNull()), "payment_method", "main_category"
    )
    return association_rules(baskets, "items", min_support, min_confidence)


def pair_rules(
    facts: DataFrame,
    left: str,
    right: str,
    left_prefix: str,
    right_prefix: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Rules when every row is the two-item basket {left value, right value}.

    With two-item baskets the only itemsets are single items and pairs, so
    the counts come from one grouping of the rows by pair; rules follow from
    that small table without building baskets at all.
    """
    rows = facts.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.concat(F.lit(left_prefix), F.col(left)).alias("a"),
        F.concat(F.lit(right_prefix), F.col(right)).alias("b"),
    )
    pairs = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("f_ab"))
    total = pairs.agg(F.sum("f_ab").alias("n"))
    f_a = pairs.groupBy("a").agg(F.sum("f_ab").alias("f_a"))
    f_b = pairs.groupBy("b").agg(F.sum("f_ab").alias("f_b"))
    from cartwheel.session import attach_one_row

    full = attach_one_row(pairs.join(f_a, "a").join(f_b, "b"), total)
    frequent = full.where(F.col("f_ab") >= F.ceil(F.lit(min_support) * F.col("n")))
    forward = frequent.select(
        F.array("a").alias("antecedent"),
        F.array("b").alias("consequent"),
        (F.col("f_ab") / F.col("f_a")).alias("confidence"),
        ((F.col("f_ab") / F.col("f_a")) / (F.col("f_b") / F.col("n"))).alias("lift"),
        (F.col("f_ab") / F.col("n")).alias("support"),
    )
    backward = frequent.select(
        F.array("b").alias("antecedent"),
        F.array("a").alias("consequent"),
        (F.col("f_ab") / F.col("f_b")).alias("confidence"),
        ((F.col("f_ab") / F.col("f_b")) / (F.col("f_a") / F.col("n"))).alias("lift"),
        (F.col("f_ab") / F.col("n")).alias("support"),
    )
    return forward.unionByName(backward).where(F.col("confidence") >= min_confidence).select(*RULE_COLUMNS)


def payment_pair_rules(
    facts: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules between 'pay:'-method and 'cat:'-category, one basket per fact row."""
    return pair_rules(
        facts, "payment_method", "main_category", "pay:", "cat:", min_support, min_confidence
    )


def product_baskets(records: DataFrame) -> DataFrame:
    """Per record, the distinct non-NULL item ids (records without any drop out)."""
    ids = F.array_distinct(F.array_compact(F.col("_p.items.id")))
    return with_purchase(records, fields=["items"]).select(ids.alias("items")).where(F.size("items") > 0)


def product_rules(
    records: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1
) -> DataFrame:
    """Rules between product ids bought in the same record."""
    return association_rules(product_baskets(records), "items", min_support, min_confidence)


def refund_rules(
    facts: DataFrame, min_support: float = 0.005, min_confidence: float = 0.4
) -> DataFrame:
    """Rules among the main categories each user had (partly) refunded."""
    refunded = facts.where(F.col("purchase_status").isin(REFUNDED, PARTLY_REFUNDED))
    baskets = build_baskets(refunded, "id", "main_category")
    return association_rules(baskets, "items", min_support, min_confidence)


def purchase_sequences(
    facts: DataFrame, min_support: float = 0.005, max_length: int = 5
) -> DataFrame:
    """Frequent patterns of main categories in users' date-ordered purchases."""
    return frequent_sequences(
        facts, "id", [F.col(c) for c in FACT_STEP_ORDER], "main_category", min_support, max_length
    )


def record_category_sequences(
    records: DataFrame, min_support: float = 0.01, max_length: int = 3
) -> DataFrame:
    """Frequent patterns of record-level categories in users' time-ordered records."""
    steps = with_purchase(records, "id", "timestamp", fields=["category"]).select(
        "id", "timestamp", F.col("_p.category").alias("category")
    )
    return frequent_sequences(steps, "id", [F.col("timestamp")], "category", min_support, max_length)


def similar_products(records: DataFrame, n_partners: int = 10, min_together: int = 2) -> DataFrame:
    """The products most strongly bought together with each product.

    A record's distinct products are one basket, and a record sent again counts
    once.  Similarity is the number of baskets with both products over those
    with either; pairs in fewer than ``min_together`` baskets are left out.
    """
    parsed = with_purchase(records.distinct(), "id", fields=["items"])
    bought = F.array_distinct(F.filter(F.col("_p.items.id"), lambda x: x.isNotNull()))
    baskets = checkpointed(parsed.select(bought.alias("items")))
    sold = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Each pair is counted once, with the smaller id first.
    first = baskets.select("items", F.explode("items").alias("a"))
    pairs = first.select("a", F.explode(F.filter("items", lambda x: x > F.col("a"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together"))
    counted = (
        together.where(F.col("n_together") >= min_together)
        .join(sold.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
        .join(sold.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b")
    )
    either = F.col("n_a") + F.col("n_b") - F.col("n_together")
    both_ways = F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_id")),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_id")),
    )
    found = counted.select(
        F.inline(both_ways), "n_together", (F.col("n_together") / either).alias("similarity")
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n_partners)
        .select("item_id", "rank", "similar_id", "n_together", "similarity")
    )
