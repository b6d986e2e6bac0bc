"""Frequent itemsets and association rules (parallel FP-growth).

Mining uses MLlib's FP-growth: each basket is split into conditional
transactions per frequent item, and conditional FP-trees are built with a
map-side combine, so the work is spread over item groups and only frequent
single items (a set bounded by the vocabulary and the support) reach the
driver.  Baskets must not hold duplicates; they are de-duplicated here.

Counting matches the textbook definitions: with N baskets, a set S is
frequent when f(S) >= ceil(min_support * N) (double arithmetic); a rule
X => {y} has support f(X+y)/N, confidence f(X+y)/f(X) and lift
confidence / (f(y)/N).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpointed

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


def fit_fpgrowth(
    baskets: DataFrame,
    items_col: str = "items",
    min_support: float = 0.3,
    min_confidence: float = 0.8,
    num_partitions: int | None = None,
) -> FPGrowthModel:
    """Fit FP-growth over ``baskets``; NULL baskets are ignored, empty ones count.

    The baskets are checkpointed first: FP-growth reads its input several
    times (counting, frequent items, the trees, and again for the rules), and
    the checkpoint keeps those reads from recomputing the upstream plan.
    """
    data = checkpointed(baskets.select(F.array_distinct(F.col(items_col)).alias("items")))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(data)


def frequent_itemsets(
    baskets: DataFrame,
    items_col: str = "items",
    min_support: float = 0.3,
    num_partitions: int | None = None,
) -> DataFrame:
    """Every frequent itemset with its basket count: ``(items, freq)``."""
    model = fit_fpgrowth(baskets, items_col, min_support, 1.0, num_partitions)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")


def association_rules(
    baskets: DataFrame,
    items_col: str = "items",
    min_support: float = 0.3,
    min_confidence: float = 0.8,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rules X => {y} with ``RULE_COLUMNS``; sides are sorted for stable output."""
    model = fit_fpgrowth(baskets, items_col, min_support, min_confidence, num_partitions)
    return rules_of(model)


def rules_of(model: FPGrowthModel) -> DataFrame:
    """The rules of a fitted model with sorted sides."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def rules_involving(rules: DataFrame, item) -> DataFrame:
    """Rules with ``item`` on either side."""
    return rules.where(
        F.array_contains("antecedent", item) | F.array_contains("consequent", item)
    )


def recommend(model: FPGrowthModel, baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Consequents of every rule whose antecedent the basket contains, minus the basket.

    Adds ``recommended`` (sorted, empty when there is none).  The answer
    depends only on the basket, so the rules are matched once per distinct
    basket, not once per row, and joined back on the basket itself.
    """
    distinct = baskets.select(F.col(items_col).alias("items")).where(F.col("items").isNotNull()).distinct()
    scored = model.transform(distinct)
    rec = F.coalesce(F.col("prediction"), F.array().cast(scored.schema["prediction"].dataType))
    table = scored.select(
        F.col("items").alias("_basket"), F.array_sort(F.array_distinct(rec)).alias("recommended")
    )
    joined = baskets.join(table, baskets[items_col] == table["_basket"], "left").drop("_basket")
    empty = F.array().cast(table.schema["recommended"].dataType)
    return joined.withColumn("recommended", F.coalesce(F.col("recommended"), empty))
