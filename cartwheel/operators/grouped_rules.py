"""Association rules within many groups of baskets, all mined in the same passes.

FP-growth takes one set of baskets per call, so a thousand groups would be a
thousand runs.  Here every pass counts the candidate sets of one size in all
groups at once, and each group has its own support threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.rules import RULE_COLUMNS
from cartwheel.session import checkpointed


def grouped_itemsets(baskets: DataFrame, group: str, items: str, min_support: float) -> DataFrame:
    """``(group, items, freq, n_baskets)`` of the sets that are frequent in their group.

    With N baskets in a group, a set is frequent there if at least
    ``ceil(min_support * N)`` of them hold it.  A NULL group is a group of its
    own; NULL baskets are ignored.

    Equal baskets are counted once with their number, so a group with a large
    share of all baskets costs no more than its different ones.  A set grows by
    items after its last, from those that are frequent in the group.
    """
    # A struct around the group makes NULL groups equal in joins.
    rows = baskets.where(F.col(items).isNotNull()).select(
        F.struct(F.col(group).alias("g")).alias("g"), F.array_sort(F.array_distinct(items)).alias("basket")
    )
    counted = checkpointed(rows.groupBy("g", "basket").agg(F.count(F.lit(1)).alias("n")))
    sizes = counted.groupBy("g").agg(F.sum("n").alias("n_baskets"))
    least = F.ceil(F.lit(min_support) * F.col("n_baskets"))

    def frequent(held: DataFrame) -> DataFrame:
        found = held.groupBy("g", "items").agg(F.sum("n").alias("freq"))
        return checkpointed(found.join(sizes, "g").where(F.col("freq") >= least))

    held = counted.select("g", "n", "basket", F.explode("basket").alias("item"))
    found = frequent(held.withColumn("items", F.array("item")))
    levels = [found]
    # Baskets shrink to the items that are frequent in their group.
    useful = held.join(found.select("g", F.col("items")[0].alias("item")), ["g", "item"], "left_semi")
    useful = useful.groupBy("g", "basket", "n").agg(F.array_sort(F.collect_list("item")).alias("rest"))
    held = checkpointed(
        useful.select("g", "n", "rest", F.explode("rest").alias("item"))
        .select("g", "n", F.array("item").alias("items"), F.filter("rest", lambda x: x > F.col("item")).alias("rest"))
    )
    while not found.isEmpty():
        grown = held.select("g", "n", "items", "rest", F.explode("rest").alias("item")).select(
            "g",
            "n",
            F.concat("items", F.array("item")).alias("items"),
            F.filter("rest", lambda x: x > F.col("item")).alias("rest"),
        )
        grown = checkpointed(grown.groupBy("g", "items", "rest").agg(F.sum("n").alias("n")))
        found = frequent(grown)
        levels.append(found)
        held = grown.join(found.select("g", "items"), ["g", "items"], "left_semi")
    every = levels[0]
    for level in levels[1:-1]:
        every = every.unionByName(level)
    return every.select(F.col("g.g").alias(group), "items", "freq", "n_baskets")


def grouped_rules(
    baskets: DataFrame, group: str, items: str, min_support: float, min_confidence: float
) -> DataFrame:
    """Rules X => {y} within each group, with ``RULE_COLUMNS`` and ``n_baskets``."""
    sets = grouped_itemsets(baskets, group, items, min_support).withColumn("g", F.struct(group))
    split = sets.where(F.size("items") > 1).select(
        "g", group, "items", "freq", "n_baskets", F.explode("items").alias("y")
    )
    parts = split.select(
        "g",
        group,
        "freq",
        "n_baskets",
        F.array_remove("items", F.col("y")).alias("antecedent"),
        F.array("y").alias("consequent"),
    )
    left = sets.select("g", F.col("items").alias("antecedent"), F.col("freq").alias("f_x"))
    right = sets.select("g", F.col("items").alias("consequent"), F.col("freq").alias("f_y"))
    confidence = F.col("freq") / F.col("f_x")
    return (
        parts.join(left, ["g", "antecedent"])
        .join(right, ["g", "consequent"])
        .withColumn("confidence", confidence)
        .withColumn("lift", confidence / (F.col("f_y") / F.col("n_baskets")))
        .withColumn("support", F.col("freq") / F.col("n_baskets"))
        .where(F.col("confidence") >= min_confidence)
        .select(group, *RULE_COLUMNS, "n_baskets")
    )
