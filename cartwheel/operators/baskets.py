"""Baskets and ordered sequences built per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_baskets(df: DataFrame, key: str | Sequence[str], item: str, out: str = "items") -> DataFrame:
    """Distinct non-NULL items per key, sorted in code-point order.

    ``collect_set`` is combined map-side, so a key with many rows costs one
    partial set per task; the set itself is bounded by the item vocabulary.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.where(F.col(item).isNotNull())
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set(item)).alias(out))
    )


def build_sequences(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    item: str,
    out: str = "sequence",
) -> DataFrame:
    """Per key, the items ordered by ``order_by`` (ascending, NULLs first), then by themselves.

    Repeats are kept.  The order is fixed inside the aggregate, by sorting the
    collected ``(order..., item)`` structs, so it does not depend on how the
    rows were shuffled.
    """
    parts = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    steps = F.collect_list(F.struct(*parts, F.col(item).alias("_item")))
    return (
        df.where(F.col(item).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(steps).alias("_steps"))
        .select(key, F.transform("_steps", lambda s: s["_item"]).alias(out))
    )
