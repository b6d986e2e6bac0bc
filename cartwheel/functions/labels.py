"""Reproducible pseudo-random labels keyed by a seed and a row key.

A label is drawn from ``h``: the first 8 hex digits of the MD5 of the text
``seed|label name|id|timestamp micros|position`` read as an integer and
divided by 2^32.  The draw depends only on the row's own values, so repeated
rows get the same label and nothing depends on partitioning or order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payment methods, drawn with equal probability.
PAYMENT_METHODS = ("cash", "WeChat", "Alipay", "credit card", "other")

# Refund states with their probabilities: refunded, partly refunded, not refunded.
REFUND_STATES = (("已退款", 0.1), ("部分退款", 0.1), ("未退款", 0.8))

DEFAULT_SEED = 42


def key_text(df_schema, column: str) -> Column:
    """A key column as text: timestamps as microseconds since 1970, NULL as 'null'."""
    dtype = df_schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def _unit(seed: int, label: str, parts: Sequence[Column]) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(label), *parts)
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return top.cast("double") / F.lit(4294967296.0)


def hash_unit(
    seed: int,
    label: str,
    key: Column | str,
    ts: Column | str,
    pos: Column | str,
) -> Column:
    """A number in [0, 1) from the MD5 of ``seed|label|key|micros|pos``."""
    key = F.col(key) if isinstance(key, str) else key
    ts = F.col(ts) if isinstance(ts, str) else ts
    pos = F.col(pos) if isinstance(pos, str) else pos
    parts = [
        F.coalesce(key.cast("string"), F.lit("null")),
        F.coalesce(F.unix_micros(ts).cast("string"), F.lit("null")),
        F.coalesce(pos.cast("string"), F.lit("null")),
    ]
    return _unit(seed, label, parts)


def assign_uniform_label(
    df: DataFrame,
    out_col: str,
    labels: Sequence[str],
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``out_col``: one of ``labels``, equally likely, drawn from the row key.

    The draw hashes ``seed|out_col|key...`` (keys as text, timestamps in
    microseconds), so equal keys get equal labels on any partitioning.
    """
    h = _unit(seed, out_col, [key_text(df.schema, c) for c in key_cols])
    index = F.floor(h * F.lit(len(labels))).cast("int")
    return df.withColumn(out_col, F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1))


def assign_weighted_label(
    df: DataFrame,
    out_col: str,
    weights: Sequence[tuple[str, float]],
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``out_col``: a label drawn with the given weights from the row key."""
    h = _unit(seed, out_col, [key_text(df.schema, c) for c in key_cols])
    return df.withColumn(out_col, _by_weights(h, weights))


def _by_weights(h: Column, weights: Sequence[tuple[str, float]]) -> Column:
    expr = None
    bound = 0.0
    for value, weight in weights[:-1]:
        bound += weight
        cond = h < F.lit(bound)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def payment_label(
    key: Column | str,
    ts: Column | str,
    pos: Column | str,
    seed: int = DEFAULT_SEED,
    labels: Sequence[str] = PAYMENT_METHODS,
    name: str = "payment_method",
) -> Column:
    """One of ``labels``, each equally likely."""
    h = hash_unit(seed, name, key, ts, pos)
    index = F.floor(h * F.lit(len(labels))).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1)


def refund_label(
    key: Column | str,
    ts: Column | str,
    pos: Column | str,
    seed: int = DEFAULT_SEED,
    weights: Sequence[tuple[str, float]] = REFUND_STATES,
    name: str = "purchase_status",
) -> Column:
    """A label drawn by cumulative ``weights``; the last one takes the rest."""
    return _by_weights(hash_unit(seed, name, key, ts, pos), weights)
