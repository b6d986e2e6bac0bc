"""Distinct counts that can be stored, merged and combined over time.

A sketch holds the longest run of zero bits among the hashes that fell into
each of 4,096 registers.  Merging takes the larger of two values, so a sketch is
the same whatever the order or grouping in which its values arrived.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGISTER_BITS = 12
REGISTERS = 1 << REGISTER_BITS  # a relative standard error of 1.6%


def _packed(hits: DataFrame, key: str) -> DataFrame:
    longest = hits.groupBy(key, "register").agg(F.max("zeros").alias("zeros"))
    return longest.groupBy(key).agg(F.collect_list(F.struct("register", "zeros")).alias("sketch"))


def sketch_by(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One ``sketch`` of the distinct non-NULL ``value`` of each ``key``."""
    h = F.xxhash64(value)
    rest = F.shiftrightunsigned(h, REGISTER_BITS)
    run = 65 - REGISTER_BITS - F.when(rest == 0, 0).otherwise(F.length(F.bin(rest)))
    hits = rows.where(F.col(value).isNotNull()).select(
        key,
        h.bitwiseAND(REGISTERS - 1).cast("smallint").alias("register"),
        run.cast("tinyint").alias("zeros"),
    )
    return _packed(hits, key)


def merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """One sketch for each ``key`` from all that ``sketches`` has for it."""
    return _packed(sketches.select(key, F.inline("sketch")), key)


def _estimate(empty: Column, weight: Column) -> Column:
    """The distinct values behind ``empty`` registers and the summed ``weight`` of the others.

    Unbiased for any count (Ertl 2017, "New cardinality estimation algorithms
    for HyperLogLog sketches").
    """
    x = empty / REGISTERS
    series = [F.pow(x, F.lit(2**k)) * 2 ** (k - 1) for k in range(1, 20)]
    low = REGISTERS * sum(series, x)
    return F.round(REGISTERS**2 / (2 * math.log(2)) / (low + weight)).cast("long")


def rolling_distinct(sketches: DataFrame, day: str, windows: Sequence[int]) -> DataFrame:
    """``n``: about how many distinct values the ``window_days`` up to each ``day`` have together.

    Work and memory depend on the number of days, not on what they cover.
    """
    every = sketches.select(day, F.explode(F.sequence(F.lit(0), F.lit(REGISTERS - 1))).alias("register"))
    held = every.join(sketches.select(day, F.inline("sketch")), [day, "register"], "left")

    def latest(days: int) -> Column:
        window = Window.partitionBy("register").orderBy(F.unix_date(day)).rangeBetween(1 - days, 0)
        return F.max("zeros").over(window).alias(f"w{days}")

    def count(days: int) -> Column:
        zeros = F.col(f"w{days}")
        weight = F.coalesce(F.sum(F.pow(F.lit(2.0), -zeros)), F.lit(0.0))
        return F.struct(F.lit(days).alias("window_days"), _estimate(F.count_if(zeros.isNull()), weight).alias("n"))

    counts = held.select(day, *map(latest, windows)).groupBy(day).agg(F.array(*map(count, windows)).alias("counts"))
    return counts.select(day, F.inline("counts"))
