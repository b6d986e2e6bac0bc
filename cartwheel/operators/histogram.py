"""Equal-width histograms.

Two passes over the input: one aggregation for the minimum and maximum of
every column, then one aggregation of conditional counts per bin.  Both end
in a single row, so nothing but a handful of numbers crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """The histogram range; a constant column spans ``lo - 0.5 .. hi + 0.5``."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 15) -> DataFrame:
    """Per column, all ``bins`` equal-width bins as ``(column_name, bin, bin_lo, bin_hi, n)``.

    Bin ``b`` (from 1) spans ``[lo + (b-1)w, lo + bw)`` with ``w = (hi - lo)/bins``;
    the maximum falls in the last bin.  NULLs are ignored; a column without
    values gives no rows.
    """
    spark = df.sparkSession
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    counts = []
    rows = []
    for i, c in enumerate(columns):
        if stats[f"lo{i}"] is None:
            continue
        lo, hi = bin_edges(stats[f"lo{i}"], stats[f"hi{i}"], bins)
        w = (hi - lo) / bins
        v = F.col(c).cast("double")
        b = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)) + 1, F.lit(1)), F.lit(bins))
        for k in range(1, bins + 1):
            name = f"n{i}_{k}"
            counts.append(F.count_if(v.isNotNull() & (b == k)).alias(name))
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(k).alias("bin"),
                    F.lit(lo + (k - 1) * w).alias("bin_lo"),
                    F.lit(lo + k * w).alias("bin_hi"),
                    F.col(name).alias("n"),
                )
            )
    if not rows:
        return spark.createDataFrame(
            [], "column_name string, bin int, bin_lo double, bin_hi double, n bigint"
        )
    wide = df.agg(*counts)
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "r.bin", "r.bin_lo", "r.bin_hi", "r.n"
    )
