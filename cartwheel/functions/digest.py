"""A short stand-in for many columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*columns: str) -> Column:
    """128 bits that are equal for equal values, a NULL being equal to a NULL only.

    Grouping or comparing by it spares moving the columns themselves.
    """
    # The hash passes over NULLs, so where they stand is hashed as well.
    values = [*(F.isnull(c) for c in columns), *(F.col(c) for c in columns)]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *reversed(values)).alias("b"))
