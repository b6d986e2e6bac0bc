"""Address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The character that ends a province name in a Chinese address ("province").
PROVINCE_MARK = "省"


def extract_province(address: Column | str, mark: str = PROVINCE_MARK) -> Column:
    """Shortest prefix of the address that ends in ``mark``.

    '' when the address has no ``mark`` and NULL for a NULL address.  There is
    no trimming, so a leading space stays part of the prefix.
    """
    address = F.col(address) if isinstance(address, str) else address
    return F.when(address.isNull(), F.lit(None).cast("string")).when(
        F.instr(address, mark) > 0,
        F.concat(F.substring_index(address, mark, 1), F.lit(mark)),
    ).otherwise(F.lit(""))
