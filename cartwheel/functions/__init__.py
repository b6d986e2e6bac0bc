"""Column expressions: JSON purchases, addresses, dates, labels and taxonomy.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never call into Python per row.
"""

from cartwheel.functions.arrays import stringify_arrays
from cartwheel.functions.dates import calendar_parts, days_since, parse_date, utc_date
from cartwheel.functions.digest import row_digest
from cartwheel.functions.labels import hash_unit, payment_label, refund_label
from cartwheel.functions.purchase import (
    PURCHASE_SCHEMA,
    extract_number,
    parse_purchase,
)
from cartwheel.functions.taxonomy import OTHER_CATEGORY, map_taxonomy
from cartwheel.functions.text import extract_province

__all__ = [
    "OTHER_CATEGORY",
    "PURCHASE_SCHEMA",
    "calendar_parts",
    "days_since",
    "extract_number",
    "extract_province",
    "hash_unit",
    "map_taxonomy",
    "parse_date",
    "parse_purchase",
    "payment_label",
    "refund_label",
    "row_digest",
    "stringify_arrays",
    "utc_date",
]
