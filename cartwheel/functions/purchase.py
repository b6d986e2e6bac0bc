"""The purchase JSON carried by each user record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_SCHEMA = T.StructType([T.StructField("id", T.LongType())])

# Union of the profile view (price, frequency) and the basket view
# (category, items) of the purchase text; absent fields read as NULL.
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("average_price", T.DoubleType()),
        T.StructField("purchase_frequency", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
    ]
)

_END_MARK = -2_023_406_815  # no purchase has this frequency

# Strict JSON: no single quotes, no NaN/Infinity literals.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Text that a JSON value other than a string may have been read from.
_MAYBE_UNQUOTED = r"^[-0-9\[{tf]"


def _typed(value: Column, json_type: str, sql_type: str) -> Column:
    """A variant of the given JSON type as a SQL value, else NULL."""
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", sql_type))


def _item(element: Column) -> Column:
    value = F.try_variant_get(element, "$.id", "variant")
    return F.struct(_typed(value, "BIGINT", "bigint").alias("id"))


def parse_purchase(text: Column | str, fields: Sequence[str] | None = None) -> Column:
    """Parse a purchase text into ``PURCHASE_SCHEMA``, or into the ``fields`` named.

    The text must be one strict JSON object and nothing else; NULL, '' and any
    other text give NULL.  A field whose JSON value has the wrong type (such
    as a quoted number) is NULL on its own while the other fields keep their
    values; an element of ``items`` that is no object is NULL or has a NULL id.
    """
    text = F.col(text) if isinstance(text, str) else text
    kinds = {f.name: f.dataType.simpleString() for f in PURCHASE_SCHEMA if fields is None or f.name in fields}
    wanted = list(kinds)
    kinds.setdefault("purchase_frequency", "int")  # the end mark has it
    # The parser ignores what follows a complete value.  With an end mark as the
    # next element of an array, other text before the mark is malformed.
    framed = F.concat(F.lit("["), text, F.lit(f',{{"purchase_frequency":{_END_MARK}}}]'))
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    parsed = F.from_json(framed, f"array<struct<{schema}>>", _STRICT_JSON)

    # Declared types are quick to read, but any value can be read as a string and
    # one odd item spoils the list.  Only such fields are looked at again.
    def category(value: Column) -> Column:
        again = F.try_variant_get(F.try_parse_json(text), "$.category", "variant")
        unsure = F.rlike(value, F.lit(_MAYBE_UNQUOTED))
        return F.when(unsure, _typed(again, "STRING", "string")).otherwise(value)

    def items(value: Column) -> Column:
        again = F.try_variant_get(F.try_parse_json(text), "$.items", "array<variant>")
        return F.coalesce(value, F.transform(again, _item))

    checks = {"category": category, "items": items}

    def shape(found: Column) -> Column:
        columns = [checks.get(name, lambda c: c)(found[0][name]).alias(name) for name in wanted]
        whole = (F.size(found) == 2) & (found[1]["purchase_frequency"] == _END_MARK)
        return F.when(whole & found[0].isNotNull(), F.struct(*columns))

    # Named by the lambda, the parsed text is used many times but computed once.
    return F.transform(F.array(parsed), shape)[0]


def with_purchase(records: DataFrame, *keep: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the parsed purchase ``_p`` of each record.

    Conditions on ``_p`` stay above the generated row, so the optimizer never
    copies the parse into a filter.
    """
    parsed = parse_purchase("purchase_history", fields)
    return records.select(*keep, F.explode(F.array(parsed)).alias("_p"))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one strict JSON object (``{}`` included)."""
    return parse_purchase(text, ["purchase_frequency"]).isNotNull()


def extract_number(text: Column | str, key: str = "average_price") -> Column:
    """Digits right after the first ``"key":`` in the raw text, as a double.

    The text is not parsed: a fraction is dropped (12.75 gives 12) and a space
    or quote after the colon gives NULL, as does a missing key.
    """
    text = F.col(text) if isinstance(text, str) else text
    marker = f'"{key}":'
    pos = F.instr(text, marker)
    rest = F.substring(text, pos + F.lit(len(marker)), 2_147_483_647)
    digits = F.regexp_extract(rest, r"^([0-9]+)", 1)
    return F.when(pos > 0, F.when(digits != "", digits.try_cast("double")))
