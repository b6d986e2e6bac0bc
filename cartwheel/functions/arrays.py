"""Turning array columns into text for flat exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stringify_arrays(df: DataFrame, sep: str = ",", sort_sets: bool = False) -> DataFrame:
    """Join every array column of ``df`` into text, chosen from its schema.

    Arrays of arrays are flattened first so their order is kept.  With
    ``sort_sets`` one-level arrays are sorted first (code-point order), which
    gives sets such as rule sides a stable text.  NULL elements are skipped
    and a NULL array gives ''.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dt = field.dataType
        if isinstance(dt, T.ArrayType):
            if isinstance(dt.elementType, T.ArrayType):
                flat = F.flatten(c)
                c = F.concat_ws(sep, F.transform(flat, lambda x: x.cast("string")))
            else:
                arr = F.transform(c, lambda x: x.cast("string"))
                if sort_sets:
                    arr = F.array_sort(arr)
                c = F.concat_ws(sep, arr)
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(*cols)
