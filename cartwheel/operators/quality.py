"""Data-quality counters computed in a single scan.

Every check is a conditional count inside one aggregation, so the report
reads its input once however many columns and rules it covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.dates import WHITE_SPACE, parse_date


def outlier_rules() -> dict[str, Column]:
    """Out-of-range ages, credit scores below 300 and negative incomes."""
    return {
        "age_outliers": (F.col("age") < 18) | (F.col("age") > 100),
        "low_credit": F.col("credit_score") < 300,
        "negative_income": F.col("income") < 0,
    }


# Text forms accepted as booleans, compared after trimming and lower-casing.
BOOLEAN_WORDS = ("true", "false", "t", "f", "yes", "no", "y", "n", "1", "0")


def invalid_boolean(col: str, null_is_invalid: bool = False) -> Column:
    """A flag whose trimmed, lower-cased text is not a boolean word.

    NULL is valid unless ``null_is_invalid``.
    """
    c = F.col(col)
    bad = ~F.lower(F.btrim(c, F.lit(WHITE_SPACE))).isin(*BOOLEAN_WORDS)
    return (c.isNull() | bad) if null_is_invalid else (c.isNotNull() & bad)


def invalid_date(col: str, null_is_invalid: bool = True) -> Column:
    """A text that names no date; NULL counts unless ``null_is_invalid`` is off."""
    bad = parse_date(col).isNull()
    return bad if null_is_invalid else (F.col(col).isNotNull() & bad)


def type_rules() -> dict[str, Column]:
    """Activity flags that are not booleans and dates that are not dates."""
    return {
        "invalid_boolean": invalid_boolean("is_active"),
        "invalid_date": invalid_date("registration_date"),
    }


def missing_condition(field: T.StructField) -> Column:
    """NULL, or exactly '' for a text column (spaces and NaN are values)."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def conditional_counts(df: DataFrame, conds: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows satisfying each named predicate."""
    return df.agg(*[_count(c).alias(name) for name, c in conds.items()])


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column as ``(column_name, n)``, one scan."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    wide = df.agg(*[_count(missing_condition(f)).alias(f.name) for f in fields])
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("n")) for f in fields]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.column_name", "r.n")


def outlier_counts(df: DataFrame) -> DataFrame:
    """One row of outlier counts."""
    return conditional_counts(df, outlier_rules())


def type_validity(df: DataFrame) -> DataFrame:
    """One row of invalid-type counts."""
    return conditional_counts(df, type_rules())


def report_specs(df: DataFrame) -> list[tuple[str, str, Column]]:
    """The checks of the quality report as ``(check, name, predicate)``.

    Checks: ``count``/``rows``; ``missing`` per column; ``outlier`` per rule;
    ``type`` per rule.
    """
    specs: list[tuple[str, str, Column]] = [("count", "rows", F.lit(True))]
    specs += [("missing", f.name, missing_condition(f)) for f in df.schema.fields]
    specs += [("outlier", k, v) for k, v in outlier_rules().items()]
    specs += [("type", k, v) for k, v in type_rules().items()]
    return specs


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` holds (NULL counts as false)."""
    return _count(cond)


def long_report(wide: DataFrame, specs: list[tuple[str, str, Column]]) -> DataFrame:
    """Turn the one-row counts ``c0, c1, ...`` into ``(check, name, n)`` rows."""
    rows = [
        F.struct(F.lit(check).alias("check"), F.lit(name).alias("name"), F.col(f"c{i}").alias("n"))
        for i, (check, name, _) in enumerate(specs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.check", "r.name", "r.n")


def quality_report(df: DataFrame) -> DataFrame:
    """All checks as a long table ``(check, name, n)`` from one aggregation."""
    specs = report_specs(df)
    wide = df.agg(*[_count(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(specs)])
    return long_report(wide, specs)


def grouped_quality(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Row count, outliers and invalid dates per value of ``key``."""
    rules = outlier_rules()
    return df.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_count(c).alias(n) for n, c in rules.items()],
        _count(invalid_date("registration_date")).alias("invalid_date"),
    )
