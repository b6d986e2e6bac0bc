"""User profiling: cleaning, the high-value segment and its chart data."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import days_since, parse_date
from cartwheel.functions.digest import row_digest
from cartwheel.functions.purchase import parse_purchase
from cartwheel.functions.text import extract_province
from cartwheel.operators.histogram import histogram
from cartwheel.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles

DEFAULT_AS_OF = "2025-01-01"

SEGMENT_COLUMNS = ["id", "timestamp", "age", "income", "credit_score", "reg_days", "province"]


def clean_users(records: DataFrame, as_of: str | _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned records: one per input row, none dropped, repeats kept.

    Out-of-range ages (below 18, above 100) become NULL and negative incomes
    0; credit scores stay.  Adds ``avg_purchase`` and ``purchase_freq`` from
    the purchase JSON, ``province`` from the address and ``reg_days``, the
    days from the registration date to ``as_of`` (today when None).
    """
    p = parse_purchase("purchase_history", ["average_price", "purchase_frequency"])
    age = F.col("age")
    return records.withColumns(
        {
            "age": F.when((age < 18) | (age > 100), F.lit(None).cast("int")).otherwise(age),
            "income": F.when(F.col("income") < 0, F.lit(0.0)).otherwise(F.col("income")),
            "avg_purchase": p["average_price"],
            "purchase_freq": p["purchase_frequency"],
            "province": extract_province("chinese_address"),
            "reg_days": days_since(parse_date("registration_date"), as_of),
        }
    )


def registration_days(records: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each distinct registration text with its date and days to ``as_of``."""
    texts = records.select("registration_date").distinct()
    d = parse_date("registration_date")
    return texts.select("registration_date", d.alias("reg_date"), days_since(d, as_of).alias("reg_days"))


def address_provinces(records: DataFrame) -> DataFrame:
    """Each distinct non-NULL address with its province prefix."""
    addr = records.select("chinese_address").where(F.col("chinese_address").isNotNull()).distinct()
    return addr.select("chinese_address", extract_province("chinese_address").alias("province"))


@dataclass(frozen=True)
class Thresholds:
    """Segment cut-offs: income and credit score at least, reg_days at most."""

    income: float | None
    credit_score: float | None
    reg_days: float | None

    @property
    def empty(self) -> bool:
        return None in (self.income, self.credit_score, self.reg_days)


def segment_population(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a positive income."""
    return clean.where(F.col("income") > 0)


def positive_income_records(records: DataFrame) -> DataFrame:
    """Raw records whose income is positive.

    Cleaning only changes negative incomes, so a raw income above 0 equals
    the cleaned one; filtering the raw column lets the Parquet scan skip row
    groups by their statistics.
    """
    return records.where(F.col("income") > 0)


def segment_thresholds(
    clean: DataFrame,
    exact: bool = False,
    top: float = 0.8,
    recent: float = 0.2,
    accuracy: int = DEFAULT_ACCURACY,
) -> Thresholds:
    """Income and credit score at ``top``, days since registration at ``recent``."""
    pop = segment_population(clean)
    specs = [("income", top), ("credit_score", top), ("reg_days", recent)]
    values = exact_quantiles(pop, specs, accuracy) if exact else approx_quantiles(pop, specs, accuracy)
    return Thresholds(*values)


def in_segment(t: Thresholds):
    """The segment predicate; NULL values fail it."""
    if t.empty:
        return F.lit(False)
    return (
        (F.col("income") > 0)
        & (F.col("income") >= F.lit(t.income))
        & (F.col("credit_score") >= F.lit(t.credit_score))
        & (F.col("reg_days") <= F.lit(t.reg_days))
    )


def high_value_users(
    clean: DataFrame,
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
    top: float = 0.8,
    recent: float = 0.2,
) -> DataFrame:
    """Rows with top-fifth income and credit score and bottom-fifth ``reg_days``.

    Thresholds come from the rows with positive income; rows, not users, so a
    repeated row counts twice.  An empty population gives no rows.
    """
    t = segment_thresholds(clean, exact=exact, top=top, recent=recent, accuracy=accuracy)
    return clean.where(in_segment(t)).select(*SEGMENT_COLUMNS)


def raw_segment_filter(t: Thresholds):
    """The income and credit parts of the segment test on raw columns.

    With every threshold from the positive-income population, ``income >= ti``
    implies a positive raw income, which equals the cleaned value.
    """
    if t.empty:
        return F.lit(False)
    return (F.col("income") >= F.lit(t.income)) & (F.col("credit_score") >= F.lit(t.credit_score))


def high_value_records(
    records: DataFrame,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """The high-value segment computed from raw records.

    Same rows as ``high_value_users(clean_users(records))``, but the
    population and the income and credit tests are applied to raw columns
    before cleaning, so they reach the Parquet scan as pushed filters.
    """
    pop = clean_users(positive_income_records(records), as_of)
    t = segment_thresholds(pop, exact=exact, accuracy=accuracy)
    if t.empty:
        return clean_users(records.where(F.lit(False)), as_of).select(*SEGMENT_COLUMNS)
    rows = clean_users(records.where(raw_segment_filter(t)), as_of)
    return rows.where(F.col("reg_days") <= F.lit(t.reg_days)).select(*SEGMENT_COLUMNS)


def segment_scatter(segment: DataFrame, x: str = "income", y: str = "credit_score") -> DataFrame:
    """Each distinct ``(x, y)`` point of the segment with its count."""
    return segment.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


SEGMENT_HISTOGRAM_COLUMNS = ["income", "credit_score", "reg_days"]


def segment_histograms(
    segment: DataFrame, bins: int = 15, columns: list[str] | None = None
) -> DataFrame:
    """Equal-width histograms (15 bins) of income, credit score and ``reg_days``."""
    return histogram(segment, columns or SEGMENT_HISTOGRAM_COLUMNS, bins)


def repeated_records(records: DataFrame) -> DataFrame:
    """Records with an equal in every column, once each, with their number of ``copies``.

    The profile is compared by its digest, so only the columns returned are shuffled.
    """
    kept = ["id", "timestamp", "purchase_history"]
    profile = row_digest(*[c for c in records.columns if c not in kept])
    return (
        records.groupBy(*kept, profile.alias("_profile"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("_profile")
    )


def top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest groups of ``key`` as ``(key, n, rank)``.

    Ties go to the smaller key in code-point order, NULL last.  Only ``k``
    rows reach the final ranking step.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank)


def top_provinces(segment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces with the most segment rows."""
    return top_groups(segment, "province", k)


def province_user_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct users per province (NULL and '' included)."""
    return clean.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_users")
    )


def segment_category_mix(facts: DataFrame, t: Thresholds) -> DataFrame:
    """Fact rows per main category, split by whether the record is in the segment.

    The facts carry the raw profile, so the segment test cleans it the same
    way: negative income counts as 0 and the registration text is parsed.
    """
    clean = facts.withColumn(
        "income", F.when(F.col("income") < 0, F.lit(0.0)).otherwise(F.col("income"))
    ).withColumn("reg_days", days_since(parse_date("registration_date"), DEFAULT_AS_OF))
    flag = F.coalesce(in_segment(t), F.lit(False))
    return clean.groupBy(flag.alias("in_segment"), F.col("main_category")).agg(
        F.count(F.lit(1)).alias("n")
    )
