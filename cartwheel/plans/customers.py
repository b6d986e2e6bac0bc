"""Customer analyses: retention, value, scores, repeat purchases and revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import utc_date
from cartwheel.functions.taxonomy import OTHER_CATEGORY, map_taxonomy
from cartwheel.operators.components import group_members
from cartwheel.operators.quantiles import exact_quantiles
from cartwheel.operators.ranking import with_rank
from cartwheel.operators.sketches import merge_sketches, rolling_distinct, sketch_by
from cartwheel.plans.catalog import merge_catalog_products
from cartwheel.plans.purchases import record_items
from cartwheel.session import checkpointed

HORIZON_DAYS = 365


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(records: DataFrame) -> DataFrame:
    """Users of each first-purchase month who buy in each later month.

    Every record with a timestamp is a purchase.  A user is one row with the
    set of months they bought in, which the calendar bounds.
    """
    months = records.where(F.col("timestamp").isNotNull()).select(
        "id", F.trunc(utc_date("timestamp"), "month").alias("month")
    )
    users = months.groupBy("id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
    )
    active = users.select("cohort_month", F.explode("months").alias("month"))
    since = (_month_number("month") - _month_number("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_users")
    )
    # All users of a cohort buy in its first month.
    size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("n_users") / size)


def customer_lifetime_value(summary: DataFrame) -> DataFrame:
    """Each user's spend projected over a year, ranked from the highest.

    ``summary`` has one row per user with ``spend``, ``first_date`` and
    ``last_date``.  A history shorter than a year counts as a year.  Users
    without a value have no rank.
    """
    span = F.datediff("last_date", "first_date")
    value = F.col("spend") * HORIZON_DAYS / F.greatest(F.lit(HORIZON_DAYS), F.col("span_days"))
    valued = summary.select("id", "spend", span.alias("span_days")).withColumn(
        "projected_value", F.when(F.col("span_days").isNotNull(), value)
    )
    missing = F.col("projected_value").isNull()
    ranked = with_rank(valued, [F.desc_nulls_last("projected_value"), F.asc("id")], "value_rank")
    return ranked.withColumn("value_rank", F.when(~missing, F.col("value_rank")))


def linked_accounts(records: DataFrame) -> DataFrame:
    """Accounts that share an email address, directly or through other accounts.

    An address is any text with ``@``, without spaces at its ends and with
    ASCII letters in either case.  Accounts without a link have no row.
    """
    address = F.btrim("email", F.lit(" \u3000"))
    address = F.translate(address, ascii_uppercase, ascii_lowercase)
    held = checkpointed(
        records.where(F.contains("email", F.lit("@"))).select("id", address.alias("email")).distinct()
    )
    groups = checkpointed(group_members(held, "id", "email"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_accounts")).where("n_accounts > 1")
    linked = groups.join(sizes, "group_id")
    emails = linked.join(held, "id").groupBy("group_id").agg(F.count_distinct("email").alias("n_emails"))
    return linked.join(emails, "group_id").select("id", "group_id", "n_accounts", "n_emails")


def merge_buyer_summaries(stored: DataFrame | None, records: DataFrame) -> DataFrame:
    """One sketch of the buyers of each UTC day: ``stored`` ones with later ``records`` added."""
    bought = records.where(F.col("timestamp").isNotNull()).select("id", utc_date("timestamp").alias("day"))
    new = sketch_by(bought, "day", "id")
    return merge_sketches(stored.unionByName(new), "day") if stored else new


def rolling_active_buyers(summaries: DataFrame, windows: Sequence[int] = (7, 30)) -> DataFrame:
    """About how many buyers the days up to each day had, from the daily summaries alone."""
    return rolling_distinct(summaries, "day", windows).withColumnRenamed("n", "n_users_approx")


def rfm_segments(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Scores from 1 to 5 (best) for recency, frequency and spend of each user.

    The cuts between scores are the exact quintiles over all users, so users
    with equal values have equal scores.  A missing measure has no score.
    """
    users = checkpointed(
        summary.select(
            "id",
            F.datediff(F.lit(as_of), "last_date").alias("recency_days"),
            F.col("n_records").alias("frequency"),
            F.col("spend").alias("monetary"),
        )
    )
    measures = ["recency_days", "frequency", "monetary"]
    specs = [(measure, k / 5) for measure in measures for k in range(1, 5)]
    found = exact_quantiles(users, specs)
    cuts = {m: [v for (c, _), v in zip(specs, found) if c == m and v is not None] for m in measures}

    def score(measure: str, passed) -> Column:
        total = F.lit(1)
        for cut in cuts[measure]:
            total = total + passed(F.lit(cut), F.col(measure)).cast("int")
        return F.when(F.col(measure).isNotNull(), total)

    return users.select(
        "*",
        score("recency_days", lambda cut, value: cut >= value).alias("r_score"),
        score("frequency", lambda cut, value: cut < value).alias("f_score"),
        score("monetary", lambda cut, value: cut < value).alias("m_score"),
    )


def repeat_purchase_intervals(facts: DataFrame) -> DataFrame:
    """Days between a user's consecutive purchases in a main category.

    Everything a user buys in a category on one day is one purchase.
    """
    days = facts.where(F.col("purchase_date").isNotNull()).select("main_category", "id", "purchase_date")
    in_turn = Window.partitionBy("main_category", "id").orderBy("purchase_date")
    gap = F.datediff("purchase_date", F.lag("purchase_date").over(in_turn))
    gaps = days.distinct().select("main_category", gap.alias("days")).where("days IS NOT NULL")
    counts = gaps.groupBy("main_category", "days").agg(F.count(F.lit(1)).alias("n"))
    category = Window.partitionBy("main_category")
    so_far = F.sum("n").over(category.orderBy("days"))
    return counts.withColumn("cum_share", so_far / F.sum("n").over(category))


def sold_items(records: DataFrame, catalog_lines: DataFrame, category_map: DataFrame) -> DataFrame:
    """Items of purchases with a time: ``id``, ``day``, ``main_category`` and ``price``.

    A record sent again counts once, and each product has the one price and
    category of its latest catalog entry, so neither inflates the sales.
    """
    products = merge_catalog_products(catalog_lines).select(
        F.col("product_id").alias("item_id"), "category", "price"
    )
    products = map_taxonomy(products, category_map, "category", "main_category", OTHER_CATEGORY)
    sent_once = records.where(F.col("timestamp").isNotNull()).distinct()
    items = record_items(sent_once, with_category=False).select(
        "id", "item_id", utc_date("timestamp").alias("day")
    )
    main = F.coalesce("main_category", F.lit(OTHER_CATEGORY)).alias("main_category")
    return items.join(products, "item_id", "left").select("id", "day", main, "price")


def monthly_category_revenue(
    records: DataFrame, catalog_lines: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Revenue per month and main category against the same month a year before."""
    # First per buyer, so that counting buyers needs no second pass over the items.
    per_buyer = (
        sold_items(records, catalog_lines, category_map)
        .groupBy(F.trunc("day", "month").alias("month"), "main_category", "id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid"))
    )
    monthly = per_buyer.groupBy("month", "main_category").agg(
        F.sum("n").alias("n_items"),
        F.count(F.lit(1)).alias("n_buyers"),
        F.sum("paid").alias("revenue"),
    )
    year_before = (
        Window.partitionBy("main_category").orderBy(_month_number("month")).rangeBetween(-12, -12)
    )
    return monthly.withColumn("revenue_year_before", F.first("revenue").over(year_before)).withColumn(
        "ratio", F.try_divide("revenue", "revenue_year_before")
    )
