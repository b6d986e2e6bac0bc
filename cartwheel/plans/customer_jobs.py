"""Jobs over the customer base.

Each ``*_job(spark, base_dir)`` reads the tables in ``base_dir``; the
``*_SQL`` constants state the same result in DuckDB SQL for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import customers
from cartwheel.plans import sql_macros as M
from cartwheel.plans.inputs import load_catalog, load_category_map, load_facts, load_records
from cartwheel.plans.purchase_jobs import USER_PURCHASE_SUMMARY_SQL, user_purchase_summary_job
from cartwheel.session import run_dir
from cartwheel.sources.versions import merge_into

AS_OF = dt.date(2025, 1, 1)


def cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention table: who of each first-purchase month still buys later."""
    return customers.cohort_retention(load_records(spark, base_dir))


COHORT_RETENTION_SQL = f"""
WITH months AS (
    SELECT DISTINCT id, CAST(date_trunc('month', {M.utc_date('timestamp')}) AS DATE) AS month
    FROM user_records WHERE timestamp IS NOT NULL),
cohorts AS (SELECT id, min(month) AS cohort_month FROM months GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(*) AS n_users, count(*) / any_value(size) AS share
FROM months JOIN cohorts USING (id) JOIN sizes USING (cohort_month) GROUP BY ALL
"""


def customer_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All users ranked by their spend projected over a year."""
    return customers.customer_lifetime_value(user_purchase_summary_job(spark, base_dir))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH valued AS (
    SELECT id, spend, CAST(last_date - first_date AS INTEGER) AS span_days,
        CASE WHEN last_date IS NOT NULL
            THEN spend * 365 / greatest(365, last_date - first_date) END AS projected_value
    FROM ({USER_PURCHASE_SUMMARY_SQL}))
SELECT *, CASE WHEN projected_value IS NOT NULL
    THEN row_number() OVER (ORDER BY projected_value DESC NULLS LAST, id) END AS value_rank
FROM valued
"""


def rfm_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every user."""
    return customers.rfm_segments(user_purchase_summary_job(spark, base_dir), AS_OF)


def _score(measure: str, passed: str) -> str:
    cuts = f"(SELECT list({measure} ORDER BY {measure}) FROM users WHERE {measure} IS NOT NULL)"
    count = f"SELECT count(*) FROM range(1, 5) k(k) WHERE {cuts}[(k * n_{measure} + 4) // 5] {passed} {measure}"
    return f"CASE WHEN {measure} IS NOT NULL THEN CAST(1 + ({count}) AS INTEGER) END"


RFM_SEGMENTS_SQL = f"""
WITH users AS (
    SELECT id, CAST(DATE '2025-01-01' - last_date AS INTEGER) AS recency_days,
        n_records AS frequency, spend AS monetary FROM ({USER_PURCHASE_SUMMARY_SQL})),
counted AS (
    SELECT *, count(recency_days) OVER () AS n_recency_days, count(frequency) OVER () AS n_frequency,
        count(monetary) OVER () AS n_monetary FROM users)
SELECT id, recency_days, frequency, monetary, {_score('recency_days', '>=')} AS r_score,
    {_score('frequency', '<')} AS f_score, {_score('monetary', '<')} AS m_score
FROM counted
"""


def repeat_purchase_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days pass until a user buys in the same category again."""
    return customers.repeat_purchase_intervals(load_facts(spark, base_dir))


REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH days AS (
    SELECT DISTINCT main_category, id, purchase_date FROM {M.FACTS} WHERE purchase_date IS NOT NULL),
gaps AS (
    SELECT main_category, CAST(purchase_date - lag(purchase_date) OVER (
        PARTITION BY main_category, id ORDER BY purchase_date) AS INTEGER) AS days FROM days),
counts AS (SELECT main_category, days, count(*) AS n FROM gaps WHERE days IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT sum(n) FROM counts b WHERE b.main_category = a.main_category AND b.days <= a.days)
    / (SELECT sum(n) FROM counts b WHERE b.main_category = a.main_category) AS cum_share
FROM counts a
"""


def monthly_category_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per main category against the year before."""
    return customers.monthly_category_revenue(
        load_records(spark, base_dir), load_catalog(spark, base_dir), load_category_map(spark, base_dir)
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH entries AS (
    SELECT exported_at, batch_id, unnest(products) AS p, unnest(range(len(products))) AS pos
    FROM product_catalog),
products AS (
    SELECT p.id AS product_id, p.category AS category, p.price AS price FROM entries WHERE p.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.id ORDER BY exported_at DESC, batch_id DESC, pos DESC) = 1),
records AS (SELECT DISTINCT * FROM user_records WHERE timestamp IS NOT NULL),
monthly AS (
    SELECT CAST(date_trunc('month', {M.utc_date('i.timestamp')}) AS DATE) AS month,
        coalesce(m.main_category, '其他') AS main_category, count(*) AS n_items,
        count(DISTINCT i.id) AS n_buyers, sum(p.price) AS revenue
    FROM {M.items_from(f'(SELECT *, {M.PURCHASE_JSON} AS j FROM records)')} i
    LEFT JOIN products p ON i.item_id = p.product_id
    LEFT JOIN category_map m ON p.category = m.leaf_category GROUP BY ALL)
SELECT a.*, b.revenue AS revenue_year_before,
    CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue END AS ratio
FROM monthly a LEFT JOIN monthly b
    ON b.main_category = a.main_category AND b.month = a.month - INTERVAL 12 MONTH
"""


def linked_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that probably belong to one customer, by shared email addresses."""
    return customers.linked_accounts(load_records(spark, base_dir))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT id, translate(trim(email, ' ' || chr(12288)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM user_records WHERE email LIKE '%@%'),
links AS (SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (email)),
reach AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id),
grouped AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
sizes AS (
    SELECT group_id, count(DISTINCT id) AS n_accounts, count(DISTINCT email) AS n_emails
    FROM grouped JOIN held USING (id) GROUP BY group_id)
SELECT id, group_id, n_accounts, n_emails FROM grouped JOIN sizes USING (group_id) WHERE n_accounts > 1
"""


def rolling_active_buyers_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Buyers of the 7 and 30 days up to each day.

    The daily summaries are kept in ``folder``.  Called again with the same one,
    the job adds the records of ``base_dir`` to them; it needs only new records.
    """
    records = load_records(spark, base_dir)
    folder = folder or f"{run_dir(spark, 'rolling_active_buyers')}/summaries"
    stored = merge_into(spark, folder, lambda table: customers.merge_buyer_summaries(table, records))
    return customers.rolling_active_buyers(stored)
