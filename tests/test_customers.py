"""Customer analyses on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cartwheel.plans import customers


def test_retention_counts_users_by_month_since_their_first(spark):
    rows = [(1, "2024-01-31"), (1, "2024-02-01"), (1, "2024-02-02"), (2, "2024-01-05")]
    rows += [(3, "2024-02-10"), (3, "2025-02-10"), (4, None)]
    records = spark.createDataFrame(rows, "id long, day string").select(
        "id", F.to_timestamp("day").alias("timestamp")
    )
    got = {(r.cohort_month.isoformat(), r.months_since): (r.n_users, r.share)
           for r in customers.cohort_retention(records).collect()}
    assert got == {
        ("2024-01-01", 0): (2, 1.0), ("2024-01-01", 1): (1, 0.5),
        ("2024-02-01", 0): (1, 1.0), ("2024-02-01", 12): (1, 1.0),
    }


def test_scores_of_five_users(spark):
    rows = [(i, i, None if i == 5 else 10.0 * i, dt.date(2024, 12, i)) for i in range(1, 6)]
    summary = spark.createDataFrame(rows, "id long, n_records long, spend double, last_date date")
    got = {r.id: (r.recency_days, r.r_score, r.f_score, r.m_score)
           for r in customers.rfm_segments(summary, dt.date(2025, 1, 1)).collect()}
    # Spend has four values, so its cuts are all four of them.
    assert got == {1: (31, 1, 1, 1), 2: (30, 2, 2, 2), 3: (29, 3, 3, 3), 4: (28, 4, 4, 4), 5: (27, 5, 5, None)}
