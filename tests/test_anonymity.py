"""Shared profiles: every promise of the groups, checked row by row."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.anonymity import with_ranges
from cartwheel.plans import sharing
from cartwheel.plans.inputs import load_records
from cartwheel.plans.profiles import latest_user_profiles
from cartwheel.plans.users import clean_users
from tests.conftest import data_root

K = 10


def check_groups(rows: list[tuple]) -> None:
    """``rows``: (within, age, days, (age_from, age_to, days_from, days_to))."""
    groups = defaultdict(list)
    for within, age, days, box in rows:
        groups[within, box].append((age, days))
    for (_, box), points in groups.items():
        assert len(points) >= K
        for axis in (0, 1):
            values = sorted(p[axis] for p in points)
            assert (values[0], values[-1]) == box[2 * axis : 2 * axis + 2]
            # A cut between two different values would leave too few on one side.
            assert not any(values[i - 1] < values[i] for i in range(K, len(values) - K + 1))
    boxes = defaultdict(list)
    for within, box in groups:
        for a in boxes[within]:
            assert any(a[i + 1] < box[i] or box[i + 1] < a[i] for i in (0, 2))
        boxes[within].append(box)


def test_groups_are_large_apart_and_no_coarser_than_needed(spark):
    users = spark.range(3000).select(
        "id",
        # A third of all rows share one point; one value of "place" has nine rows.
        F.when(F.col("id") < 9, "small").when(F.col("id") % 2 == 0, "town").alias("place"),
        F.when(F.col("id") % 3 == 0, 40).when(F.col("id") % 101 != 0, 18 + F.col("id") * 7 % 60)
        .cast("int").alias("age"),
        F.when(F.col("id") % 3 == 0, 100).otherwise(F.col("id") * 31 % 997).cast("int").alias("days"),
    )
    got = with_ranges(users, "place", ["age", "days"], K)
    assert got.columns == ["id", "place", "age_from", "age_to", "days_from", "days_to"]
    rows = got.join(users.select("id", "age", "days"), "id").collect()
    want = users.where("id >= 9 and age is not null")
    assert sorted(r.id for r in rows) == sorted(r.id for r in want.collect())
    check_groups([(r.place, r.age, r.days, (r.age_from, r.age_to, r.days_from, r.days_to)) for r in rows])
    assert with_ranges(users.where("false"), "place", ["age", "days"], K).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shared_profiles_keep_each_user_but_no_identifier(spark, folder):
    base = os.path.join(data_root(), folder)
    got = sharing.anonymous_profiles_job(spark, base).collect()
    profiles = latest_user_profiles(load_records(spark, base))
    users = clean_users(profiles.withColumn("purchase_history", F.lit(None).cast("string"))).where(
        "age is not null and reg_days is not null"
    ).collect()
    size = Counter(u.province for u in users)
    want = Counter((u.province, u.income, u.credit_score) for u in users if size[u.province] >= K)
    assert Counter((r.province, r.income, r.credit_score) for r in got) == want
    boxes = Counter((r.province, r.age_from, r.age_to, r.reg_from, r.reg_to) for r in got)
    assert min(boxes.values()) >= K
