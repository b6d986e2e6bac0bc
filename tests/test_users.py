"""Cleaning, quality counters and the segment on small hand-made users."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.operators.histogram import histogram
from cartwheel.plans import users
from cartwheel.sources.tables import USER_RECORDS_SCHEMA

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up users with boundary values: ages 17/18/100/101, an income below 0,
# a credit score of 299, invalid flags and dates, municipality addresses and a
# road name holding the province character.
USERS = [
    (1, TS, "a", "a@x", "男", 17, 1000.0, 299, "true", "2020-01-01", "广东省广州市", '{"average_price":12.75,"purchase_frequency":3}'),
    (2, TS, "b", "", "女", 18, -5.0, 300, "false", "2021-01-01", "北京市朝阳区", '{"average_price": 40}'),
    (3, TS, "c", None, "", 100, 0.0, 500, None, "not-a-date", "广西壮族自治区南宁市", "{bad"),
    (4, TS, "d", "d@x", None, 101, 2000.0, 600, "maybe", "", "", ""),
    (5, TS, "e", "e@x", "男", None, None, None, "true", None, None, None),
    (6, TS, "f", "f@x", "男", 30, 9000.0, 850, "true", "2024-12-01", "浙江省杭州市", "{}"),
    (7, TS, "g", "g@x", "女", 40, 9000.0, 850, "false", "2024-12-01", "北京市省府路", "{}"),
    (8, TS, "h", "h@x", "男", 50, 3000.0, 700, "true", "2022-01-01", "江苏省南京市", "{}"),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(USERS, USER_RECORDS_SCHEMA)


def test_missing_profile(records):
    got = {r.column_name: r.n for r in quality.missing_profile(records).collect()}
    assert got["id"] == 0
    assert got["age"] == 1 and got["income"] == 1 and got["credit_score"] == 1
    assert got["is_active"] == 1
    assert got["email"] == 1 + 1  # '' and NULL
    assert got["registration_date"] == 2
    assert got["chinese_address"] == 2
    assert got["purchase_history"] == 2


def test_outliers_and_types(records):
    o = quality.outlier_counts(records).first()
    assert (o.age_outliers, o.low_credit, o.negative_income) == (2, 1, 1)
    t = quality.type_validity(records).first()
    assert (t.invalid_boolean, t.invalid_date) == (1, 3)
    strict = quality.conditional_counts(
        records,
        {
            "b": quality.invalid_boolean("is_active", null_is_invalid=True),
            "d": quality.invalid_date("registration_date", null_is_invalid=False),
        },
    ).first()
    assert (strict.b, strict.d) == (2, 2)


def test_quality_report_is_one_scan(records):
    report = quality.quality_report(records)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1
    rows = {(r.check, r.name): r.n for r in report.collect()}
    assert rows[("count", "rows")] == 8
    assert rows[("type", "invalid_date")] == 3


def test_clean_users(records):
    clean = {r.id: r for r in users.clean_users(records, "2025-01-01").collect()}
    assert clean[1].age is None and clean[4].age is None and clean[2].age == 18
    assert clean[2].income == 0.0 and clean[5].income is None
    assert clean[1].avg_purchase == 12.75 and clean[2].avg_purchase == 40.0
    assert clean[3].avg_purchase is None and clean[1].purchase_freq == 3
    provinces = [clean[i].province for i in range(1, 9)]
    assert provinces == ["广东省", "", "", "", None, "浙江省", "北京市省", "江苏省"]
    assert clean[6].reg_days == 31 and clean[3].reg_days is None


def test_exact_segment(records):
    clean = users.clean_users(records, "2025-01-01")
    t = users.segment_thresholds(clean, exact=True)
    assert (t.income, t.credit_score, t.reg_days) == (9000.0, 850.0, 31.0)
    seg = users.high_value_users(clean, exact=True)
    assert sorted(r.id for r in seg.collect()) == [6, 7]


def test_empty_population_gives_no_rows(spark, records):
    clean = users.clean_users(records.where(F.col("income") < -1e9), "2025-01-01")
    assert users.high_value_users(clean, exact=True).count() == 0
    assert users.high_value_users(clean, exact=False).count() == 0


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (14.0,), (15.0,), (None,)], "v double")
    h = {r.bin: r.n for r in histogram(df, ["v"], 15).collect()}
    assert len(h) == 15 and sum(h.values()) == 5
    assert h[1] == h[2] == h[3] == 1 and h[15] == 2
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = {r.bin: r for r in histogram(const, ["v"], 15).collect()}
    assert rows[8].n == 2 and rows[1].bin_lo == 6.5 and abs(rows[15].bin_hi - 7.5) < 1e-9


def test_top_groups_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("",)], "province string")
    got = [(r.province, r.n, r.rank) for r in users.top_groups(df, "province", 10).orderBy("rank").collect()]
    assert got == [("c", 2, 1), ("", 1, 2), ("a", 1, 3), ("b", 1, 4), (None, 1, 5)]


def test_segment_from_raw_records_equals_cleaned_path(spark, records, scratch_dir):
    records.write.parquet(f"{scratch_dir}/users")
    stored = spark.read.parquet(f"{scratch_dir}/users")
    clean = users.clean_users(stored, "2025-01-01")
    direct = users.high_value_users(clean, exact=True)
    pushed = users.high_value_records(stored, "2025-01-01", exact=True)
    assert sorted(map(tuple, pushed.collect())) == sorted(map(tuple, direct.collect()))
    plan = pushed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(income), IsNotNull(credit_score), GreaterThanOrEqual(income" in plan


def test_repeated_records_differ_in_no_column(records):
    plain = records.where("id = 5")
    # The same values under other columns: NULLs stand elsewhere.
    moved = plain.withColumn("gender", F.lit(None).cast("string")).withColumn("email", F.lit("e@x"))
    swapped = moved.withColumn("gender", F.col("email")).withColumn("email", F.lit(None).cast("string"))
    found = users.repeated_records(plain.union(plain).union(moved).union(swapped).union(records)).collect()
    assert [(r.id, r.purchase_history, r.copies) for r in found] == [(5, None, 3)]
