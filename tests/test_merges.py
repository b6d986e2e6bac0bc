"""Upserts and versioned history: merging portions equals one run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import catalog as cat
from cartwheel.plans.inputs import load_catalog, load_records
from cartwheel.plans.profiles import (
    merge_history,
    merge_profiles,
    profile_history,
    profile_state,
    public_profiles,
)
from cartwheel.plans.purchases import catalog_entries
from cartwheel.sources.tables import USER_RECORDS_SCHEMA
from tests.conftest import as_bag, data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_history_does_not_depend_on_bucket_width(spark, odd_dir):
    records = load_records(spark, odd_dir)
    hourly = as_bag(profile_history(records).collect())
    assert as_bag(profile_history(records, bucket_micros=1).collect()) == hourly
    ten_years = 10 * 365 * 86_400_000_000
    assert as_bag(profile_history(records, bucket_micros=ten_years).collect()) == hourly


def test_a_late_record_splits_an_old_version(spark):
    def records(*rows):
        columns = ["user_name", "email", "gender", "age", "income", "credit_score"]
        columns += ["is_active", "registration_date", "chinese_address"]
        df = spark.createDataFrame(rows, "id long, day string, user_name string")
        rest = [F.lit(None).cast(USER_RECORDS_SCHEMA[c].dataType).alias(c) for c in columns[1:]]
        day = F.to_timestamp("day").alias("timestamp")
        return df.select("id", day, "user_name", *rest, F.lit(None).cast("string").alias("purchase_history"))

    # Made-up users: the record of 4 January arrives after that of 5 January.
    first = records((1, "2024-01-02", "a"), (1, "2024-01-05", "a"), (2, "2024-01-01", "x"))
    late = records((1, "2024-01-04", "b"))
    merged = merge_history(profile_history(first), first, late)
    got = {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.user_name, r.n_records) for r in merged.collect()}
    assert got == {(1, 2, 4, "a", 1), (1, 4, 5, "b", 1), (1, 5, None, "a", 1), (2, 1, None, "x", 1)}


def test_profile_merge_in_portions(spark, odd_dir):
    records = load_records(spark, odd_dir)
    a, b, c = records.randomSplit([0.3, 0.3, 0.4], seed=3)
    table = merge_profiles(merge_profiles(merge_profiles(None, a), b), c)
    once = profile_state(records)
    assert as_bag(public_profiles(table).collect()) == as_bag(public_profiles(once).collect())
    other_order = merge_profiles(merge_profiles(merge_profiles(None, c), a), b)
    assert as_bag(public_profiles(other_order).collect()) == as_bag(public_profiles(once).collect())


def test_catalog_merge_in_any_order(spark, odd_dir):
    entries = catalog_entries(load_catalog(spark, odd_dir))
    batches = [r.batch_id for r in entries.select("batch_id").distinct().collect()]
    half = set(batches[: len(batches) // 2])
    first = entries.where(F.col("batch_id").isin(*half)) if half else entries.limit(0)
    second = entries.where(~F.col("batch_id").isin(*half)) if half else entries
    once = cat.public_products(cat.merge_products(None, entries))
    forward = cat.public_products(cat.merge_products(cat.merge_products(None, first), second))
    backward = cat.public_products(cat.merge_products(cat.merge_products(None, second), first))
    assert as_bag(forward.collect()) == as_bag(once.collect())
    assert as_bag(backward.collect()) == as_bag(once.collect())


def test_merge_jobs_over_two_arrivals_equal_one_run(spark, odd_dir, scratch_dir):
    from cartwheel.plans import purchase_jobs, user_jobs

    for name, job in [
        ("user_records", user_jobs.latest_user_profiles_job),
        ("user_records", user_jobs.profile_history_job),
        ("product_catalog", purchase_jobs.merge_catalog_products_job),
    ]:
        whole = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        # Split at random, so that each part holds records older than the other's.
        for i, part in enumerate(whole.randomSplit([1.0, 1.0], seed=3)):
            arrived = f"{scratch_dir}/{job.__name__}/{i}"
            part.write.parquet(f"{arrived}/{name}.parquet")
            merged = job(spark, arrived, f"{scratch_dir}/{job.__name__}/table")
        assert as_bag(merged.collect()) == as_bag(job(spark, odd_dir).collect())


def test_a_second_export_replaces_the_first(spark, odd_dir, scratch_dir):
    from cartwheel.plans import mining_jobs

    for _ in range(2):
        rules = as_bag(mining_jobs.export_refund_rules_jsonl_job(spark, odd_dir, f"{scratch_dir}/rules").collect())
        report = mining_jobs.purchase_mining_report_job(spark, odd_dir, f"{scratch_dir}/report").collect()
        assert spark.read.json(f"{scratch_dir}/rules").count() == len(rules) > 0
        counts = {r.result: spark.read.json(f"{scratch_dir}/report/{r.result}").count() for r in report}
        assert counts == {r.result: r.n for r in report} and counts["refund_patterns"] == len(rules)


def test_mining_with_catalog_files_returns_every_finding(spark, odd_dir, scratch_dir):
    from cartwheel.plans import mining_jobs
    from cartwheel.plans.inputs import load_category_map

    load_catalog(spark, odd_dir).select("products").write.json(f"{scratch_dir}/catalog")
    parts = load_records(spark, odd_dir), f"{scratch_dir}/catalog", load_category_map(spark, odd_dir)
    first = mining_jobs.run_purchase_mining(*parts, f"{scratch_dir}/out").collect()
    found = mining_jobs.run_purchase_mining(*parts, f"{scratch_dir}/out")
    assert as_bag(found.collect()) == as_bag(first)
    counts = {r.result: r.n for r in mining_jobs.purchase_mining_report_job(spark, odd_dir).collect()}
    assert {r.result: r["count"] for r in found.groupBy("result").count().collect()} == {
        name: n for name, n in counts.items() if n
    }
    assert found.where("path <> concat('" + scratch_dir + "/out/', result)").isEmpty()
    rules = found.where("result = 'refund_patterns'").select("antecedent", "consequent", "support")
    want = mining_jobs.refund_rules_job(spark, odd_dir).selectExpr(
        "array_join(antecedent, ',')", "array_join(consequent, ',')", "support"
    )
    assert as_bag(rules.collect()) == as_bag(want.collect())

    # Made-up broken line: the job must not go on without its products.
    with open(f"{scratch_dir}/broken.json", "w") as lines:
        lines.write('{"products": [{"id": 1}]}\n{"products": [{"id"\n')
    with pytest.raises(Exception, match="MALFORMED|Malformed|FAILFAST"):
        mining_jobs.run_purchase_mining(parts[0], f"{scratch_dir}/broken.json", parts[2], f"{scratch_dir}/out")
