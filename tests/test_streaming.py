"""Streams stopped and restarted give the rows of one batch run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.plans.inputs import load_catalog, load_category_map, load_records
from cartwheel.plans.profiles import latest_user_profiles, public_profiles
from cartwheel.plans.purchases import flatten_purchases
from cartwheel.streaming import jobs as S
from tests.conftest import as_bag


def _split_records(spark, base, folder, parts=4):
    """Write the records as several files so a stream sees several batches."""
    records = load_records(spark, base)
    records.repartition(parts).write.mode("overwrite").parquet(folder)
    return records


def _arrive_in_two_waves(spark, base, folder):
    """Write part of the records, then return a function writing the rest."""
    records = load_records(spark, base)
    records = records.withColumn("_wave", (F.pmod(F.xxhash64(*records.columns), F.lit(5)) < 2).cast("int"))
    records.where("_wave = 1").drop("_wave").repartition(2).write.parquet(f"{folder}/w1")

    def second_wave():
        records.where("_wave = 0").drop("_wave").repartition(3).write.parquet(f"{folder}/w2")

    return records.drop("_wave"), second_wave


def test_streams_resume_after_a_stop(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    records, second_wave = _arrive_in_two_waves(spark, small_dir, src)
    cat, tax = load_catalog(spark, small_dir), load_category_map(spark, small_dir)
    facts_dir, counts_dir, prof_dir = (os.path.join(scratch_dir, x) for x in ("facts", "counts", "prof"))

    def run_all():
        S.flatten_stream(S.record_stream(spark, f"{src}/*", 1), cat, tax, facts_dir, f"{scratch_dir}/ck1")
        S.daily_category_count_stream(
            S.record_stream(spark, f"{src}/*", 1), cat, tax, counts_dir, f"{scratch_dir}/ck2"
        )
        S.latest_profile_stream(
            S.record_stream(spark, f"{src}/*", 1), prof_dir, f"{scratch_dir}/ck3", compact_every=2
        )

    run_all()  # first wave, then the streams stop
    second_wave()
    run_all()  # resume from the checkpoints

    facts = flatten_purchases(records, cat, tax)
    got = spark.read.parquet(facts_dir)
    assert as_bag(got.collect()) == as_bag(facts.select(*got.columns).collect())
    counts = facts.groupBy("purchase_date", "main_category").count()
    assert as_bag(S.last_version(spark, counts_dir).collect()) == as_bag(counts.collect())
    assert os.path.isdir(os.path.join(prof_dir, "base"))
    profiles = public_profiles(S.current_profiles(spark, prof_dir))
    assert as_bag(profiles.collect()) == as_bag(latest_user_profiles(records).collect())


def test_profile_and_counter_streams(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    records = _split_records(spark, small_dir, src)
    table, ck = os.path.join(scratch_dir, "profiles"), os.path.join(scratch_dir, "ck")
    S.latest_profile_stream(S.record_stream(spark, src, 1), table, ck)
    got = public_profiles(S.current_profiles(spark, table))
    assert as_bag(got.collect()) == as_bag(latest_user_profiles(records).collect())

    counters, ck2 = os.path.join(scratch_dir, "counters"), os.path.join(scratch_dir, "ck2")
    S.quality_counter_stream(S.record_stream(spark, src, 1), counters, ck2)
    got = S.last_version(spark, counters)
    assert as_bag(got.collect()) == as_bag(quality.quality_report(records).collect())


def test_late_hourly_counts_drop_only_late_rows(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    records = _split_records(spark, small_dir, src, parts=1)
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    S.late_hourly_count_stream(S.record_stream(spark, src, 1), out, ck)
    hours = spark.read.parquet(out)
    total = hours.agg(F.sum("n")).first()[0] or 0
    assert total <= records.where(F.col("timestamp").isNotNull()).count()
    assert hours.groupBy("hour_start").count().where("count > 1").count() == 0


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    import datetime as dt

    from cartwheel.sources.tables import USER_RECORDS_SCHEMA

    def rows(times):
        return [
            (i, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), "u", "e", "男", 30, 1.0,
             700, "true", "2020-01-01", "省", "{}")
            for i, t in enumerate(times)
        ]

    src = os.path.join(scratch_dir, "in")
    first = ["2024-01-01T10:05:00", "2024-01-01T10:10:00", "2024-01-01T13:00:00"]
    second = ["2024-01-01T09:30:00", "2024-01-01T12:30:00", "2024-01-01T16:00:00"]
    spark.createDataFrame(rows(first), USER_RECORDS_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame(rows(second), USER_RECORDS_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    S.late_hourly_count_stream(S.record_stream(spark, f"{src}/*", 1), out, ck, lateness="2 hours")
    got = {r.hour_start.strftime("%H:%M"): r.n for r in spark.read.parquet(out).collect()}
    # Rows within the limit always count and closed hours are written once;
    # the 09:30 row is beyond the limit, which the watermark may or may not drop.
    assert {k: v for k, v in got.items() if k != "09:00"} == {"10:00": 2, "12:00": 1, "13:00": 1}
    assert got.get("09:00", 1) == 1
    assert "16:00" not in got


def test_open_hours_are_kept_by_few_tasks(spark, small_dir, scratch_dir):
    src, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    _split_records(spark, small_dir, src, parts=2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    S.late_hourly_count_stream(S.record_stream(spark, src, 1), os.path.join(scratch_dir, "hours"), ck)
    kept = [name for name in os.listdir(f"{ck}/state/0") if name.isdigit()]
    assert 1 <= len(kept) <= S.HOUR_PARTITIONS < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_stream_jobs_read_the_named_table_alone_and_resume(spark, small_dir, scratch_dir):
    import pytest

    from cartwheel.streaming import stream_jobs

    table = f"{scratch_dir}/user_records.parquet"
    records = spark.read.parquet(f"{small_dir}/user_records.parquet")
    first, second = records.randomSplit([1.0, 1.0], seed=1)
    first.write.parquet(table)
    records.write.parquet(f"{table}.old")
    folder = f"{scratch_dir}/run"
    stream_jobs.stream_latest_profiles_job(spark, scratch_dir, folder)
    second.write.mode("append").parquet(table)
    got = stream_jobs.stream_latest_profiles_job(spark, scratch_dir, folder)
    assert as_bag(got.collect()) == as_bag(latest_user_profiles(records).collect())

    records.drop("age").write.parquet(f"{scratch_dir}/short/user_records.parquet")
    with pytest.raises(ValueError, match="age"):
        stream_jobs.stream_latest_profiles_job(spark, f"{scratch_dir}/short")
