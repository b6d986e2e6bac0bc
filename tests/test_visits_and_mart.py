"""Shopping visits over late records, and the reporting tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.asof import latest_mark
from cartwheel.operators.clustering import kmeans_segments
from cartwheel.plans import mart
from cartwheel.plans.inputs import load_catalog, load_category_map, load_records
from cartwheel.sources.tables import USER_RECORDS_SCHEMA
from cartwheel.sources.versions import latest_version
from cartwheel.streaming.jobs import record_stream
from cartwheel.streaming.visits import current_visits, visit_stream
from tests.conftest import as_bag


def _at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01T{clock}").replace(tzinfo=dt.timezone.utc)


def _records(spark, rows):
    """Made-up records (user, time of day or None, purchase text)."""
    full = [
        (i, t and _at(t), "u", "e", "男", 30, 1.0, 700, "true", "2020-01-01", "省", text)
        for i, t, text in rows
    ]
    return spark.createDataFrame(full, USER_RECORDS_SCHEMA).coalesce(1)


def test_late_records_extend_start_and_join_visits(spark, scratch_dir):
    def arrive(name, rows):
        _records(spark, rows).write.parquet(f"{scratch_dir}/in/{name}")
        source = record_stream(spark, f"{scratch_dir}/in/*", 1)
        visit_stream(source, f"{scratch_dir}/out", f"{scratch_dir}/ck", compact_every=2)
        return {
            (r.id, r.visit_start.strftime("%H:%M"), r.visit_end.strftime("%H:%M"), r.n_purchases, tuple(r.item_ids))
            for r in current_visits(spark, f"{scratch_dir}/out").collect()
        }

    two, one, bad = '{"items": [{"id": 2}, {"id": 1}]}', '{"items": [{"id": 1}, {"id": null}]}', "{bad"
    first = arrive("a", [(1, "10:00:00", two), (1, "10:45:00", one), (2, "10:00:00", bad), (1, None, two)])
    assert first == {(1, "10:00", "10:00", 1, (1, 2)), (1, "10:45", "10:45", 1, (1,)), (2, "10:00", "10:00", 1, ())}
    # Exactly half an hour still belongs to the visit, a second more does not.
    joined = arrive("b", [(1, "10:15:00", bad), (1, "10:45:00", one), (2, "10:30:01", one)])
    both = {(2, "10:00", "10:00", 1, ()), (2, "10:30", "10:30", 1, (1,))}
    assert joined == {(1, "10:00", "10:45", 3, (1, 2))} | both
    assert arrive("c", [(1, "09:00:00", one)]) == joined | {(1, "09:00", "09:00", 1, (1,))}
    assert arrive("d", [(1, "09:30:00", bad)]) == {(1, "09:00", "10:45", 5, (1, 2))} | both


def test_events_find_the_latest_mark_of_their_key(spark):
    def moment(seconds):
        return F.timestamp_seconds(seconds).alias("at")

    events = spark.range(400).select(
        F.when(F.col("id") % 50 != 0, F.col("id") % 3).alias("user"),
        moment(F.when(F.col("id") % 7 != 0, F.col("id") * 37 % 1000)), "id",
    )
    marks = spark.range(40).select((F.col("id") % 2).alias("user"), moment(100 + F.col("id") * 53 % 900))
    known = [(m.user, m.at) for m in marks.collect()]
    got = latest_mark(events, marks, "user", "at", "mark", bucket_micros=60_000_000).collect()
    assert len(got) == 400
    for r in got:
        reached = [at for user, at in known if r.at and user == r.user and at <= r.at]
        assert r.mark == max(reached, default=None)


def test_a_second_mart_takes_the_place_of_the_first(spark, small_dir, scratch_dir):
    records = load_records(spark, small_dir)
    rest = load_catalog(spark, small_dir), load_category_map(spark, small_dir)
    mart.build_mart(records.limit(50), *rest, scratch_dir)
    facts = mart.build_mart(records, *rest, scratch_dir)
    again = mart.build_mart(records.union(records.limit(200)), *rest, scratch_dir)
    assert as_bag(again.collect()) == as_bag(facts.collect())
    newest = latest_version(spark, scratch_dir)
    assert newest.endswith("v=2")
    users, products = (spark.read.parquet(f"{newest}/{t}") for t in ("users", "products"))
    with pytest.raises(ValueError, match="products"):
        mart.check_references(facts, users, products.where("false"))
    with pytest.raises(ValueError, match="user versions"):
        mart.check_references(facts, users.where("false"), products)


def test_no_cluster_stays_empty_with_enough_points(spark):
    rows = [(i, float(i % 5), 0.0) for i in range(200)] + [(200 + i, 1000.0 + i, 5.0) for i in range(2)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    for seed in range(3):
        assert kmeans_segments(df, "id", ["a", "b"], k=5, seed=seed).select("cluster").distinct().count() == 5
    few = kmeans_segments(df.where("a < 3"), "id", ["a", "b"], k=5)
    assert few.select("cluster").distinct().count() == 3
    assert few.agg(F.max("distance")).first()[0] < 1e-6
