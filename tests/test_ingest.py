"""Ingestion: schema checks, quarantine reasons and a lossless split."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.ingest import ingest_records
from cartwheel.sources.tables import USER_RECORDS_SCHEMA, read_user_records

TS = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)

# Made-up purchase texts: valid, empty object, mistyped fields, malformed,
# cut off, a JSON array, the empty string and NULL.
TEXTS = [
    '{"average_price": 10.5, "purchase_frequency": 2, "category": "食品", "items": [{"id": 1}, {"id": null}]}',
    "{}",
    '{"average_price": "7", "purchase_frequency": 1.5, "items": [{"id": "3"}]}',
    "{bad",
    '{"average_price": 12',
    "[1, 2]",
    "",
    None,
]


def _records(spark):
    rows = [
        (i, TS, "u", "e", "女", 30, 1.0, 700, "true", "2020-01-01", "浙江省", t)
        for i, t in enumerate(TEXTS)
    ]
    return spark.createDataFrame(rows, USER_RECORDS_SCHEMA)


def test_split_and_reasons(spark, scratch_dir):
    accepted, rejected = ingest_records(_records(spark), os.path.join(scratch_dir, "out"))
    acc = {r.id: r for r in accepted.collect()}
    rej = {r.id: r.reason for r in rejected.collect()}
    assert len(acc) + len(rej) == len(TEXTS)
    assert rej == {3: "malformed", 4: "malformed", 5: "malformed", 6: "empty", 7: "null"}
    assert acc[0].average_price == 10.5 and acc[0].item_ids == [1, None]
    assert acc[1].item_ids is None and acc[1].category is None
    assert acc[2].average_price is None and acc[2].purchase_frequency is None
    assert acc[2].item_ids == [None]
    assert rejected.where(F.col("id") == 3).first().purchase_history == "{bad"


def test_schema_is_checked_before_reading(spark, scratch_dir):
    bad = _records(spark).withColumn("age", F.col("age").cast("string"))
    path = os.path.join(scratch_dir, "bad")
    bad.write.parquet(path)
    with pytest.raises(ValueError, match="age"):
        read_user_records(spark, path)
    missing = _records(spark).drop("email")
    path2 = os.path.join(scratch_dir, "missing")
    missing.write.parquet(path2)
    with pytest.raises(ValueError, match="email"):
        read_user_records(spark, path2)
