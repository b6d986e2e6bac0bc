"""Predictions and links between accounts on made-up purchases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.components import group_members
from cartwheel.operators.sketches import rolling_distinct, sketch_by


def test_members_of_chains_and_hubs(spark):
    chain = [(i, f"c{k}") for i in range(50) for k in (i, i + 1)]
    hub = [(100 + i, "hub") for i in range(50)] + [(70, None), (None, "hub"), (71, "alone")]
    found = group_members(spark.createDataFrame(chain + hub, "id long, k string"), "id", "k").collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(50)} | {100 + i: 100 for i in range(50)} | {71: 71}


def test_estimates_of_few_and_many(spark):
    days = spark.range(300_000).select("id", F.expr("date_add(date'2024-01-01', int(log10(id + 1) * 2))").alias("day"))
    found = {r.day: r.n for r in rolling_distinct(sketch_by(days, "day", "id"), "day", [400]).collect()}
    for r in days.groupBy("day").agg(F.max("id").alias("last")).collect():
        assert found[r.day] == pytest.approx(r.last + 1, rel=0.05)
