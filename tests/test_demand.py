"""Demand shifts and forecasts on made-up series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from cartwheel.plans import demand


def total_cost(y, periods):
    price = 3 * np.log(len(y)) * np.mean(np.diff(y) ** 2) / 2
    return sum(((y[a:b] - y[a:b].mean()) ** 2).sum() + price for a, b in periods)


def all_divisions(n, shortest):
    yield [(0, n)]
    for cut in range(shortest, n - shortest + 1):
        for rest in all_divisions(n - cut, shortest):
            yield [(0, cut), *((a + cut, b + cut) for a, b in rest)]


def test_no_division_is_better():
    rng = np.random.default_rng(1)
    for level in (0, 3, 8):
        y = np.concatenate([rng.poisson(20, 20), rng.poisson(20 + level, 17), rng.poisson(20, 16)]).astype(float)
        best = min(total_cost(y, periods) for periods in all_divisions(len(y), 14))
        assert total_cost(y, demand.best_periods(y)) == pytest.approx(best)
    assert demand.best_periods(np.full(400, 1e8)) == [(0, 400)]
    assert demand.best_periods(np.arange(27.0)) == [(0, 27)]


def sales(spark, per_day):
    """One row per item, from (category, day) -> number of items."""
    rows = [(category, day, n) for (category, day), n in per_day.items()]
    df = spark.createDataFrame(rows, "main_category string, day date, n int")
    return df.selectExpr("main_category", "day", "explode(sequence(1, n)) as item").where("item > 0")


def test_shifts_of_each_category(spark):
    rng, start = random.Random(2), dt.date(2024, 1, 1)
    days = [start + dt.timedelta(i) for i in range(120)]
    per_day = {("steady", day): 5 for day in days}
    per_day |= {("up", day): rng.randint(3, 5) + 20 * (i >= 50) for i, day in enumerate(days)}
    per_day |= {("late", days[100]): 1}
    found = demand.demand_shifts(sales(spark, per_day)).collect()
    spans = {(r.main_category, r.from_date, r.to_date): (r.n_items, r.per_day) for r in found}
    assert spans["steady", days[0], days[-1]] == (600, 5.0)
    assert {key for key in spans if key[0] == "up"} == {("up", days[0], days[49]), ("up", days[50], days[-1])}
    assert spans["late", days[0], days[-1]][0] == 1
    assert demand.demand_shifts(sales(spark, per_day).limit(0)).count() == 0


def test_forecast_follows_trend_and_season(spark):
    season = [5 + (7 * i) % 11 for i in range(52)]
    per_day = {}
    for week in range(-85, 13):
        day = demand.CUTOFF + dt.timedelta(7 * week)
        per_day |= {("grows", day): 100 + week, ("season", day): season[week % 52], ("flat", day): 8}
    per_day |= {("new", demand.CUTOFF + dt.timedelta(3)): 4}
    found = demand.demand_forecast(sales(spark, per_day)).collect()
    assert len(found) == 3 * 13
    for r in found:
        assert r.forecast == pytest.approx(r.actual, abs=1e-6)
    only_new = demand.demand_forecast(sales(spark, {("new", demand.CUTOFF): 4}))
    assert only_new.count() == 0
