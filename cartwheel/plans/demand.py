"""Demand of main categories over time: lasting shifts and forecasts.

Spark reduces the sales to one number per category and day or week.  What is
left grows with the calendar and the taxonomy, not with the sales, and each
category's series is then worked on whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import attach_one_row

CUTOFF = dt.date(2024, 10, 2)
FORECAST_WEEKS = 13
YEAR = 52


def best_periods(y: np.ndarray, shortest: int = 14) -> list[tuple[int, int]]:
    """Cut a series into periods of steady level, as (start, stop) positions.

    Minimises the squared differences from each period's mean plus a price per
    period, which grows with the noise between neighbours.  Of equally good
    divisions the one with the fewest periods wins.
    """
    n = len(y)
    if n < 2 * shortest:
        return [(0, n)]
    z = y - np.median(y)
    price = 3 * np.log(n) * np.mean(np.diff(z) ** 2) / 2
    total = np.concatenate([[0.0], np.cumsum(z)])
    squares = np.concatenate([[0.0], np.cumsum(z**2)])
    tie = 1e-9 * (squares[-1] + price)
    best, periods, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for stop in range(shortest, n + 1):
        start = np.arange(stop - shortest + 1)
        spread = squares[stop] - squares[start] - (total[stop] - total[start]) ** 2 / (stop - start)
        cost = best[start] + spread + price
        near = np.flatnonzero(cost <= cost.min() + tie)
        before[stop] = near[np.argmin(periods[near])]
        best[stop], periods[stop] = cost[before[stop]], periods[before[stop]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(before[cuts[-1]]))
    cuts.reverse()
    return list(zip(cuts, cuts[1:]))


def demand_shifts(sales: DataFrame) -> DataFrame:
    """The periods between which each main category's daily demand changed for good.

    ``sales`` has one row per sold item with ``day`` and ``main_category``.  All
    categories are looked at from the first to the last day with any sale.
    """
    daily = sales.groupBy("main_category", "day").agg(F.count(F.lit(1)).alias("n"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        first, last = series["first"].iloc[0], series["last"].iloc[0]
        y = np.zeros((last - first).days + 1)
        y[[(day - first).days for day in series["day"]]] = series["n"]
        rows = [
            (first + dt.timedelta(a), first + dt.timedelta(b - 1), int(y[a:b].sum()), y[a:b].mean())
            for a, b in best_periods(y)
        ]
        found = pd.DataFrame(rows, columns=["from_date", "to_date", "n_items", "per_day"])
        found.insert(0, "main_category", series["main_category"].iloc[0])
        return found

    return attach_one_row(daily, span).groupBy("main_category").applyInPandas(
        cut, "main_category string, from_date date, to_date date, n_items long, per_day double"
    )


def _candidates(y: np.ndarray, weeks: int) -> Iterator[np.ndarray]:
    """Forecasts of the ``weeks`` after ``y``: its latest level, its trend and its last year."""
    yield np.full(weeks, y[-FORECAST_WEEKS:].mean())
    if len(y) > 2:
        slope, start = np.polyfit(np.arange(len(y)), y, 1)
        yield np.maximum(start + slope * (len(y) + np.arange(weeks)), 0)
    if len(y) >= YEAR:
        yield np.resize(y[-YEAR:], weeks)


def forecast(y: np.ndarray, weeks: int = FORECAST_WEEKS) -> np.ndarray:
    """The next ``weeks`` values of a weekly series.

    Trend and season are used only if they would have forecast the latest
    weeks clearly better than the level would.
    """
    if len(y) <= 2 * weeks:
        return next(_candidates(y, weeks))
    missed = [np.abs(guess - y[-weeks:]).mean() for guess in _candidates(y[:-weeks], weeks)]
    missed[0] *= 0.75
    return list(_candidates(y, weeks))[int(np.argmin(missed))]


def demand_forecast(sales: DataFrame, cutoff: dt.date = CUTOFF, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Items that each main category will sell in the weeks from ``cutoff``, and what it sold.

    ``sales`` has one row per sold item with ``day`` and ``main_category``.
    Weeks are counted from the cutoff in both directions; a first week that may
    have started before the data is left out.  Only earlier sales have influence
    on the forecast.
    """
    number = F.floor(F.datediff("day", F.lit(cutoff)) / 7).cast("int")
    weekly = sales.groupBy("main_category", number.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    first = weekly.agg(F.min("week").alias("first"))

    def work(series: pd.DataFrame) -> pd.DataFrame:
        sold = dict(zip(series["week"], series["n"]))
        start = min(sold)
        if start >= 0:
            return pd.DataFrame(columns=["main_category", "week", "forecast", "actual"])
        if start == series["first"].iloc[0] and start < -1:
            start += 1
        y = np.array([sold.get(week, 0) for week in range(start, 0)], dtype=float)
        return pd.DataFrame(
            {
                "main_category": series["main_category"].iloc[0],
                "week": [cutoff + dt.timedelta(7 * k) for k in range(weeks)],
                "forecast": forecast(y, weeks),
                "actual": [sold.get(k, 0) for k in range(weeks)],
            }
        )

    return attach_one_row(weekly, first).groupBy("main_category").applyInPandas(
        work, "main_category string, week date, forecast double, actual long"
    )
