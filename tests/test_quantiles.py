"""Exact and sketched quantiles against sorting on the driver."""

from __future__ import annotations

import math
import random

import pytest

from cartwheel.operators.quantiles import approx_quantiles, exact_quantiles


def _exact(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_sorting(spark, seed):
    rng = random.Random(seed)
    a = [rng.choice([None, rng.randint(0, 50)]) for _ in range(3000)]  # heavy ties
    b = [rng.random() * 1e6 if rng.random() > 0.1 else None for _ in range(3000)]
    df = spark.createDataFrame(list(zip(a, b)), "a int, b double")
    specs = [("a", 0.8), ("b", 0.2), ("b", 0.5), ("a", 0.01), ("b", 1.0)]
    got = exact_quantiles(df, specs, accuracy=100)
    assert got == [_exact(a if c == "a" else b, p) for c, p in specs]


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, [("a", 0.5)]) == [None]


def test_approx_quantile_rank_error(spark):
    rng = random.Random(5)
    b = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in b], "b double")
    (v,) = approx_quantiles(df, [("b", 0.8)], accuracy=10_000)
    rank = sorted(b).index(v) + 1
    assert abs(rank - math.ceil(0.8 * len(b))) <= 0.01 * len(b)


def test_exact_quantiles_recover_from_a_missed_bracket(spark, monkeypatch):
    import cartwheel.operators.quantiles as Q

    real = Q._resolve
    calls = []

    def first_call_misses(df, specs, brackets, k):
        calls.append(dict(brackets))
        if len(calls) == 1:
            # Pretend the sketch bracket missed the target for every spec.
            return {i: None for i in brackets}
        return real(df, specs, brackets, k)

    monkeypatch.setattr(Q, "_resolve", first_call_misses)
    rng = random.Random(9)
    b = [rng.random() for _ in range(2000)]
    df = spark.createDataFrame([(x,) for x in b], "b double")
    got = exact_quantiles(df, [("b", 0.3), ("b", 0.9)], accuracy=200)
    assert got == [_exact(b, 0.3), _exact(b, 0.9)]
    assert len(calls) == 2


def test_a_missed_bracket_is_followed_by_a_small_one(spark, monkeypatch):
    import cartwheel.operators.quantiles as Q

    real, calls = Q._resolve, []

    def first_call_misses(df, specs, brackets, k):
        calls.append(brackets)
        return real(df, specs, brackets, k) if len(calls) > 1 else dict.fromkeys(brackets)

    monkeypatch.setattr(Q, "_resolve", first_call_misses)
    rng = random.Random(10)
    a = [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(3000)]
    b = [rng.choice([-2.5, 0.0, 7.0]) for _ in range(3000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    specs = [("a", 0.2), ("a", 0.5), ("b", 0.5), ("a", 1.0)]
    assert exact_quantiles(df, specs, accuracy=100) == [_exact(a if c == "a" else b, p) for c, p in specs]
    for i, (lo, hi) in calls[1].items():
        assert len({v for v in (a if specs[i][0] == "a" else b) if lo <= v <= hi}) <= 100
