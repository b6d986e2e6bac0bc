"""Approximate and exact quantiles at the position ``ceil(p * n)``.

Approximate quantiles use Spark's sketch (``percentile_approx``), whose rank
error is at most ``n / accuracy``.

Exact quantiles never gather a column in one place.  A first aggregation
counts the non-NULL values and sketches a narrow bracket of values around the
target position.  A second aggregation counts the values below the bracket
and the count of each distinct value inside it; the bracket holds only about
``6 n / accuracy`` values, so its distinct values are few.  A cumulative sum
over that small set gives the value at the exact position.  Should the sketch
ever miss, the full value range is narrowed by counting values up to a few
probes per pass until it holds few values; every step stays exact.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / accuracy.
DEFAULT_ACCURACY = 10_000
PROBES = 32


def target_position(p: float, n: int) -> int:
    """The 1-based position ``ceil(p * n)`` (at least 1)."""
    return max(1, math.ceil(p * n))


def approx_quantiles(
    df: DataFrame,
    specs: Sequence[tuple[str, float]],
    accuracy: int = DEFAULT_ACCURACY,
) -> list[float | None]:
    """Approximate quantiles for each ``(column, p)`` in one aggregation."""
    if not specs:
        return []
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), F.lit(p), F.lit(accuracy)).alias(f"q{i}")
            for i, (c, p) in enumerate(specs)
        ]
    ).first()
    return [row[f"q{i}"] for i in range(len(specs))]


def approx_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``(column_name, p, value)`` per column and probability, from one aggregation."""
    aggs = []
    rows = []
    for i, c in enumerate(columns):
        name = f"q{i}"
        aggs.append(
            F.percentile_approx(
                F.col(c).cast("double"), F.array(*[F.lit(p) for p in probabilities]), F.lit(accuracy)
            ).alias(name)
        )
        for j, p in enumerate(probabilities):
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(float(p)).alias("p"),
                    F.element_at(F.col(name), j + 1).alias("value"),
                )
            )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.p", "r.value")


def exact_quantiles(
    df: DataFrame,
    specs: Sequence[tuple[str, float]],
    accuracy: int = DEFAULT_ACCURACY,
) -> list[float | None]:
    """The value at ascending position ``ceil(p * n)`` for each ``(column, p)``.

    ``n`` counts the non-NULL values of the column, repeats included.  A
    column without values gives None.
    """
    if not specs:
        return []
    # One aggregation gives the counts, the value range and a sketched
    # bracket around each target.  The target position ceil(p n) lies within
    # 1/n of p, far inside the margin whenever the sketch is approximate (for
    # small n the sketch holds every value); the exact pass below checks the
    # bracket anyway and finds another on a miss.
    margin = 3.0 / accuracy
    aggs = []
    for i, (c, p) in enumerate(specs):
        v = F.col(c).cast("double")
        lo_q, hi_q = max(0.0, p - margin), min(1.0, p + margin)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"mn{i}"),
            F.max(v).alias(f"mx{i}"),
            F.percentile_approx(v, F.array(F.lit(lo_q), F.lit(hi_q)), F.lit(accuracy)).alias(f"b{i}"),
        ]
    counts = df.agg(*aggs).first()
    n = [counts[f"n{i}"] for i in range(len(specs))]
    k = [target_position(p, n[i]) if n[i] else None for i, (_, p) in enumerate(specs)]
    brackets: dict[int, tuple[float, float]] = {}
    for i in range(len(specs)):
        if n[i]:
            lo, hi = counts[f"b{i}"]
            brackets[i] = (min(lo, hi), max(lo, hi))
    if not brackets:
        return [None] * len(specs)
    found = _resolve(df, specs, brackets, k)
    missed = {i: (counts[f"mn{i}"], counts[f"mx{i}"], n[i]) for i in brackets if found[i] is None}
    if missed:
        found |= _resolve(df, specs, _narrow(df, specs, missed, k, accuracy), k)
    return [found.get(i) for i in range(len(specs))]


def _order(value: float) -> int:
    """The place of a double among all doubles; NaN comes last, as in Spark."""
    bits = struct.unpack(">q", struct.pack(">d", abs(value)))[0]
    return -bits if value < 0 else bits


def _double(order: int) -> float:
    value = struct.unpack(">d", struct.pack(">q", abs(order)))[0]
    return -value if order < 0 else value


def _narrow(
    df: DataFrame,
    specs: Sequence[tuple[str, float]],
    ranges: dict[int, tuple[float, float, int]],
    k: list[int | None],
    few: int,
) -> dict[int, tuple[float, float]]:
    """Brackets of at most ``few`` values, or one distinct value, around the targets.

    ``ranges`` has the least and greatest value and the count of each column.
    Each pass counts the values up to ``PROBES`` points of every wide bracket
    and keeps the part with the target.
    """
    # (a, b, values up to a, values up to b); the target lies above a and not above b.
    cells = {i: (_order(lo) - 1, _order(hi), 0, n) for i, (lo, hi, n) in ranges.items()}
    while wide := {i: c for i, c in cells.items() if c[3] - c[2] > few and c[1] - c[0] > 1}:
        probes = [
            (i, order)
            for i, (a, b, _, _) in wide.items()
            for order in sorted({a + (b - a) * j // (PROBES + 1) for j in range(1, PROBES + 1)} - {a})
        ]
        row = df.agg(
            *[F.count_if(F.col(specs[i][0]).cast("double") <= F.lit(_double(order))) for i, order in probes]
        ).first()
        for (i, order), count in zip(probes, row):
            a, b, below, upto = cells[i]
            if count < k[i]:
                cells[i] = (order, b, count, upto)
            elif order < b:
                cells[i] = (a, order, below, count)
    return {i: (_double(a + 1), _double(b)) for i, (a, b, _, _) in cells.items()}


def _resolve(
    df: DataFrame,
    specs: Sequence[tuple[str, float]],
    brackets: dict[int, tuple[float, float]],
    k: list[int | None],
) -> dict[int, float | None]:
    """Exact values for the specs whose target lies in their bracket, else None."""
    entries = []
    for i, (lo, hi) in brackets.items():
        v = F.col(specs[i][0]).cast("double")
        below = v < F.lit(lo)
        entries.append(
            F.when(
                v <= F.lit(hi),
                F.struct(
                    F.lit(i).alias("spec"),
                    below.alias("below"),
                    F.when(~below, v).alias("value"),
                ),
            )
        )
    cells = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("e.spec", "e.below", "e.value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # Cumulative counts per spec over its small bracket: values below the
    # bracket first, then the bracket's distinct values in ascending order.
    w = Window.partitionBy("spec").orderBy(F.col("below").desc(), F.col("value").asc_nulls_first())
    target = F.element_at(F.array(*[F.lit(x if x is not None else 0) for x in k]), F.col("spec") + 1)
    ranked = cells.withColumn("cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = ranked.groupBy("spec").agg(
        F.max(F.when(F.col("below"), F.col("cum"))).alias("nb"),
        F.min(
            F.when(~F.col("below") & (F.col("cum") >= target), F.struct("cum", "value"))
        ).alias("hit"),
    )
    got = {}
    nb = {}
    for r in summary.collect():
        nb[r["spec"]] = r["nb"]
        if r["hit"] is not None:
            got[r["spec"]] = r["hit"]["value"]
    out: dict[int, float | None] = {}
    for i in brackets:
        below_count = nb.get(i, 0) or 0
        ok = i in got and below_count < (k[i] or 0)
        out[i] = got[i] if ok else None
    return out
