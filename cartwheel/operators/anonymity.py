"""Groups of rows that can't be told apart: k-anonymity by ranges of two measures."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _best_cut(values: np.ndarray, counts: np.ndarray, k: int) -> tuple[int, int] | None:
    """(rows in the smaller part, last value of the lower part) of the most even cut.

    None if no cut leaves ``k`` rows on both sides.
    """
    order = np.argsort(values, kind="stable")
    ordered, below = values[order], np.cumsum(counts[order])
    smaller = np.minimum(below, below[-1] - below)[:-1]
    smaller[ordered[1:] == ordered[:-1]] = 0  # a value never lies on both sides
    if not len(smaller) or smaller.max() < k:
        return None
    at = int(smaller.argmax())
    return int(smaller[at]), int(ordered[at])


def divide(points: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """A group number for each point, by cutting until no group can be cut again.

    ``points`` has one column per measure and ``counts`` the rows at each point.
    Each cut is made where the parts are most even.  Points of fewer than ``k``
    rows in all stay one group.
    """
    group = np.zeros(len(points), dtype=np.int64)
    waiting, made = [np.arange(len(points))], 0
    while waiting:
        members = waiting.pop()
        cuts = [_best_cut(points[members, i], counts[members], k) for i in range(points.shape[1])]
        possible = [(cut[0], -i, cut[1]) for i, cut in enumerate(cuts) if cut]
        if not possible:
            group[members] = made
            made += 1
            continue
        _, measure, last = max(possible)
        lower = points[members, -measure] <= last
        waiting += [members[lower], members[~lower]]
    return group


def with_ranges(df: DataFrame, within: str, measures: Sequence[str], k: int) -> DataFrame:
    """Replace integer ``measures`` by ranges that at least ``k`` rows share.

    Each measure ``m`` becomes ``m_from`` and ``m_to``, the lowest and highest
    value in the row's group.  Groups lie within one value of ``within`` (NULL is
    a value too), never overlap in all measures, and none could be cut in two at
    a value of one measure.  Rows without a measure are left out, as are values of
    ``within`` with fewer than ``k`` rows.

    Rows are first counted per distinct point.  One task divides the points of one
    value of ``within``: their number is bounded by the measures' values, not by rows.
    """
    known = df.dropna(subset=list(measures))
    points = known.groupBy(within, *measures).agg(F.count(F.lit(1)).alias("_n"))
    measures = list(measures)

    def ranges(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf["_n"].to_numpy()
        if counts.sum() < k:
            return pdf.iloc[:0].assign(**{f"_{end}{i}": 0 for i in range(len(measures)) for end in ("from", "to")})
        groups = pdf.groupby(divide(pdf[measures].to_numpy(), counts, k))
        for i, measure in enumerate(measures):
            pdf[f"_from{i}"] = groups[measure].transform("min")
            pdf[f"_to{i}"] = groups[measure].transform("max")
        return pdf

    ends = [f"_{end}{i}" for i in range(len(measures)) for end in ("from", "to")]
    kind = {f.name: f.dataType.simpleString() for f in points.schema}
    schema = ", ".join([f"`{c}` {kind[c]}" for c in points.columns] + [f"{e} int" for e in ends])
    found = points.groupBy(within).applyInPandas(ranges, schema)
    found = found.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate([within, *measures])], *ends)
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate([within, *measures])]
    named = [
        F.col(f"_{end}{i}").alias(f"{measure}_{end}")
        for i, measure in enumerate(measures)
        for end in ("from", "to")
    ]
    others = [c for c in df.columns if c not in measures]
    return known.join(found, same).select(*others, *named)


# Executors get this module's code with the task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
