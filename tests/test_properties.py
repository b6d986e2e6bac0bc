"""Property tests on generated columns (few examples: each runs Spark jobs)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators.histogram import histogram
from cartwheel.operators.quantiles import exact_quantiles

values = st.lists(
    st.one_of(st.none(), st.integers(-1000, 1000), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(vals=values)
def test_histogram_counts_every_value_once(spark, vals):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "v double")
    rows = histogram(df, ["v"], 15).collect()
    present = [float(v) for v in vals if v is not None]
    if not present:
        assert rows == []
        return
    assert len(rows) == 15
    assert sum(r.n for r in rows) == len(present)
    by_bin = {r.bin: r.n for r in rows}
    if min(present) < max(present):
        assert by_bin[15] >= 1 and by_bin[1] >= 1
    else:
        # A constant column spans value - 0.5 .. value + 0.5: all in the middle bin.
        assert by_bin[8] == len(present)


@SETTINGS
@given(vals=values, p=st.sampled_from([0.0, 0.2, 0.5, 0.8, 1.0]))
def test_exact_quantile_is_the_value_at_ceil_position(spark, vals, p):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "v double")
    present = sorted(float(v) for v in vals if v is not None)
    (got,) = exact_quantiles(df, [("v", p)], accuracy=50)
    if not present:
        assert got is None
    else:
        assert got == present[max(1, math.ceil(p * len(present))) - 1]
