"""Filter orders against counting documents one by one."""

from __future__ import annotations

import math
import random

from cartwheel.llm import filter_audit
from tests.llm import brute
from tests.llm.conftest import prose


def test_adjacent_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        seen.add(tuple(order))
        for k in filter_audit.adjacent_swaps(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n)


def test_every_order_counts_as_filters_applied_in_turn(spark, texts):
    rng = random.Random(4)
    rows = [(i, rng.choice(["web", "books", "", None]), text) for i, text in texts.items()]
    rows += [(i + 500, "web", rng.choice(rows)[2]) for i in range(40)]
    rows += [(i + 600, "books", prose(rng, 80).lower() + rng.choice(["", " #", " A" * 50])) for i in range(30)]
    rows += [rows[3], rows[-1], (None, "web", rows[9][2]), (None, "web", "x y"), (700, "alone", "x y")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows[::2] if i is not None}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, mask int, part int")
    marks = [(i, *found) for i, found in labels.items()]
    rated = spark.createDataFrame([*marks, marks[0]], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, rated)
    counts = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert counts == brute.filter_orders(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), rated).count() == 0
