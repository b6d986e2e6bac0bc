"""How filters act together, in every order, from decision diagrams of their failures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import fingerprint128, words
from cartwheel.session import run_dir
from cartwheel.sources import write_table

# The filters by letter and when a document fails them.  The last one looks at the whole table.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbol",
    "E": "copy",
}
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask``: a bit for each filter that the document fails."""
    text = F.coalesce("text", F.lit(""))
    found = words(F.col("text"))
    measured = (
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
        .withColumn("words", found)
        .select(
            "doc_id",
            "part",
            *[h.alias(name) for h, name in zip(fingerprint128(F.col("text")), ("h1", "h2"))],
            F.size("words").cast("long").alias("n_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
            F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
            F.char_length("text").cast("long").alias("n_chars"),
            F.rlike("text", F.lit("[#$%&*|]")).alias("has_symbol"),
        )
    )
    *alone, last = enumerate(FILTERS.values())
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in alone]
    folder = run_dir(documents.sparkSession, "filter-audit")
    rated = write_table(
        measured.select("doc_id", "part", "h1", "h2", sum(bits[1:], bits[0]).alias("mask")), folder
    )
    # Joined by document as well as text, so that a text with many copies is no hot key.
    first = rated.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rated.join(first, ["h1", "h2", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(copy, 1 << last[0]).otherwise(0)).alias("mask")
    )


class Node:
    """A filter's two outcomes, with the number of documents (all, good, toxic) below."""

    __slots__ = ("passed", "failed", "total")

    def __init__(self, passed, failed, total):
        self.passed, self.failed, self.total = passed, failed, total


class Diagram:
    """Counts of failure masks as a diagram with one level of nodes for each filter.

    Equal subdiagrams are one node.  ``swap`` exchanges two neighbouring
    filters and touches only their two levels.
    """

    def __init__(self, counts: dict[int, tuple[int, int, int]], filters: int):
        self.order = list(range(filters))
        leaves: dict = {}
        row = []
        for place in range(1 << filters):  # the first filter is the highest bit of a place
            mask = sum(1 << k for k in range(filters) if place >> (filters - 1 - k) & 1)
            total = counts.get(mask, (0, 0, 0))
            row.append(leaves.setdefault(total, Node(None, None, np.array(total))))
        self.levels: list[list[Node]] = []
        while len(row) > 1:
            level: dict = {}
            row = [self._node(level, a, b) for a, b in zip(row[::2], row[1::2])]
            self.levels.insert(0, list(level.values()))

    @staticmethod
    def _node(level: dict, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in level:
            level[key] = Node(passed, failed, passed.total + failed.total)
        return level[key]

    def swap(self, k: int) -> None:
        """Exchange the filters of levels ``k`` and ``k + 1``."""
        below: dict = {}
        for node in self.levels[k]:
            a, b = node.passed, node.failed
            passed = self._node(below, a.passed, b.passed)
            node.passed, node.failed = passed, self._node(below, a.failed, b.failed)
        self.levels[k + 1] = list(below.values())
        self.order[k], self.order[k + 1] = self.order[k + 1], self.order[k]

    def steps(self) -> Iterator[tuple[int, int, np.ndarray, int]]:
        """Along the path that passes every filter: the filter, how many pass it,
        who fails it there, and how many of them fail no later filter."""
        node = self.levels[0][0]
        for k in self.order:
            alone = node.failed
            while alone.passed:
                alone = alone.passed
            yield k, int(node.passed.total[0]), node.failed.total, int(alone.total[0])
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places whose swaps with the next one lead through all orders of ``n`` items."""
    if n < 2:
        return
    at_front = False
    for place in [*adjacent_swaps(n - 1), None]:
        yield from range(n - 1) if at_front else range(n - 2, -1, -1)
        at_front = not at_front
        if place is not None:
            yield place + at_front


def all_orders(counts: dict[int, tuple[int, int, int]], letters: str) -> list[tuple]:
    """Order, step and ``COUNTS`` for every step of every order of the filters."""
    diagram = Diagram(counts, len(letters))
    fails = [sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k in range(len(letters))]
    rows, shapley = [], [0] * len(letters)
    for place in [None, *adjacent_swaps(len(letters))]:
        if place is not None:
            diagram.swap(place)
        name = "".join(letters[k] for k in diagram.order)
        for step, (k, kept, (removed, good, toxic), alone) in enumerate(diagram.steps(), 1):
            shapley[k] += int(removed)
            rows.append((k, name, step, kept, int(removed), fails[k] - int(removed), alone, int(good), int(toxic)))
    return [(*row, shapley[k]) for k, *row in rows]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per source of documents.

    For every part (a null source counts as the empty one), every order of the
    filters and every step: how many documents are ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but were gone
    before) and ``unique_fails`` (they fail no other filter), how many good
    and toxic ones are lost, and the filter's removals summed over all orders.

    A null text counts as empty.  A document is a copy if a smaller ``doc_id``
    has the same text; repeated rows of one document are no copies of each
    other, nor are documents without an id.  If a document has several labels,
    any positive one counts.  An empty table gives no rows.
    """
    rated = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"),
    )
    counts = (
        failures(documents)
        .join(rated, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    letters = "".join(FILTERS)

    def report(table: pa.Table) -> pa.Table:
        part, *columns = (column.to_pylist() for column in table.columns)
        rows = all_orders({mask: tuple(c) for mask, *c in zip(*columns)}, letters)
        order, step, *counted = map(pa.array, zip(*rows))
        return pa.Table.from_arrays(
            [pa.array([part[0]] * len(rows)), order, step.cast("int32"), *counted],
            ["part", "filter_order", "step", *COUNTS],
        )

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return counts.groupBy("part").applyInArrow(report, schema)
