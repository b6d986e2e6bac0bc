"""Frequent sequential patterns of one-item steps, split safely across tasks.

A pattern is a list of 1..L items; its frequency is the number of keys whose
ordered sequence contains it as a subsequence (gaps allowed, counted once
per key).

1. Items that too few keys have are dropped: no frequent pattern holds one.
2. The steps are range-partitioned on ``(key, order..., item)`` and sorted, so
   a key with a large share of all rows is spread over many tasks.  Each task
   keeps only the steps that the earliest match of some pattern of length L or
   less uses.  The kept steps contain exactly the same patterns, and their
   number depends on the items, not on how long the sequence was.  The few
   keys that a task boundary cuts are then put together from their short parts.
3. Patterns grow by one item at a time.  Only frequent ones are extended, so
   the work follows the size of the answer and any number of items will do.
   Each task counts the extensions of a pattern for thousands of keys at once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpointed

# About this many steps per task, one task per core at least.
STEPS_PER_TASK = 1_000_000

# Cells of the table of next steps that a task holds at a time (4 bytes each).
TABLE_CELLS = 4_000_000


def needed_steps(owner: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Which steps the earliest match of some pattern of up to ``length`` uses.

    ``owner`` numbers the sequences in order, ``codes`` are their items.  A step
    can be the k-th of an earliest match if it is the first of its item after
    a step that can be the (k-1)-th.
    """
    n = len(codes)
    by_item = np.lexsort((codes, owner))
    left, right = by_item[:-1], by_item[1:]
    same = (owner[left] == owner[right]) & (codes[left] == codes[right])
    earlier = np.full(n, -1)
    earlier[right[same]] = left[same]
    first = earlier < 0
    used = first
    for _ in range(length - 1):
        before = np.concatenate([[0], np.cumsum(used)])
        used = first | (before[:n] > before[earlier])
    return used


def _lists(owner: np.ndarray, codes: np.ndarray, n: int) -> pa.ListArray:
    """The codes of owners 0..n-1 as one list each."""
    ends = np.cumsum(np.bincount(owner, minlength=n))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes, pa.int32()))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and code of every step in a column of lists."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    codes = column.flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), codes


def _shorten_slices(length: int):
    """Sorted steps of a task to one row per key: ``_key, _part, cut, codes``.

    ``cut`` marks the first and last key of the task, which may go on in a
    neighbouring one.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key of a batch is carried on to the next, already shortened.
        open_key, open_codes, part, opening = None, None, 0, True
        kind = None

        def rows(keys, cut, owner, codes):
            n = len(keys)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, kind),
                    pa.array(np.full(n, part), pa.int32()),
                    pa.array(cut),
                    _lists(owner, codes, n),
                ],
                names=["_key", "_part", "cut", "codes"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            kind = batch.column("_key").type
            part = batch.column("_part")[0].as_py()
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            codes = batch.column("_code").to_numpy(zero_copy_only=False)
            if open_codes is not None:
                before = np.full(len(open_codes), open_key, dtype=keys.dtype)
                keys, codes = np.concatenate([before, keys]), np.concatenate([open_codes, codes])
            starts = np.concatenate([[True], keys[1:] != keys[:-1]])
            owner = np.cumsum(starts) - 1
            names = keys[starts]
            used = needed_steps(owner, codes, length)
            owner, codes = owner[used], codes[used]
            last = len(names) - 1
            done = owner < last
            if last:
                cut = np.zeros(last, dtype=bool)
                cut[0], opening = opening, False
                yield rows(names[:last], cut, owner[done], codes[done])
            open_key, open_codes = names[last], codes[~done]
        if open_codes is not None:
            key = np.full(1, open_key, dtype=names.dtype)
            yield rows(key, np.array([True]), np.zeros(len(open_codes), dtype=int), open_codes)

    return shorten


def _shorten_lists(length: int):
    """Shorten whole sequences that were put together from their parts."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, codes = _flat(batch.column("codes"))
            used = needed_steps(owner, codes, length)
            lists = _lists(owner[used], codes[used], batch.num_rows)
            yield pa.RecordBatch.from_arrays([lists], names=["codes"])

    return shorten


def _next_steps(owner: np.ndarray, codes: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each sequence starts, and where to go on after the next of each item.

    Row i of the table belongs to a place in a sequence.  Its column x is the
    place after the next x, or 0 if no x follows.
    """
    n = owner[-1] + 1
    sizes = np.bincount(owner, minlength=n) + 1  # one more place: after the last step
    ends = np.cumsum(sizes)
    at = np.arange(len(codes)) + owner
    table = np.full((ends[-1], n_items), ends[-1], dtype=np.int32)
    table[at, codes] = at
    table = np.minimum.accumulate(table[::-1], axis=0)[::-1]
    inside = table < np.repeat(ends, sizes)[:, None]
    return ends - sizes, np.where(inside, table + 1, 0).astype(np.int32)


def _count_extensions(patterns: list[list[int]], n_items: int):
    """Per task: how many keys have each pattern followed by each item."""
    tree: dict = {}
    for row, pattern in enumerate(patterns):
        node = tree
        for code in pattern[:-1]:
            node = node.setdefault(code, {})
        node[pattern[-1]] = row

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(patterns), n_items), dtype=np.int64)

        def walk(node, places, table, follows):
            for code, below in node.items():
                there = table[code].take(places)
                there = there[there > 0]
                if isinstance(below, dict):
                    walk(below, there, table, follows)
                else:
                    # A product adds up the rows; a block has too few keys to round.
                    ones = np.ones(len(there), dtype=np.float32)
                    totals[below] += (ones @ follows.take(there, axis=0)).astype(np.int64)

        for batch in batches:
            owner, codes = _flat(batch.column("codes"))
            if not len(codes):
                continue
            # Blocks of whole sequences, each with a table of bounded size.
            block = (np.arange(len(codes)) + owner) * n_items // TABLE_CELLS
            block = block[np.searchsorted(owner, owner)]
            cuts = np.flatnonzero(np.diff(block)) + 1
            for o, c in zip(np.split(owner, cuts), np.split(codes, cuts)):
                starts, table = _next_steps(o - o[0], c, n_items)
                follows = (table > 0).astype(np.float32)
                walk(tree, starts, np.ascontiguousarray(table.T), follows)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array(totals.ravel()[found], pa.int64())],
            names=["extension", "n"],
        )

    return count


def _as_table(patterns: np.ndarray, freq: np.ndarray, names: list[str]) -> pa.Table:
    """Patterns of one length as lists of one-item steps."""
    n, length = patterns.shape
    items = pa.array(names, pa.string()).take(pa.array(patterns.ravel()))
    steps = pa.ListArray.from_arrays(pa.array(np.arange(n * length + 1), pa.int32()), items)
    ends = pa.array(np.arange(n + 1) * length, pa.int32())
    return pa.table({"sequence": pa.ListArray.from_arrays(ends, steps), "freq": pa.array(freq, pa.int64())})


def frequent_sequences(
    steps: DataFrame,
    key: str,
    order_by: Sequence[Column],
    item: str,
    min_support: float,
    max_length: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Frequent patterns ``(sequence array<array<string>>, freq bigint)``.

    ``steps`` has one row per step; each non-NULL key's sequence is its
    non-NULL ``item`` values ordered by ``order_by`` (ascending, NULLs first)
    and then by the item itself.  A pattern is frequent if at least
    ``ceil(min_support * N)`` keys have it, N being the number of keys with a
    step.  The frequent patterns pass through the driver, as their number
    depends on the support asked for and not on the number of rows.
    """
    spark = steps.sparkSession
    # The narrow step table is read several times; checkpointing it keeps the
    # upstream plan to one run.
    data = checkpointed(
        steps.where(F.col(item).isNotNull() & F.col(key).isNotNull()).select(
            F.col(key).alias("_key"),
            *[c.alias(f"_o{i}") for i, c in enumerate(order_by)],
            F.col(item).cast("string").alias("_item"),
        )
    )
    per_key = data.groupBy("_key", "_item").agg(F.count(F.lit(1)).alias("n"))
    n_keys = data.select("_key").distinct().count()
    min_count = max(1, math.ceil(min_support * n_keys))
    common = (
        per_key.groupBy("_item")
        .agg(F.count(F.lit(1)).alias("freq"), F.sum("n").alias("n"))
        .where(F.col("freq") >= min_count)
        .orderBy("_item")
        .collect()
    )
    result_type = "sequence array<array<string>>, freq bigint"
    if not common:
        return spark.createDataFrame([], result_type)
    names = [r["_item"] for r in common]
    codes = spark.createDataFrame(list(enumerate(names)), "_code int, _item string")
    order = ["_key", *[f"_o{i}" for i in range(len(order_by))], "_item"]
    order = [F.col(c).asc_nulls_first() for c in order]
    cores = spark.sparkContext.defaultParallelism
    n_parts = num_partitions or max(cores, math.ceil(sum(r["n"] for r in common) / STEPS_PER_TASK))
    ranged = (
        data.join(codes, "_item")
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .select("_key", "_code", F.spark_partition_id().alias("_part"))
    )
    key_type = steps.schema[key].dataType.simpleString()
    slices = checkpointed(
        ranged.mapInArrow(
            _shorten_slices(max_length), f"_key {key_type}, _part int, cut boolean, codes array<int>"
        )
    )
    joined = (
        slices.where("cut")
        .groupBy("_key")
        .agg(F.array_sort(F.collect_list(F.struct("_part", "codes"))).alias("parts"))
        .select(F.flatten(F.col("parts.codes")).alias("codes"))
        .mapInArrow(_shorten_lists(max_length), "codes array<int>")
    )
    sequences = checkpointed(slices.where("not cut").select("codes").unionByName(joined))

    patterns = np.arange(len(names))[:, None]  # one row per pattern, one column per step
    found = [_as_table(patterns, np.array([r["freq"] for r in common]), names)]
    for _ in range(max_length - 1):
        counted = sequences.mapInArrow(
            _count_extensions(patterns.tolist(), len(names)), "extension bigint, n bigint"
        )
        totals = counted.groupBy("extension").agg(F.sum("n").alias("freq"))
        longer = totals.where(F.col("freq") >= min_count).toArrow()
        if not longer.num_rows:
            break
        row, code = np.divmod(longer["extension"].to_numpy(), len(names))
        patterns = np.column_stack([patterns[row], code])
        found.append(_as_table(patterns, longer["freq"].to_numpy(), names))
    return spark.createDataFrame(pa.concat_tables(found), result_type)


# The task functions above are shipped to Python workers by value, so the
# miner works on executors where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
