"""Near-duplicate documents by SimHash and a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.session import run_dir
from cartwheel.sources import write_table

BLOCKS = 4  # of 16 bits: fingerprints that differ in three bits agree in one block


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words, ASCII letters lower-cased."""
    words = text.encode("utf-8", "replace").lower().split()  # splits at ASCII white space
    if not words:
        return np.empty(0, "u8")
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    digests = b"".join([xxhash.xxh64_digest(run, 42) for run in map(b" ".join, runs)])
    return np.frombuffer(digests, ">u8")


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of ``hashes``; 0 if there are none."""
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    def mark(batches):
        for batch in batches:
            prints = [
                fingerprint(shingle_hashes(text.as_py() or "", shingle)) for text in batch.column(1)
            ]
            signed = np.array(prints, "u8").view("i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(mark, f"doc_id {kind}, fingerprint long")


def close_pairs(
    values: np.ndarray, groups: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in a group that differ in ``max_bits`` bits or fewer.

    ``values`` are sorted within each group and ``groups`` holds the groups'
    bounds.  A trie node is a range of values that share their leading bits.
    Starting from each group against itself, pairs of nodes split together bit
    by bit; a pair goes when its differing bits exceed the budget, and small
    pairs are compared directly.
    """
    lo, hi = groups[:-1], groups[1:]
    pairs = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, hi - lo > 1]
    for bit in range(63, -2, -1):
        size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = (size <= 64) if bit >= 0 else np.ones(len(size), bool)
        yield from _compare(values, pairs[:4, small], size[small], max_bits)
        pairs = pairs[:, ~small]
        if not pairs.size:
            return
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype="i8")])
        a, b, c, d, diff = pairs
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        pairs = np.concatenate(
            [
                np.stack([a, m, c, n, diff]),
                np.stack([m, b, n, d, diff]),
                np.stack([a, m, n, d, diff + 1]),
                np.stack([m, b, c, n, diff + 1])[:, a != c],  # else the same pair again
            ],
            axis=1,
        )
        a, b, c, d, diff = pairs
        pairs = pairs[:, (b > a) & (d > c) & (diff <= max_bits)]


def _compare(values, pairs, size, max_bits, chunk=1_000_000):
    """Compare all values of one node with all of the other, a chunk of pairs at a time."""
    total = np.concatenate([[0], np.cumsum(size)])
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, total[at] + chunk, "right")) - 1)
        part, n = pairs[:, at:to], size[at:to]
        which = np.repeat(np.arange(len(n)), n)
        place = np.arange(int(n.sum())) - np.repeat(total[at:to] - total[at], n)
        width = (part[3] - part[2])[which]
        i, j = part[0][which] + place // width, part[2][which] + place % width
        close = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
        yield i[close], j[close]
        at = to


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches through ``pairs``."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(
    prints: DataFrame, max_bits: int = 3, slice_rows: int = 16_384
) -> DataFrame:
    """Links between distinct fingerprints that differ in ``max_bits`` bits or fewer.

    Two such fingerprints agree in one of four blocks of 16 bits, so a trie is
    built for each block value and joined with itself.  Values with more than
    ``slice_rows`` fingerprints are cut into slices and every two slices meet
    in a group of their own.  Of each group's links a spanning forest is kept,
    which connects the same fingerprints.
    """
    if max_bits >= BLOCKS:
        raise ValueError(f"at most {BLOCKS - 1} differing bits are supported")
    print_ = F.col("fingerprint")
    turned = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(16 * k).alias("turn"),
                    F.shiftleft(print_, 16 * k).bitwiseOR(
                        F.shiftrightunsigned(print_, 64 - 16 * k) if k else F.lit(0).cast("long")
                    ).alias("value"),
                )
                for k in range(BLOCKS)
            ]
        )
    )
    rows = prints.select("fingerprint").distinct().select(turned.alias("t")).select("t.*")
    rows = rows.withColumn("block", F.shiftrightunsigned("value", 48))
    # At most 4 * 65,536 rows, whatever the input; the ones that need slices are fewer still.
    large = (
        rows.groupBy("turn", "block")
        .count()
        .where(F.col("count") > 2 * slice_rows)
        .select("turn", "block", F.ceil(F.col("count") / slice_rows).alias("slices"))
    )
    own = F.pmod(F.xxhash64("value"), F.col("slices"))
    partner = F.explode(
        F.when(F.col("slices").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(
            F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda s: s != own)
        )
    )
    grouped = (
        rows.join(F.broadcast(large), ["turn", "block"], "left")
        .withColumn("partner", partner)
        .select(
            "turn",
            "value",
            "block",
            F.coalesce(F.least("partner", own), "partner").alias("one"),
            F.coalesce(F.greatest("partner", own), "partner").alias("two"),
        )
    )
    keys = ["turn", "block", "one", "two"]
    # Longs compare signed; flipping the top bit sorts them as unsigned.
    unsigned = F.col("value").bitwiseXOR(F.lit(-(2**63)))
    ordered = grouped.repartition(*keys).sortWithinPartitions(*keys, unsigned)

    def join(batches):
        for turn, values, groups in _whole_groups(batches):
            root = spanning_links(len(values), close_pairs(values, groups, max_bits))
            linked = np.flatnonzero(root != np.arange(len(root)))
            back = turn[linked].astype("u8")

            def original(v):
                return ((v >> back) | (v << ((np.uint64(64) - back) % np.uint64(64)))).view("i8")

            yield pa.RecordBatch.from_arrays(
                [pa.array(original(values[linked])), pa.array(original(values[root[linked]]))],
                ["a", "b"],
            )

    return ordered.mapInArrow(join, "a long, b long")


def _whole_groups(batches, rows: int = 200_000):
    """(turn, values, group bounds) of complete groups, about ``rows`` rows at a time."""
    held: list[np.ndarray] = []

    def ready(table):
        change = np.flatnonzero((table[1:, [0, 2, 3, 4]] != table[:-1, [0, 2, 3, 4]]).any(axis=1))
        return np.concatenate([[0], change + 1, [len(table)]])

    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns], axis=1).astype("i8"))
        if sum(map(len, held)) >= rows:
            table = np.concatenate(held)
            bounds = ready(table)
            stop = bounds[-2]
            held = [table[stop:]]
            if stop:
                yield table[:stop, 0], table[:stop, 1].copy().view("u8"), bounds[:-1]
    if held and len(table := np.concatenate(held)):
        yield table[:, 0], table[:, 1].copy().view("u8"), ready(table)


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without a
    word, null ones included, have fingerprint zero and are linked like any
    other.  Repeated rows stay repeated; an empty table gives no rows; other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "simhash")
    marked = write_table(add_fingerprints(documents, shingle), f"{folder}/fingerprints")
    # Equal fingerprints are one node from here on, however many documents share them.
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(nodes, max_bits))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
