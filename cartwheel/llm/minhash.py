"""Near-duplicate documents by min-max hashing, every link confirmed on the full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.text import fingerprint128
from cartwheel.llm.words import Words, slices
from cartwheel.session import run_dir
from cartwheel.sources import write_table

PERMUTATIONS = 3  # per band, each with its smallest and largest hash
MISSED = 1e-7  # share of pairs at the threshold that meet in no band

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
LOWER[[0x20, *range(0x09, 0x0E)]] = 0
LOWER[0] = 256


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: list[str | None], shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``shingle`` words.

    A text with fewer words has one run, one without words has none.
    """
    for part in slices(texts):
        found = Words(part, LOWER)
        own = _mix(found.hashes)
        for start, stop in zip(found.bounds, found.bounds[1:]):
            width = min(shingle, stop - start)
            if not width:
                yield np.empty(0, "u8")
                continue
            runs = np.zeros(stop - start - width + 1, "u8")
            for k in range(width):
                runs = _mix(runs + own[start + k : start + k + len(runs)])
            yield np.unique(runs)


def factors(percent: int) -> np.ndarray:
    """An odd factor per permutation, for as many bands as a similarity of ``percent`` needs."""
    alike = (percent / 100) ** (2 * PERMUTATIONS)
    bands = math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1
    return np.random.default_rng(20).integers(0, 2**63, (bands, PERMUTATIONS), dtype="u8") * 2 + 1


def band_keys(hashes: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """A key per band from the smallest and largest hash under each of its permutations."""
    low, high = np.full(turn.size, 2**64 - 1, "u8"), np.zeros(turn.size, "u8")
    for i in range(0, len(hashes), 2048):
        turned = turn.reshape(-1, 1) * hashes[i : i + 2048]
        np.minimum(low, turned.min(axis=1), out=low)
        np.maximum(high, turned.max(axis=1), out=high)
    keys = np.arange(len(turn), dtype="u8")
    for ends in (*low.reshape(turn.shape).T, *high.reshape(turn.shape).T):
        keys = _mix(keys + ends)
    return keys


def sign(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document a digest and the size of its set, its bands and a hash of its text."""
    turn = factors(percent)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, t1 long, t2 long, n_shingles long, s1 long, s2 long, bands array<long>"

    def work(batches):
        for batch in batches:
            sizes, digests, bands = [], [], []
            for hashes in shingle_sets(batch.column("text").to_pylist(), shingle):
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                bands.append(band_keys(hashes, turn))
            s = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            ends = pa.array(np.arange(len(sizes) + 1, dtype="i4") * len(turn))
            keys = pa.array(np.concatenate([np.empty(0, "u8"), *bands]).view("i8"))
            columns = [*(batch.column(i) for i in range(3)), pa.array(sizes, pa.int64())]
            columns += [pa.array(s[:, 0]), pa.array(s[:, 1]), pa.ListArray.from_arrays(ends, keys)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "t1", "t2", "n_shingles", "s1", "s2", "bands"]
            )

    t1, t2 = fingerprint128(F.coalesce("text", F.lit("")))
    return documents.select("doc_id", t1.alias("t1"), t2.alias("t2"), "text").mapInArrow(work, schema)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The position of one member of each set's group, for sets linked directly or through others.

    Spreads from one set to all that it is linked with and on from there.
    Each set is compared only with those that no group has reached yet, so a
    group around a common original costs few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    shared = np.add.reduceat((count > 1)[flat], starts, dtype="i8")
    central = np.add.reduceat(count[flat], starts) / sizes
    root = np.arange(len(sets))
    # What a set shares with any other limits its best similarity.
    left = np.flatnonzero(100 * shared >= percent * sizes)
    left = left[np.argsort(-central[left], kind="stable")]
    own = [flat[a : a + n] for a, n in zip(starts, sizes)]
    marks = np.zeros(len(count), bool)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        queue = [seed]
        hold = np.concatenate([own[i] for i in left])
        while queue and len(left):
            at = queue.pop(0)
            marks[own[at]] = True
            n = sizes[left]
            both = np.add.reduceat(marks[hold], np.cumsum(n) - n, dtype="i8")
            marks[own[at]] = False
            close = 100 * both >= percent * (n + sizes[at] - both)
            if close.any():
                root[left[close]] = seed
                queue += left[close].tolist()
                hold, left = hold[np.repeat(~close, n)], left[~close]
    return root


def link_documents(
    documents: DataFrame, nodes: DataFrame, shingle: int, percent: int, slice_shingles: int
) -> DataFrame:
    """Links between nodes whose sets are similar enough, as two columns of node ids.

    ``nodes`` name the document that holds their set and the candidate group
    they are in.  A group with more than ``slice_shingles`` shingles is cut
    into slices, and every two slices meet in a task of their own.
    """
    large = (
        nodes.groupBy("root")
        .agg(F.ceil(F.sum("n_shingles") / slice_shingles).alias("slices"))
        .where("slices > 2")
    )
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda s: s != own)
    partner = F.when(F.col("slices").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(others)
    placed = (
        nodes.join(large, "root", "left")
        .withColumn("own", F.coalesce(own, F.lit(-1)))
        .select(F.col("doc_id").alias("holder"), "t1", "t2", "node", "root", "own", partner.alias("partners"))
    )
    t1, t2 = fingerprint128(F.coalesce("text", F.lit("")))
    texts = documents.select("doc_id", "text", t1.alias("t1"), t2.alias("t2"))
    held = texts.join(
        placed,
        (texts.t1 == placed.t1) & (texts.t2 == placed.t2) & F.col("doc_id").eqNullSafe(F.col("holder")),
    ).select("node", "root", "own", F.explode("partners").alias("partner"), "text")

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        root = link_sets(list(shingle_sets(table.column("text").to_pylist(), shingle)), percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return (
        held.withColumn("one", F.least("own", "partner"))
        .withColumn("two", F.greatest("own", "partner"))
        .select("node", "text", "root", "one", "two")
        .groupBy("root", "one", "two")
        .applyInArrow(link, "a long, b long")
    )


def near_duplicate_sets(
    documents: DataFrame, shingle: int = 5, percent: int = 80, slice_shingles: int = 2_000_000
) -> DataFrame:
    """Group documents whose sets of word runs overlap by ``percent`` or more of their union.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` that it is linked with, directly or through others) and
    ``kept``, true for one document of each group.  Texts that are null or hold
    no word are linked with nothing.  Documents without an id are kept and are
    linked like others, with a null ``component_id`` if no linked document has
    an id.  Repeated rows stay repeated; an empty table gives no rows; other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "minhash")
    signed = write_table(sign(documents, shingle, percent), f"{folder}/signatures")
    # Equal sets are one node from here on, however many documents share them.
    distinct = (
        signed.where("n_shingles > 0")
        .groupBy("s1", "s2")
        .agg(
            F.min(F.struct("doc_id", "t1", "t2", "n_shingles", "bands")).alias("held"),
            F.min("doc_id").alias("first"),
        )
        .select("s1", "s2", "first", "held.*", F.monotonically_increasing_id().alias("node"))
    )
    nodes = write_table(distinct, f"{folder}/sets")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    met = members.join(shared.where("low < high"), "band").where("node > low").select("node", "low")
    found = write_table(connected_components(met), f"{folder}/candidates")
    groups = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    candidates = nodes.drop("bands").join(groups, "node")
    links = link_documents(documents, candidates, shingle, percent, slice_shingles)
    roots = connected_components(links)
    rooted = nodes.join(roots, "node", "left").select(
        "s1", "s2", "first", F.coalesce("root", "node").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("s1", "s2", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(named, ["s1", "s2"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
