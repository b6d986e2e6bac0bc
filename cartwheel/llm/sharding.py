"""Sharding into parts of nearly equal bytes by histogram sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.session import run_dir
from cartwheel.sources import write_table

PROBES = 64


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.0001) -> list[int]:
    """Keys that cut ``sizes`` (``key`` long, ``size`` long) into parts of nearly equal bytes.

    Shard ``s`` holds the keys from splitter ``s - 1`` up to, not including,
    splitter ``s``.  For each splitter an interval of keys is known that holds
    the exact point.  Each round counts the bytes below ``PROBES`` keys in
    every interval and narrows it to the cell with that point, until a probe is
    within ``tolerance`` of a shard's bytes or the cell is a single key.  The
    driver sees one number per probe.
    """
    low, high, total = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if total is None:
        return [0] * (shards - 1)
    targets = [total * s / shards for s in range(1, shards)]
    cells = {s: (low, high + 1, 0, total) for s in range(shards - 1)}  # keys; bytes below each
    found: dict[int, int] = {}
    while True:
        for s, (a, b, below_a, below_b) in list(cells.items()):
            near = min((abs(below_a - targets[s]), a), (abs(below_b - targets[s]), b))
            if near[0] <= tolerance * total / shards or b - a <= 1:
                found[s] = near[1]
                del cells[s]
        if not cells:
            return [found[s] for s in range(shards - 1)]
        spans = sorted({(a, b) for a, b, _, _ in cells.values()})
        cell = F.lit(None).cast("struct<a:decimal(20,0),i:decimal(20,0)>")
        for a, b in spans:  # at most one span per splitter, none overlapping
            step = -(-(b - a) // PROBES)
            place = F.floor((F.col("key").cast("decimal(20,0)") - F.lit(a)) / step)
            inside = (F.col("key") >= a) & (F.col("key") <= b - 1)
            cell = F.when(
                inside,
                F.struct(F.lit(a).cast("decimal(20,0)").alias("a"), place.cast("decimal(20,0)").alias("i")),
            ).otherwise(cell)
        counted = sizes.groupBy(cell.alias("c")).agg(F.sum("size")).where("c is not null").collect()
        in_cell = {(int(c.a), int(c.i)): size for c, size in counted}
        for s, (a, b, below, _) in cells.items():
            step = -(-(b - a) // PROBES)
            for i in range(PROBES):
                size = in_cell.get((a, i), 0)
                if below + size >= targets[s] or a + (i + 1) * step >= b:
                    cells[s] = (a + i * step, min(b, a + (i + 1) * step), below, below + size)
                    break
                below += size


def shard_documents(documents: DataFrame, shards: int = 16, part_rows: int = 50_000) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, in order of ``doc_id``.

    A document's size is its UTF-8 bytes plus one.  Shards are ranges of
    ``doc_id``, so they differ by about one document's size.  The whole rows
    move once, to tasks of about ``part_rows`` rows; a shard is several tasks'
    work, and ``slot`` numbers its rows from 0 without gaps.

    Returns all columns of ``documents`` with ``size`` (long), ``shard`` (int)
    and ``slot`` (long) added or replaced.  A null text has size 1.  Rows with
    the same ``doc_id`` go to the same shard, those without one to the first.
    """
    spark = documents.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    sizes = write_table(
        documents.select(key.alias("key"), size.alias("size")), f"{run_dir(spark, 'shards')}/sizes"
    )
    known = sizes.where(F.col("key") > -(2**63))
    splitters = find_splitters(known, shards)
    parts = max(1, -(-sizes.count() // (part_rows * shards)))

    def placed(df: DataFrame, key_column) -> DataFrame:
        shard = sum((F.when(key_column >= s, 1).otherwise(0) for s in splitters), F.lit(0))
        part = F.pmod(F.xxhash64(key_column), F.lit(parts))
        return df.withColumn("shard", shard.cast("int")).withColumn("_part", part)

    before = W.partitionBy("shard").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    counts = placed(sizes, F.col("key")).groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rows = placed(documents.drop("size", "shard", "slot").withColumn("size", size), key)
    within = W.partitionBy("shard", "_part").orderBy("doc_id")
    return (
        rows.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long"))
        .select(*[c for c in rows.columns if c not in ("shard", "_part")], "shard", "slot")
    )
