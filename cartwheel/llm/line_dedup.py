"""Removal of lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.llm.text import fingerprint128, free_names, lower_ascii, strip
from cartwheel.session import run_dir
from cartwheel.sources import write_table

SLICES = 16


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line with a key of ``min_chars`` characters or more.

    Returns the key's two hashes ``k1`` and ``k2``, ``doc_id``, the line's
    ``position`` and ``fresh``, false if the document has the key further up.
    """
    keys = F.filter(
        F.transform(
            F.split("text", "\n"), lambda line, i: F.struct(strip(line).alias("key"), i.alias("i"))
        ),
        lambda line: F.char_length(line["key"]) >= min_chars,
    )

    def hashed(line):
        k1, k2 = fingerprint128(lower_ascii(line["key"]))
        return F.struct(k1.alias("k1"), k2.alias("k2"), line["i"].alias("position"))

    return (
        documents.select("doc_id", keys.alias("lines"))
        .select("doc_id", F.sort_array(F.transform("lines", hashed)).alias("lines"))
        .select("doc_id", "lines", F.posexplode("lines").alias("place", "line"))
        .select(
            "line.k1",
            "line.k2",
            "doc_id",
            "line.position",
            F.expr(
                "not coalesce(get(lines, place - 1).k1 = line.k1 and get(lines, place - 1).k2 = line.k2, false)"
            ).alias("fresh"),
        )
    )


def drop_bitmaps(lines: DataFrame, min_docs: int) -> DataFrame:
    """``doc_id``, ``dropped``: the bitmap of each document's lines that go.

    A document's bitmap is an array of longs, 64 lines each, up to the last one
    with a line to drop; documents that keep all lines have no row.

    Lines are first counted within slices of the documents, so a line that a
    third of all documents hold gives a few rows.  These are range-partitioned
    by hash and sorted by last document; the first row of a hash is the
    occurrence that stays.
    """
    keys = ["k1", "k2"]
    counts = lines.groupBy(*keys, F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")).agg(
        F.count_if("fresh").alias("n"), F.max("doc_id").alias("last")
    )
    every = W.partitionBy(*keys)
    first = (
        counts.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, F.desc("last"))
        .withColumn("place", F.row_number().over(every.orderBy(F.desc("last"))))
        .withColumn("docs", F.sum("n").over(every))
        .where((F.col("place") == 1) & (F.col("docs") >= min_docs))
        .select(*keys, "last")
    )
    bit = F.expr("shiftleft(1L, position % 64)")
    parts = (
        lines.join(first, keys)
        .where("doc_id < last")
        .groupBy("doc_id", F.expr("position div 64").cast("int").alias("part"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("parts"))
    )
    # Zeros fill the gaps between the parts that have a bit.
    filled = F.expr(
        "flatten(transform(parts, (p, k) -> concat("
        "array_repeat(0L, p.part - coalesce(get(parts, k - 1).part, -1) - 1), array(p.bits))))"
    )
    return parts.select("doc_id", filled.alias("dropped"))


def dedup_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, but for the last of these.

    Lines are compared without white space at the ends and with A to Z
    lower-cased; shorter ones than ``min_chars`` characters stay.  The document
    with the largest ``doc_id`` keeps all its copies of a line.

    Returns all columns of ``documents`` with the new ``text`` and the long
    columns ``n_lines`` (before) and ``n_dropped``.  A null text is one empty
    line and becomes an empty text.  Repeated rows of a document each count
    towards ``min_docs`` and lose the same lines; rows without a ``doc_id`` keep
    their text.
    """
    spark = documents.sparkSession
    lines = write_table(
        line_hashes(documents.where("doc_id is not null"), min_chars),
        f"{run_dir(spark, 'line_dedup')}/lines",
    )
    doc, dropped, lined = free_names(documents.columns, "_doc", "_dropped", "_lines")
    bitmaps = drop_bitmaps(lines, min_docs).toDF(doc, dropped)
    joined = documents.drop("n_lines", "n_dropped").join(bitmaps, F.col("doc_id") == F.col(doc), "left")
    split = joined.withColumn(lined, F.split(F.coalesce("text", F.lit("")), "\n"))
    kept = F.expr(
        f"filter({lined}, (line, i) -> coalesce(getbit(get({dropped}, i div 64), i % 64), 0) = 0)"
    )
    n_dropped = F.expr(f"aggregate({dropped}, 0L, (n, bits) -> n + bit_count(bits))")
    return (
        split.withColumn(
            "text", F.when(F.col(dropped).isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
        )
        .withColumn("n_lines", F.size(lined).cast("long"))
        .withColumn("n_dropped", F.coalesce(n_dropped, F.lit(0).cast("long")))
        .drop(doc, dropped, lined)
    )
