"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents that earlier stages kept and the
folder of the other tables.  Its result is written as Parquet and read again
for the next stage, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, language, line_dedup, packing, simhash
from cartwheel.llm.text import free_names
from cartwheel.llm.tokens import tokenizer_file
from cartwheel.session import run_dir
from cartwheel.sources import scan_parquet, table_path, write_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter.

    If no document has a language label to learn from, all with a letter stay.
    """
    found = language.identify_language(docs, docs.select("doc_id", "text", "lang"))
    told = (F.col("lang_pred") != "und") | F.rlike("text", F.lit(r"\p{L}"))
    return found.where(told).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents with nothing else."""
    kept = line_dedup.dedup_lines(docs)
    gone = (F.col("n_dropped") > 0) & ~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))
    result = kept.where(~gone)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.char_length("text").cast(kind))
    return result.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id all stay: a group can't name them as its copies.
    Rows with the same id are one document and stay or go together.
    """
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_bits=3)
    first = groups.where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    return named.union(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without an id are known by their text."""
    items = scan_parquet(spark, table_path(sf_dir, "benchmark"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.col("text").cast("binary"), 256))
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), items)
    (name,) = free_names(docs.columns, "leaked")
    leaked = leaks.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaked, key == F.col(name), "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = run_dir(spark, "pipeline")
    docs = scan_parquet(spark, table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
