"""Corpus queries: each applies one operator to its whole table.

Every function takes the session and the folder that holds the tables, each
stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    language,
    line_dedup,
    minhash,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
    warc,
)
from cartwheel.llm.tokens import tokenizer_file
from cartwheel.session import run_dir
from cartwheel.sources import scan_parquet, table_path, write_table


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, name))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdict of the current policy."""
    ledger = quality.quality_ledger(_read(spark, sf_dir, "documents"))
    base = F.col("failed").bitwiseAND(quality.mask(quality.POLICIES["base"])) != 0
    return quality.apply_policy(ledger, "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per document, how many go as repeated, and a digest of the text that stays."""
    return line_dedup.dedup_lines(_read(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document, sixteen shards of nearly equal bytes."""
    return sharding.shard_documents(_read(spark, sf_dir, "documents"), 16).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files and describe each capture read back from them."""
    folder = f"{run_dir(spark, 'warc')}/archive"
    warc.write_warc(_read(spark, sf_dir, "pages"), folder)
    captures = warc.assemble_captures(warc.read_warc(spark, folder))
    revisit = F.col("response.record_type") == "revisit"

    def page(record_id):
        return F.regexp_extract(record_id, r"capture:(-?\d+):", 1).try_cast("long")

    length = F.regexp_extract("metadata.text", r"payload-length: (\d+)", 1).try_cast("long")
    return captures.select(
        page(F.col("capture_id")).alias("page_id"),
        F.when(revisit, length).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.declared_digest"))
        .otherwise(F.col("response.payload_digest"))
        .alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
    )


def token_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document read back from them."""
    folder = run_dir(spark, "tokens")
    manifest = token_files.write_token_files(
        _read(spark, sf_dir, "documents"), f"{folder}/files", tokenizer_file(), end_id=2
    )
    manifest = write_table(manifest, f"{folder}/manifest")
    return token_files.read_token_files(spark, manifest, f"{folder}/files").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with the overlap that shows it."""
    return decontamination.find_leaks(
        _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark")
    )


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    documents = _read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = documents.where(~held_out).select("doc_id", "text", "lang")
    return language.identify_language(documents.select("doc_id", "text"), labelled).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_read(spark, sf_dir, "documents"), tokenizer_file(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_read(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(named, ",")

    def counted(kind):
        own = F.filter(base, lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[counted(kind) for kind in pii.CHECKED],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, sf_dir, "documents"), shingle=3, max_bits=3)


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes in every order, per source of documents."""
    return filter_audit.audit_filters(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def middle_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with digests of the output and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_read(spark, sf_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))

    def digest(text):
        return F.sha2(text.cast("binary"), 256)

    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word runs."""
    return minhash.near_duplicate_sets(_read(spark, sf_dir, "documents"), shingle=3, percent=85)
