"""Streaming jobs over arriving user-record files.

Exactly-once delivery comes from Spark's checkpointed sources and sinks:

* appends go to a file sink, whose commit log ignores a replayed batch;
* running counts are streaming aggregations whose state lives in the
  checkpoint, written out in full after each batch;
* upserts keep per-key state in the state store and append the changed keys
  of batch ``b`` as folder ``batch=<b>``, so replaying batch ``b`` rewrites
  the same folder; readers take the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwheel.functions.labels import DEFAULT_SEED
from cartwheel.operators import quality
from cartwheel.plans.profiles import profile_state
from cartwheel.plans.purchases import FACT_COLUMNS, flatten_purchases
from cartwheel.sources.tables import USER_RECORDS_SCHEMA
from cartwheel.sources.versions import latest_version, versions

# Tasks that keep the open hours of a stream; each holds a few rows.
HOUR_PARTITIONS = 4


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """User-record files at ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(USER_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_stream(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream; with ``available_now``, work off what is there and stop."""
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@contextmanager
def state_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Streams run in this context keep their state in at most ``n`` partitions.

    A stream has one task per state partition in every batch, however little
    changed, and each reports to the driver.  A checkpoint keeps the number it
    was begun with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(n, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def flatten_stream(
    records: DataFrame,
    catalog_lines: DataFrame,
    category_map: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    seed: int = DEFAULT_SEED,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the purchase facts of arriving records to Parquet files in ``out_dir``.

    The catalog join is a stream-static join against the broadcast catalog,
    so each micro-batch is flattened without a shuffle.
    """
    facts = flatten_purchases(records, catalog_lines, category_map, seed=seed).select(*FACT_COLUMNS)
    writer = (
        facts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return run_stream(writer, available_now)


def _overwrite_each_batch(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(f"{path}/v={batch_id}")

    return write


def quality_counter_stream(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the quality-report counters of all records seen so far.

    The counters are one global streaming aggregation; after each batch the
    full report is written as version ``v=<batch>`` of ``table_dir``.
    """
    specs = quality.report_specs(records)
    counts = records.agg(*[quality.count_true(c).alias(f"c{i}") for i, (_, _, c) in enumerate(specs)])

    def shape(batch: DataFrame) -> DataFrame:
        return quality.long_report(batch, specs)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_overwrite_each_batch(table_dir, shape))
    )
    return run_stream(writer, available_now)


def daily_category_count_stream(
    records: DataFrame,
    catalog_lines: DataFrame,
    category_map: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running fact counts per purchase day and main category.

    No watermark: late records, however old, are counted in their own day.
    The state holds one row per (day, category), which grows with calendar
    days, not with records.
    """
    facts = flatten_purchases(records, catalog_lines, category_map)
    counts = facts.groupBy("purchase_date", "main_category").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_overwrite_each_batch(table_dir))
    )
    return run_stream(writer, available_now)


def latest_profile_stream(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Upsert each batch of records into the profile table kept in ``table_dir``.

    Per-user state (the latest record so far and the row count) lives in the
    stream's state store, so a batch costs work only for the users it
    touches.  In update mode each batch emits exactly the users whose profile
    or count changed, with their full current values, and appends them as
    ``changes/batch=<b>``.  Every ``compact_every`` batches the current table
    is also written whole as ``base/upto=<b>``, so readers
    (:func:`current_profiles`) merge one base with at most ``compact_every``
    change folders.  Replaying a batch rewrites the same folders.
    """
    spark = records.sparkSession
    profiles = profile_state(records)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            current = current_profiles(spark, table_dir, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{table_dir}/base/upto={batch_id}")

    writer = (
        profiles.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    return run_stream(writer, available_now)


def stored_rows(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The newest compacted base and all changes after it, with the ``batch`` each row is from."""
    bases = [b for b in versions(spark, f"{table_dir}/base", "upto") if upto is None or b <= upto]
    rows = spark.read.parquet(f"{table_dir}/changes")
    if bases:
        rows = rows.where(F.col("batch") > bases[-1])
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    if bases:
        base = spark.read.parquet(f"{table_dir}/base/upto={bases[-1]}")
        rows = rows.unionByName(base.withColumn("batch", F.lit(bases[-1])))
    return rows


def current_profiles(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The profile table: each user's row from the latest batch that changed it.

    Starts from the newest compacted base (at or before ``upto``) and merges
    the change folders written after it.
    """
    rows = stored_rows(spark, table_dir, upto)
    columns = [c for c in rows.columns if c not in ("id", "batch")]
    latest = F.max_by(F.struct(*columns), "batch")
    return rows.groupBy("id").agg(latest.alias("_r")).select("id", "_r.*")


def late_hourly_count_stream(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Records per event-time hour, each hour emitted once.

    The watermark trails the latest event time by ``lateness``; an hour is
    written once, when the watermark passes its end, and its state is then
    dropped, so state holds only the open hours.  Records within ``lateness``
    of the latest event time always count.  Records further behind are not
    guaranteed to count: an hour already written is never updated again, but
    the watermark's guarantee runs one way only, so such a record may still
    be counted in an hour that was never open.  The open hours are few rows
    however many records arrive, so ``HOUR_PARTITIONS`` tasks keep them.
    """
    counts = (
        records.where(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    with state_partitions(records.sparkSession, HOUR_PARTITIONS):
        return run_stream(writer, available_now)


def last_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version ``v=<b>`` of a versioned table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise RuntimeError(f"no version written under {table_dir}")
    return spark.read.parquet(path)


__all__ = [
    "daily_category_count_stream",
    "flatten_stream",
    "last_version",
    "late_hourly_count_stream",
    "current_profiles",
    "latest_profile_stream",
    "quality_counter_stream",
    "record_stream",
    "run_stream",
    "state_partitions",
    "stored_rows",
]
