"""Shopping visits: a user's purchases close in time, kept up to date as records arrive.

Time is cut into slots as long as the largest gap within a visit, so all
purchases of a user in one slot belong to one visit.  The stream keeps one row
of state per user and slot.  A visit is a run of slots, each near enough to the
one before; a late record changes its slot, which may extend, start or join visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.purchase import with_purchase
from cartwheel.streaming.jobs import run_stream, stored_rows

GAP_MINUTES = 30


def purchase_slots(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The purchase times and products of each user in each slot.

    Both are sets, so records sent again change nothing.  Records without a
    timestamp are left out; those without readable items still count.
    """
    length = F.lit(gap_minutes * 60_000_000)
    dated = records.where(F.col("timestamp").isNotNull())
    items = with_purchase(dated, "id", "timestamp", fields=["items"]).select(
        "id", "timestamp", F.explode_outer("_p.items.id").alias("item_id")
    )
    return items.groupBy("id", F.floor(F.unix_micros("timestamp") / length).alias("slot")).agg(
        F.collect_set("timestamp").alias("times"), F.collect_set("item_id").alias("item_ids")
    )


def visits_of(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: a longest run of purchases, each within the gap after the one before.

    A window orders a user's slots, whose number the calendar bounds.
    """
    by_time = Window.partitionBy("id").orderBy("slot")
    spans = slots.select(
        "id",
        "slot",
        "item_ids",
        F.array_min("times").alias("first"),
        F.array_max("times").alias("last"),
        F.size("times").alias("n"),
    )
    wait = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = spans.withColumn("_new", F.coalesce(wait > gap_minutes * 60_000_000, F.lit(True)))
    numbered = starts.withColumn("_visit", F.count_if("_new").over(by_time))
    return numbered.groupBy("id", "_visit").agg(
        F.min("first").alias("visit_start"),
        F.max("last").alias("visit_end"),
        F.sum("n").alias("n_purchases"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    ).drop("_visit")


def visit_stream(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    gap_minutes: int = GAP_MINUTES,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep the visits of all records seen so far in ``table_dir``.

    Each batch writes the slots it changed and then all visits of the users they
    belong to, which take the place of those users' earlier ones.  Every
    ``compact_every`` batches both tables are also written whole.  Replaying a
    batch rewrites the same folders.  Read the visits with :func:`current_visits`.
    """
    spark = records.sparkSession
    slots_dir, visits_dir = f"{table_dir}/slots", f"{table_dir}/visits"

    def update(changed: DataFrame, batch_id: int) -> None:
        changes = f"{slots_dir}/changes/batch={batch_id}"
        changed.write.mode("overwrite").parquet(changes)
        users = spark.read.parquet(changes).select("id").distinct()
        slots = _newest(stored_rows(spark, slots_dir, batch_id), "id", "slot")
        visits = visits_of(slots.join(users, "id", "left_semi"), gap_minutes)
        visits.write.mode("overwrite").parquet(f"{visits_dir}/changes/batch={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            slots.write.mode("overwrite").parquet(f"{slots_dir}/base/upto={batch_id}")
            whole = current_visits(spark, table_dir, batch_id)
            whole.write.mode("overwrite").parquet(f"{visits_dir}/base/upto={batch_id}")

    writer = (
        purchase_slots(records, gap_minutes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(update)
    )
    return run_stream(writer, available_now)


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that the latest batch wrote for each key."""
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*keys, "batch"], "left_semi").drop("batch")


def current_visits(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The visits table: each user's visits as the latest batch that touched them left them."""
    return _newest(stored_rows(spark, f"{table_dir}/visits", upto), "id")
