"""As-of lookup: the latest of a key's marked times that an event has reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def latest_mark(
    events: DataFrame,
    marks: DataFrame,
    key: str,
    time: str,
    out: str,
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add ``out``: the latest time in ``marks`` of the event's key, up to the event's own.

    ``marks`` has the columns ``key`` and ``time``.  Events before their key's
    first mark and events without a time get NULL; every event stays one row.

    Events and marks are ordered together within (key, time bucket) only.  One
    row per bucket, whose number the calendar bounds, carries the last mark on
    to later buckets, so a key with a large share of all events is spread over
    many tasks.
    """
    stamp = F.col(time)
    bucket = F.floor(F.unix_micros(stamp) / F.lit(bucket_micros))
    timed = events.where(stamp.isNotNull()).withColumns(
        {"_bucket": bucket, "_mark": F.lit(None).cast("timestamp"), "_event": F.lit(True)}
    )
    marked = marks.select(
        key, time, bucket.alias("_bucket"), stamp.alias("_mark"), F.lit(False).alias("_event")
    )
    # Rows with the same time share a frame, so a mark counts for events at its own time.
    so_far = Window.partitionBy(key, "_bucket").orderBy(time)
    both = timed.unionByName(marked, allowMissingColumns=True)
    within = both.withColumn("_within", F.max("_mark").over(so_far)).where("_event")

    keys = [F.col(key).alias("_key"), F.col("_bucket").alias("_at")]
    times = timed.select(*keys, "_mark").unionByName(marked.select(*keys, "_mark"))
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy("_key", "_at").agg(F.max("_mark").alias("_last")).select(
        "_key", "_at", F.max("_last").over(before).alias("_carried")
    )
    found = within.join(
        carried.where(F.col("_carried").isNotNull()),
        (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_at")),
        "left",
    ).select(*events.columns, F.coalesce("_within", "_carried").alias(out))
    untimed = events.where(stamp.isNull()).withColumn(out, F.lit(None).cast("timestamp"))
    return found.unionByName(untimed)
