"""Streaming jobs run over the record files of a table folder.

Each ``*_job(spark, base_dir, folder=None)`` streams
``<base_dir>/user_records.parquet`` (a file or a folder of files), processes
everything available, and returns the job's table.  ``folder`` holds its
checkpoint and output: called again with the same folder, a job goes on with
the files that are new since.  Without one it starts in a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import sql_macros
from cartwheel.plans.inputs import USER_RECORDS, load_catalog, load_category_map
from cartwheel.plans.profiles import public_profiles
from cartwheel.session import run_dir
from cartwheel.sources.tables import USER_RECORDS_SCHEMA, check_schema, table_path
from cartwheel.streaming import jobs as S
from cartwheel.streaming import visits


# Files per micro-batch: bounds a batch's size while a backlog is worked off.
FILES_PER_BATCH = 64


def _records(spark: SparkSession, base_dir: str, files: int = FILES_PER_BATCH) -> DataFrame:
    path = table_path(base_dir, USER_RECORDS)
    check_schema(spark.read.parquet(path).schema, USER_RECORDS_SCHEMA, USER_RECORDS)
    # A stream takes a single file only as a pattern; this one matches the name alone.
    return S.record_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=files)


def stream_flatten_purchases_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Facts appended by the flattening stream."""
    run = folder or run_dir(spark, "stream_flatten_purchases")
    S.flatten_stream(
        _records(spark, base_dir),
        load_catalog(spark, base_dir),
        load_category_map(spark, base_dir),
        f"{run}/facts",
        f"{run}/checkpoint",
    )
    return spark.read.parquet(f"{run}/facts")


def stream_quality_counters_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """The quality counters after every file is consumed."""
    run = folder or run_dir(spark, "stream_quality_counters")
    S.quality_counter_stream(_records(spark, base_dir), f"{run}/counters", f"{run}/checkpoint")
    return S.last_version(spark, f"{run}/counters")


def stream_daily_category_counts_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Fact counts per purchase day and main category after every file."""
    run = folder or run_dir(spark, "stream_daily_category_counts")
    S.daily_category_count_stream(
        _records(spark, base_dir),
        load_catalog(spark, base_dir),
        load_category_map(spark, base_dir),
        f"{run}/counts",
        f"{run}/checkpoint",
    )
    return S.last_version(spark, f"{run}/counts")


def stream_latest_profiles_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """The profile table after every file has been merged in."""
    run = folder or run_dir(spark, "stream_latest_profiles")
    S.latest_profile_stream(_records(spark, base_dir), f"{run}/profiles", f"{run}/checkpoint")
    return public_profiles(S.current_profiles(spark, f"{run}/profiles"))


def stream_late_hourly_counts_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Closed event-time hours with their record counts, late records dropped.

    Each file is a batch of its own, so the lateness limit moves on with
    every file.
    """
    run = folder or run_dir(spark, "stream_late_hourly_counts")
    S.late_hourly_count_stream(_records(spark, base_dir, files=1), f"{run}/hours", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/hours").orderBy(F.col("hour_start"))


def stream_purchase_sessions_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Every shopping visit, purchases at most half an hour apart, after every file."""
    run = folder or run_dir(spark, "stream_purchase_sessions")
    visits.visit_stream(_records(spark, base_dir), f"{run}/table", f"{run}/checkpoint")
    return visits.current_visits(spark, f"{run}/table")


PURCHASE_SESSIONS_SQL = f"""
WITH times AS (SELECT DISTINCT id, timestamp FROM user_records WHERE timestamp IS NOT NULL),
marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM times WINDOW w AS (PARTITION BY id ORDER BY timestamp)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY timestamp) AS visit FROM marked),
items AS (
    SELECT id, timestamp, list(item_id) FILTER (WHERE item_id IS NOT NULL) AS found
    FROM {sql_macros.items_from(sql_macros.PARSED_RECORDS)} GROUP BY id, timestamp)
SELECT n.id, min(n.timestamp) AS visit_start, max(n.timestamp) AS visit_end, count(*) AS n_purchases,
    coalesce(list_sort(list_distinct(flatten(list(i.found) FILTER (WHERE i.found IS NOT NULL)))),
        CAST([] AS BIGINT[])) AS item_ids
FROM numbered n LEFT JOIN items i ON i.id = n.id AND i.timestamp = n.timestamp
GROUP BY n.id, n.visit
"""


# Once every file is consumed the streams equal their batch counterparts.
def _reference_sql():
    from cartwheel.plans import purchase_jobs, user_jobs

    return {
        "stream_flatten_purchases": purchase_jobs.FLATTEN_PURCHASES_SQL,
        "stream_quality_counters": user_jobs.USER_QUALITY_REPORT_SQL,
        "stream_daily_category_counts": (
            "SELECT purchase_date, main_category, count(*) AS n FROM "
            f"{sql_macros.FACTS} GROUP BY 1, 2"
        ),
        "stream_latest_profiles": user_jobs.LATEST_USER_PROFILES_SQL,
        "stream_purchase_sessions": PURCHASE_SESSIONS_SQL,
    }


REFERENCE_SQL = _reference_sql()
