"""Tables and exports kept as numbered versions in one folder.

A version is a folder ``v=<n>``.  Writing adds the next one and never touches
what is there, so a job can read its table while it writes the new state, and
a failed write leaves the last good version in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, folder: str, key: str = "v", finished: bool = True) -> list[int]:
    """Numbers of the (finished) versions ``<key>=<n>`` in ``folder``, in order.

    Looks at the version folders only, not at the files of the table.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name, _, number = status.getPath().getName().partition("=")
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name == key and number.isdigit() and (not finished or fs.exists(done)):
            found.append(int(number))
    return sorted(found)


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest finished version, or None."""
    found = versions(spark, folder)
    return f"{folder}/v={found[-1]}" if found else None


def next_version(spark: SparkSession, folder: str) -> str:
    """Path for a new version, after all others, unfinished ones included."""
    return f"{folder}/v={max(versions(spark, folder, finished=False), default=-1) + 1}"


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version that holds several tables as finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def merge_into(
    spark: SparkSession, folder: str, merge: Callable[[DataFrame | None], DataFrame]
) -> DataFrame:
    """Write ``merge(current table or None)`` as the next version and read it back."""
    current = latest_version(spark, folder)
    target = next_version(spark, folder)
    merge(spark.read.parquet(current) if current else None).write.parquet(target)
    return spark.read.parquet(target)
