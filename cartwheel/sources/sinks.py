"""Writers for result tables and JSON Lines exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.arrays import stringify_arrays


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later steps start from
    durable files instead of recomputing the plan after a lost executor.
    By default an existing folder is an error, never silently replaced.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jsonl(
    df: DataFrame,
    path: str,
    sep: str = ",",
    sort_sets: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Export ``df`` as JSON Lines into the folder ``path``.

    Array columns become text joined with ``sep`` (arrays of arrays are
    flattened first, NULL elements skipped, a NULL array gives '').  NULL
    fields are written as ``null`` rather than dropped and non-ASCII text is
    written as it is.  Pass ``mode="overwrite"`` to replace a folder's
    earlier content; by default an existing folder is an error.  See also
    :func:`replace_jsonl`.
    """
    out = stringify_arrays(df, sep=sep, sort_sets=sort_sets)
    (
        out.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def replace_jsonl(df: DataFrame, folder: str, **options) -> None:
    """Export ``df`` as JSON Lines that take the place of the folder's earlier content.

    The new files are written first, so a failed export leaves the folder as it
    was.  Whatever the folder held moves into a subfolder ``_earlier-<id>``,
    which Spark and other readers of the folder skip; nothing is deleted.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    incoming, earlier = f"{folder}/_incoming-{run}", f"{folder}/_earlier-{run}"
    write_jsonl(df, incoming, **options)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = new_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def files(path: str) -> list:
        found = [status.getPath() for status in fs.listStatus(new_path(path))]
        return [p for p in found if not p.getName().startswith(("_", "."))]

    def move(paths: list, target: str) -> None:
        for path in paths:
            if not fs.rename(path, new_path(target, path.getName())):
                raise OSError(f"could not move {path} to {target}")

    if old := files(folder):
        fs.mkdirs(new_path(earlier))
        move(old, earlier)
    move(files(incoming), folder)
    fs.delete(new_path(incoming), True)


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON Lines folder written by :func:`write_jsonl` under ``schema``."""
    return spark.read.schema(schema).json(path)
