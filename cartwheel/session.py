"""Helpers for where a job keeps its tables and how it runs its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  Only a local session
    may leave it unset; it then uses its warehouse folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return target


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (never reused, never deleted)."""
    return f"{shared_dir(spark)}/cartwheel/{job}/run-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Cuts the lineage so that a lost executor does not force a recomputation
    of everything upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be an ungrouped aggregate, which has exactly one row, so
    broadcasting it is always safe; ``df`` is not shuffled.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def run_together(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from a small thread pool.

    Each task is a no-argument callable that submits its own Spark jobs.
    Jobs from different threads run side by side on the same executors, so
    several small, latency-bound analyses finish in about the time of the
    longest one.  Returns each task's result by name; the first failure is
    raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
