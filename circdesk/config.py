"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The natural run time of the extracts: the day after the last loan, at noon.
DEFAULT_AS_OF = "2025-07-01 12:00:00"


def as_of_text(as_of: str | _dt.datetime | None) -> str:
    """Normalise a run timestamp to ``yyyy-MM-dd HH:mm:ss`` text."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, _dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return str(as_of)


def as_of_ts(as_of: str | _dt.datetime | None) -> Column:
    """The run timestamp as a zone-free literal, so the session zone cannot shift it."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def as_of_midnight(as_of: str | _dt.datetime | None) -> Column:
    """Midnight of the run date, as a zone-free timestamp."""
    return F.lit(as_of_text(as_of)[:10]).cast("timestamp_ntz")


def today(as_of: str | _dt.datetime | None) -> Column:
    """The run date."""
    return F.lit(as_of_text(as_of)[:10]).cast("date")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session; jobs never fall back to a
    machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        # The folder given to SparkContext.setCheckpointDir holds a per-application subfolder.
        current = spark.sparkContext.getCheckpointDir()
        value = current.rsplit("/", 1)[0] if current else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the shared work folder for one run."""
    return f"{work_dir(spark)}/circdesk/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, label: str = "stage"):
    """Materialise ``df`` as a parquet table in the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (an RDD checkpoint of an unpersisted plan computes it twice) and
    stores compact, column-pruned parquet.  A lost executor afterwards costs a
    re-read of the stored files, never a recomputation of the plan.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time, so that small jobs share the cluster; return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]
