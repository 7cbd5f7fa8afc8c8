"""First row per key, and keys that stand in several rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed

# Repeated keys that are copied to every task: a table of 8-byte numbers, about 150 MB in memory at this length.
MAX_COPIED_KEYS = 4_000_000


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in ``order``; a NULL key is one group.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a partial
    per-partition group limit before the shuffle, so each task ships at most one
    row per key.  Rows that tie on ``order`` must be identical copies.
    """
    rn = "__first_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def split_repeated(df: DataFrame, key: str, max_copied: int = MAX_COPIED_KEYS) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` stands in no other row, and all others (with, at times, a few single ones).

    Only a hash of each key is moved to find the repeated ones, which are then
    copied to every task, so neither part has moved a whole row.  If more than
    ``max_copied`` keys are repeated, all rows are in the second part.
    """
    hashed = F.xxhash64(key)
    counts = df.select(hashed.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows"))
    repeated = checkpointed(counts.where("__rows > 1").select("__hash"), f"repeated-{key}")
    if repeated.count() > max_copied:
        return df.limit(0), df
    rows, copied = df.withColumn("__hash", hashed), F.broadcast(repeated)
    once, several = (rows.join(copied, "__hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return once, several


def replicate(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    Counts are first cut into chunks of at most ``chunk`` copies and the chunks
    spread over tasks, so a row repeated a third of a table's size is
    regenerated by many tasks, not one.
    """
    n = F.col(count_col)
    chunks = df.filter(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    )
    spread = chunks.repartition("__chunk", *[c for c in df.columns if c != count_col])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "__chunk", "__copy", count_col
    )
