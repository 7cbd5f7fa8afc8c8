"""Fixity audit of replicated web archives by Merkle trees.

An archive is a run of WARC records at increasing offsets.  Each record is
hashed; the hashes of the records that begin in one range of offsets make the
range's hash, and ranges are joined into ever larger ones up to the archive's
root.  Replicas with equal roots are equal.  Where roots differ, the audit goes
down only the branches that differ and ends at the damaged records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed

# Bytes of the smallest range, and the ranges that one range of the next level holds.
LEAF_BYTES, FANOUT = 1 << 16, 16
# Copies of one record that are placed together.
COPIES = 1000


def warc_records(pages: DataFrame) -> DataFrame:
    """Write pages (``page_id, url, html``) as WARC resource records: ``record_id, record``, with the record's bytes.

    Null urls and pages count as empty; repeated rows are records of their own.
    """
    body = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("record_id"), url.alias("url"), body.alias("body"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Payload-Digest: sha256:"), F.sha2("body", 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit("\r\n\r\n"),
    )
    return pages.select("record_id", F.concat(F.encode(head, "UTF-8"), "body", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))


def archive_index(records: DataFrame, file_bytes: int = 1 << 30) -> DataFrame:
    """Place records in archive files of about ``file_bytes``: adds ``archive`` and ``offset``.

    Takes ``record_id, size, sha256`` and any further columns, but not the
    records' bytes, so only short rows are shuffled.  Copies of a row are
    counted first and dealt out in runs of ``COPIES`` at most, so a record that
    makes up much of the archive still spreads over its files.
    """
    columns = records.columns
    counted = checkpointed(records.groupBy(*columns).agg(F.count("*").alias("n")), "fixity")
    files = max(1, math.ceil((counted.agg(F.sum(F.col("size") * F.col("n"))).first()[0] or 0) / file_bytes))
    runs = counted.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / COPIES))))
    runs = runs.withColumns({
        "copies": F.least(F.lit(COPIES), F.col("n") - F.col("run") * COPIES),
        "archive": F.pmod(F.xxhash64("record_id", "sha256", "run"), F.lit(files)).cast("int"),
    })
    before = Window.partitionBy("archive").orderBy("record_id", "sha256", "run").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("first", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before), F.lit(0)))
    return checkpointed(
        placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select(*columns, "archive", (F.col("first") + F.col("copy") * F.col("size")).alias("offset")),
        "fixity",
    )


def stored_records(records: DataFrame, index: DataFrame) -> DataFrame:
    """``record_id, archive, offset, record``: the bytes at each place of ``index``, which has the records' ``sha256``."""
    different = records.select(F.sha2("record", 256).alias("sha256"), "record").dropDuplicates(["sha256"])
    return checkpointed(index.join(different, "sha256").select("record_id", "archive", "offset", "record"), "fixity")


def _nodes(children: DataFrame, node: Column) -> DataFrame:
    """Join nodes into those of the next level, in the order of their offsets."""
    ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
    return children.groupBy("archive", node.alias("parent")).agg(
        F.sha2(F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), ","), 256).alias("hash")
    ).withColumnRenamed("parent", "node")


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the tree as ``archive, node, hash``: records by offset, then ranges, up to one root an archive.

    A range begins at most ``LEAF_BYTES`` records, so no node gathers an
    unbounded list.  Records at the same offset of an archive hash together.
    """
    at = records.select("archive", F.col("offset").alias("node"), F.col("sha256").alias("hash"))
    tree = [checkpointed(at, "fixity")]
    tree.append(checkpointed(_nodes(tree[0], F.floor(F.col("node") / LEAF_BYTES)), "fixity"))
    for _ in range(levels - 1):
        tree.append(checkpointed(_nodes(tree[-1], F.floor(F.col("node") / FANOUT)), "fixity"))
    return tree


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records at which two replicas differ: ``archive, offset, problem, expected, found``.

    Both have ``archive, offset`` and ``record``, the bytes there, which are hashed here; a side known only by
    an earlier list of hashes has ``sha256`` in place of ``record``.  ``problem`` is ``changed``,
    ``missing`` (from the replica) or ``added``; ``expected`` and ``found`` are
    the hashes.  A null hash differs from any other.  Equal replicas,
    empty ones included, give no rows.
    """
    original, replica = (
        checkpointed(d.select("archive", "offset", F.sha2("record", 256).alias("sha256")), "fixity") if "record" in d.columns else d
        for d in (original, replica)
    )
    largest = max(d.agg(F.max("offset")).first()[0] or 0 for d in (original, replica))
    levels = 1
    while largest // (LEAF_BYTES * FANOUT ** (levels - 1)):
        levels += 1
    left, right = hash_tree(original, levels), hash_tree(replica, levels)
    suspects = None
    for level in range(levels, -1, -1):
        a, b = left[level], right[level]
        if suspects is not None:
            parent = F.floor(F.col("node") / (FANOUT if level else LEAF_BYTES))
            a, b = (d.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent") for d in (a, b))
        if not level:
            break
        differing = a.withColumnRenamed("hash", "expected").join(b.withColumnRenamed("hash", "found"), ["archive", "node"], "full")
        suspects = differing.where(~F.col("expected").eqNullSafe(F.col("found"))).select("archive", F.col("node").alias("parent"))
    one = [
        d.groupBy("archive", F.col("node").alias("offset")).agg(
            F.array_join(F.array_sort(F.collect_list(F.coalesce("hash", F.lit("null")))), ",").alias(name)
        )
        for d, name in ((a, "expected"), (b, "found"))
    ]
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return (
        one[0].join(one[1], ["archive", "offset"], "full")
        .where(~F.col("expected").eqNullSafe(F.col("found")))
        .select("archive", "offset", problem.alias("problem"), "expected", "found")
    )
