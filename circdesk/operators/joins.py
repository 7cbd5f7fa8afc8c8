"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of a table would make one task do a third of the work.  ``skew_join`` salts
the hot keys instead:

* hot keys are found by a one-pass frequent-items sketch (at most about
  ``1/support`` values, so the list is bounded whatever the data size);
* each left row of a hot key gets a sub-key in ``0..salt_buckets-1`` from a
  hash of the row, so its rows spread over that many tasks;
* each right row of a hot key is copied once per sub-key; every other row
  keeps sub-key 0.  Only the right rows of hot keys are copied, so the extra
  volume is bounded by (hot keys x right rows per key x salt buckets).

NULL keys are handled in the same single join: for an ordinary join they are
spread like a hot key and match nothing; for a NULL-safe join (NULL matches
NULL, as in a pandas merge) they match the right side's NULL rows.  Both inputs
appear once in the plan, so joins can be nested freely.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JOIN_TYPES = {"left", "inner", "left_semi", "left_anti"}


def hot_key_support(df: DataFrame) -> float:
    """Share of rows at which one key would overload a task of the shuffle.

    A key holding more than one task's fair share (``1/P`` of the rows for
    ``P`` shuffle partitions, 5% at most) is salted, so at most about ``P``
    keys are hot, however wide the cluster.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(0.05, 1.0 / max(1, n))


def frequent_keys(df: DataFrame, cols: Sequence[str], support: float | None = None) -> dict[str, list]:
    """Non-NULL values of each column that may hold at least ``support`` of the rows.

    One pass with Spark's frequent-items sketch: no frequent value is missed,
    a few rarer ones may be included, and at most about ``1/support`` values
    come back per column.
    """
    if not cols:
        return {}
    row = df.stat.freqItems(list(cols), support or hot_key_support(df)).first()
    return {c: sorted(v for v in row[f"{c}_freqItems"] if v is not None) for c in cols}


def _member(col: Column, values: Iterable) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(values), F.lit(False))


def default_salt_buckets(df: DataFrame) -> int:
    """Sub-keys per hot key: the shuffle width, 8 at least."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, n)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    hot: Sequence | None = None,
    null_safe: bool = False,
    support: float | None = None,
    salt_buckets: int | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on the column ``key`` present in both.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  The output
    has the left columns followed by the right columns other than ``key``
    (left columns only for semi and anti joins).  ``hot`` lists the hot key
    values when the caller already knows them; otherwise they are measured on
    ``left``.  ``spread_by`` names the left columns that tell the rows of a hot
    key apart, all by default; columns that neither it nor the caller's result
    needs aren't moved.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = frequent_keys(left, [key], support or hot_key_support(left))[key]
    buckets = salt_buckets or default_salt_buckets(left)
    semi_like = how in ("left_semi", "left_anti")
    right_side = right.select(key) if semi_like else right
    right_cols = [c for c in right_side.columns if c != key]

    lk = F.col(key)
    spread = _member(lk, hot) | lk.isNull()
    left_salt = F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or left.columns]), F.lit(buckets))).otherwise(0)
    # The sub-key is all that is added to the left rows: whatever stands beside them is moved with each of them.
    left_keyed = left.withColumn("__lsalt", left_salt.cast("int")).alias("__l")

    rk = F.col(key)
    r_spread = _member(rk, hot) | (rk.isNull() if null_safe else F.lit(False))
    r_salts = F.when(r_spread, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    # For an ordinary join a NULL key matches nothing: the right side keeps no NULL keys.
    right_rows = right_side if null_safe else right_side.filter(rk.isNotNull())
    right_keyed = right_rows.select(
        rk.alias("__rkey"),
        F.explode(r_salts).alias("__rsalt"),
        *[F.col(c).alias(f"__r_{c}") for c in right_cols],
    ).alias("__r")
    left_key, right_key = F.col(f"__l.{key}"), F.col("__r.__rkey")
    same_key = left_key.eqNullSafe(right_key) if null_safe else left_key == right_key
    cond = same_key & (F.col("__l.__lsalt") == F.col("__r.__rsalt"))
    joined = left_keyed.join(right_keyed, cond, how)
    out = [F.col(f"__l.{c}").alias(c) for c in left.columns]
    if not semi_like:
        out += [F.col(f"__r.__r_{c}").alias(c) for c in right_cols]
    return joined.select(*out)
