"""Generic operators against brute-force versions on small tables built here."""

import collections
import random

from pyspark.sql import functions as F

from circdesk.operators.dedup import keep_first
from circdesk.operators.joins import skew_join
from circdesk.operators.keys import dense_keys


def _left_rows(n=400):
    rng = random.Random(7)
    out = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.35 else (None if r < 0.45 else f"k{rng.randrange(30)}")
        out.append((i, key, rng.randrange(5)))
    out.append((n, "hot", 1))
    out.append((n, "hot", 1))  # an exact copy
    return out


RIGHT = [("hot", "H"), ("k1", "one"), ("k1", "one-again"), ("k2", "two"), ("k99", "orphan"), (None, "nullkey")]


def _brute(left, right, how, null_safe):
    def match(a, b):
        return (a == b and a is not None) or (null_safe and a is None and b is None)

    out = []
    for lid, lk, lv in left:
        partners = [rv for rk, rv in right if match(lk, rk)]
        if how == "inner":
            out += [(lid, lk, lv, p) for p in partners]
        elif how == "left":
            out += [(lid, lk, lv, p) for p in partners] or [(lid, lk, lv, None)]
        elif how == "left_semi" and partners:
            out.append((lid, lk, lv))
        elif how == "left_anti" and not partners:
            out.append((lid, lk, lv))
    return collections.Counter(out)


def test_skew_join_matches_brute_force(spark):
    left_rows = _left_rows()
    left = spark.createDataFrame(left_rows, "id long, k string, v int")
    right = spark.createDataFrame(RIGHT, "k string, payload string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        for null_safe in (False, True):
            if null_safe and how in ("left_semi", "left_anti"):
                continue
            for hot in (["hot"], [], None):
                got = skew_join(left, right, "k", how, hot=hot, null_safe=null_safe, salt_buckets=4)
                assert collections.Counter(tuple(r) for r in got.collect()) == _brute(left_rows, RIGHT, how, null_safe), (
                    how, null_safe, hot)


def test_skew_join_spreads_hot_key(spark):
    left = spark.createDataFrame([(i, "hot") for i in range(2000)], "id long, k string")
    right = spark.createDataFrame([("hot", 1)], "k string, x int")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    # A plain shuffle join, as it runs when neither side is small.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_join(left, right, "k", "inner", hot=["hot"], salt_buckets=8)
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
        assert joined.count() == 2000
        assert max(r["count"] for r in per_task) < 1000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_dense_keys_equals_row_number(spark):
    rng = random.Random(3)
    values = rng.sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(v, f"id{v}") for v in values], "o long, name string")
    expected = {f"id{v}": i + 1 for i, v in enumerate(sorted(values))}
    for kwargs in ({"ranges": 7}, {"ranges": 1}, {}):
        got = {r["name"]: r["k"] for r in dense_keys(df, "o", "k", tiebreak="name", **kwargs).collect()}
        assert got == expected, kwargs


def test_dense_keys_with_ties(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (0, "d")], "o long, t string")
    got = {r["t"]: r["k"] for r in dense_keys(df, "o", "k", tiebreak="t", ranges=3).collect()}
    assert got == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_keep_first(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", 2, "z"), (None, 5, "n"),
                                (None, 4, "m")], "k string, o int, v string")
    got = sorted((r["k"] or "", r["v"]) for r in keep_first(df, ["k"], [F.col("o")]).collect())
    assert got == [("", "m"), ("a", "y"), ("b", "z")]


def test_replicate_spreads_large_counts(spark):
    from circdesk.operators.dedup import replicate

    df = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 0), (None, 3)], "k string, n long")
    got = collections.Counter(r["k"] for r in replicate(df, "n", chunk=1000).collect())
    assert got == {"a": 2500, "b": 1, None: 3}
