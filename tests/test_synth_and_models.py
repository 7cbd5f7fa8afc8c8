"""Synthetic loans (invariants, independence from partitioning) and the learned reports (held-out accuracy)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from circdesk.plans import models, reports
from circdesk.plans.mart import LibraryMart
from circdesk.plans.synth import seed_loans

AS_OF = "2025-07-01 12:00:00"


@pytest.fixture(scope="module")
def ids(spark):
    books = spark.createDataFrame([(f"B{i:05d}",) for i in range(1, 301)], "book_id string")
    patrons = spark.createDataFrame([(f"P{i:05d}",) for i in range(1, 201)], "patron_id string")
    return books, patrons


def test_seed_loans_invariants(spark, ids):
    books, patrons = ids
    n = 5000
    df = seed_loans(spark, books, patrons, n, seed=7, as_of=AS_OF)
    rows = df.collect()
    assert len(rows) == n
    assert sorted(r["loan_id"] for r in rows) == [f"L{i:06d}" for i in range(1, n + 1)]
    book_set = {r[0] for r in books.collect()}
    patron_set = {r[0] for r in patrons.collect()}
    end = dt.datetime(2025, 7, 1, 12)
    returned = 0
    for r in rows:
        assert r["book_id"] in book_set and r["patron_id"] in patron_set
        assert dt.datetime(2023, 1, 1) <= r["loan_timestamp"] <= end
        assert r["loan_timestamp"].microsecond == 0
        due_days = (r["due_date"] - r["loan_timestamp"].date()).days
        assert 7 <= due_days <= 30
        if r["status"] == "Returned":
            returned += 1
            days = (r["return_date"] - r["loan_timestamp"].date()).days
            assert r["return_date"] <= end.date() and 0 <= days <= 61
        else:
            assert r["return_date"] is None
            due_time = r["loan_timestamp"] + dt.timedelta(days=due_days)
            assert r["status"] == ("On Loan" if due_time > end else "Overdue")
    assert 0.77 < returned / n < 0.83
    assert len({r["book_id"] for r in rows}) > 250


def test_seed_loans_do_not_depend_on_partitioning(spark, ids):
    books, patrons = ids
    a = seed_loans(spark, books, patrons, 2000, seed=3, as_of=AS_OF)
    b = seed_loans(spark, books.repartition(7), patrons.repartition(5), 2000, seed=3, as_of=AS_OF)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = seed_loans(spark, books, patrons, 2000, seed=4, as_of=AS_OF)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return LibraryMart.from_path(spark, os.path.join(data_dir, "sf0.01"))


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_risk_model_beats_chance_on_held_out_loans(spark, mart):
    feats = models.risk_features(mart.staging, mart.fact, AS_OF).filter(F.col("label").isNotNull())
    split = F.pmod(F.xxhash64("loan_id"), F.lit(5))
    train, test = feats.filter(split != 0), feats.filter(split == 0)
    model = models.train_risk_model(train)
    pairs = [(r["risk_score"], int(r["label"])) for r in models.score(model, test).select("risk_score", "label").collect()]
    assert _auc(pairs) > 0.6


def test_forecast_holds_out_recent_months(spark, mart):
    kpi = mart.kpi.filter(F.col("year").isNotNull())
    history = kpi.filter((F.col("year") * 12 + F.col("month")) <= 2024 * 12 + 12)
    actual = {(r["year"], r["month"]): r["monthly_loan_volume"] for r in kpi.collect()}
    fc = models.monthly_loan_forecast(history, horizon=6).collect()
    assert [(r["year"], r["month"]) for r in fc] == [(2025, m) for m in range(1, 7)]
    errors = [abs(r["forecast_loans"] - actual[(r["year"], r["month"])]) for r in fc]
    level = sum(actual[(2025, m)] for m in range(1, 7)) / 6
    assert sum(errors) / len(errors) < 0.2 * level
    assert all(r["lower_95"] <= r["forecast_loans"] <= r["upper_95"] for r in fc)


def test_no_python_row_udfs_in_core_plans(spark, mart):
    plans = [mart.fact, mart.performance_mart, reports.genre_distribution(mart.fact, mart.dim_book),
             reports.weekend_utilization_actual(mart.fact, mart.dim_date)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
