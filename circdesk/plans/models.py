"""Learned reports: overdue risk of open loans and a forecast of monthly loan volume.

Both train Spark ML models on features computed with DataFrame aggregations,
so training data and scoring stay distributed.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed, today
from circdesk.operators.joins import skew_join

RISK_FEATURES = (
    "loan_period_days", "days_out_share", "due_known", "loan_hour", "loan_on_weekend", "tenure_days", "tenure_known",
    "patron_prior_loans", "patron_prior_rate", "book_prior_loans", "book_prior_rate", "genre_rate",
)
# Pseudo-counts that pull the overdue rate of a patron, book or genre with few
# closed loans towards the library-wide rate.
SMOOTHING = 5.0


def _history(labelled: DataFrame, key: str, prefix: str, global_rate) -> DataFrame:
    """Closed-loan count and overdue count per key (partial aggregation handles hot keys)."""
    return labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"__{prefix}_n"), F.sum("label").alias(f"__{prefix}_over")
    )


def risk_features(staging: DataFrame, fact: DataFrame | None, as_of=None, hot: dict | None = None) -> DataFrame:
    """One row per loan with model features, its label (closed loans) and whether it is still open.

    The label is the fact's overdue flag for returned loans; ``fact`` is None
    when ``staging`` has that flag itself.  History features
    (prior loans and a smoothed overdue rate of the patron, the book and the
    genre) leave the loan's own label out, so training rows do not see their
    answer.

    ``days_out_share`` is how much of the loan period has passed.  An open loan
    has it as of the run date; a closed one is looked at on a day of its period
    chosen by a hash of its id, and labelled only if it was still out then, so
    the model learns from loans in the state it later scores.
    """
    hot = hot or {}
    returned = F.coalesce(F.lower(F.trim("status")) == "returned", F.lit(False))
    loan_date = F.to_date("loan_timestamp")
    period = F.greatest(F.coalesce(F.datediff("due_date", loan_date), F.lit(0)), F.lit(1))
    look = F.when(F.col("return_date").isNull(), F.datediff(today(as_of), loan_date)).otherwise(
        F.pmod(F.xxhash64("loan_id"), period)
    )
    was_out = F.datediff("return_date", loan_date) > look
    flagged = staging if fact is None else staging.join(fact.select("loan_id", "is_overdue"), "loan_id")
    base = flagged.select(
        "loan_id", "book_id", "patron_id", "genre", "status", "due_date", "return_date",
        F.coalesce(F.datediff("due_date", F.to_date("loan_timestamp")).cast("double"), F.lit(0.0))
        .alias("loan_period_days"),
        F.coalesce(F.least(look / period, F.lit(1.0)), F.lit(0.0)).alias("days_out_share"),
        F.when(F.col("due_date").isNotNull(), 1.0).otherwise(0.0).alias("due_known"),
        F.coalesce(F.hour("loan_timestamp").cast("double"), F.lit(0.0)).alias("loan_hour"),
        F.when(F.weekday("loan_timestamp") >= 5, 1.0).otherwise(0.0).alias("loan_on_weekend"),
        F.coalesce(F.datediff(F.to_date("loan_timestamp"), F.col("membership_date")).cast("double"), F.lit(0.0))
        .alias("tenure_days"),
        F.when(F.col("membership_date").isNotNull(), 1.0).otherwise(0.0).alias("tenure_known"),
        F.when(was_out & returned, F.col("is_overdue"))
        .cast("double").alias("label"),
        (F.col("return_date").isNull() & ~returned).alias("is_open"),
    )
    # The histories of patrons, books and genres and the library-wide rate all read these rows.
    base = checkpointed(base, "risk-loans")
    labelled = base.filter(F.col("label").isNotNull())
    global_rate = labelled.select(F.avg("label")).scalar()

    feats = base
    for key, prefix in (("patron_id", "patron"), ("book_id", "book")):
        hist = _history(labelled, key, prefix, global_rate)
        feats = skew_join(feats, hist, key, "left", hot=hot.get(key))
    genre_hist = labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("__genre_n"), F.sum("label").alias("__genre_over"))
    feats = feats.join(genre_hist, feats["genre"].eqNullSafe(genre_hist["genre"]), "left").drop(genre_hist["genre"])
    own = F.coalesce(F.col("label"), F.lit(0.0))
    own_n = F.when(F.col("label").isNotNull(), 1.0).otherwise(0.0)

    def prior(prefix):
        n = F.coalesce(F.col(f"__{prefix}_n"), F.lit(0)) - own_n
        over = F.coalesce(F.col(f"__{prefix}_over"), F.lit(0.0)) - own
        rate = (over + F.lit(SMOOTHING) * global_rate) / (n + F.lit(SMOOTHING))
        return n.cast("double"), rate

    cols = {}
    for prefix in ("patron", "book"):
        n, rate = prior(prefix)
        cols[f"{prefix}_prior_loans"] = F.log1p(n)
        cols[f"{prefix}_prior_rate"] = rate
    cols["genre_rate"] = prior("genre")[1]
    return feats.withColumns(cols).select(
        "loan_id", "book_id", "patron_id", "status", "due_date", "is_open", "label", *RISK_FEATURES
    )


def _risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="__features", labelCol="label", probabilityCol="__prob",
                           rawPredictionCol="__raw_pred", predictionCol="__pred", maxIter=20, regParam=0.01),
    ])


def train_risk_model(features: DataFrame):
    """Fit the overdue-risk model on the closed, labelled loans."""
    return _risk_pipeline().fit(features.filter(F.col("label").isNotNull()))


def score(model, features: DataFrame) -> DataFrame:
    """Probability of being overdue for each row of ``features``."""
    return model.transform(features).withColumn("risk_score", vector_to_array("__prob")[1])


def overdue_risk_scores(staging: DataFrame, fact: DataFrame | None, as_of=None, hot: dict | None = None) -> DataFrame:
    """Each open loan with its probability of becoming overdue; a loan past its due date is certain.

    Features are stored once before training, so the optimiser's passes read
    them instead of recomputing the joins.
    """
    feats = checkpointed(risk_features(staging, fact, as_of, hot), "risk-features")
    model = train_risk_model(feats)
    t = today(as_of)
    scored = score(model, feats.filter(F.col("is_open")))
    late = F.coalesce(F.col("due_date") < t, F.lit(False))
    scored = scored.withColumn("risk_score", F.when(late, 1.0).otherwise(F.col("risk_score")))
    band = F.when(late, "overdue").when(F.col("risk_score") >= 0.5, "high").when(F.col("risk_score") >= 0.2, "medium").otherwise("low")
    return scored.select(
        "loan_id", "book_id", "patron_id", "status", "due_date",
        F.greatest(F.datediff(t, F.col("due_date")), F.lit(0)).cast("int").alias("days_past_due"),
        "risk_score", band.alias("risk_band"),
    )


# -- forecast -----------------------------------------------------------------------

def _month_features(df: DataFrame) -> DataFrame:
    idx = F.col("year") * 12 + F.col("month") - 1
    angle = F.lit(2 * math.pi) * (F.col("month") - 1) / 12
    return df.withColumns({
        "__t": idx.cast("double"),
        "__sin": F.sin(angle),
        "__cos": F.cos(angle),
    })


def fit_volume_model(history: DataFrame):
    """Linear trend plus a yearly cycle, fitted to monthly volumes (one row per month)."""
    rows = _month_features(history).withColumn("__y", F.col("monthly_loan_volume").cast("double"))
    assembler = VectorAssembler(inputCols=["__t", "__sin", "__cos"], outputCol="__x")
    model = LinearRegression(featuresCol="__x", labelCol="__y", predictionCol="__pred", regParam=0.0).fit(
        assembler.transform(rows)
    )
    return assembler, model


def monthly_loan_forecast(kpi: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast loan volume for the ``horizon`` months after the last month of the KPI history.

    The history is one row per month (bounded by the calendar, not by the
    number of loans).  Returns year, month, the forecast and an approximate
    95% band from the residual spread of the fit.
    """
    # One row per month: stored once, since fitting reads it several times.
    history = checkpointed(kpi.select("year", "month", "monthly_loan_volume"), "kpi-history")
    assembler, model = fit_volume_model(history)
    resid = model.summary.rootMeanSquaredError
    last = history.select(F.max(F.col("year") * 12 + F.col("month") - 1)).scalar()
    spark = kpi.sparkSession
    future = spark.range(1, horizon + 1).select(
        ((last + F.col("id")) / 12).cast("int").alias("year"),
        (F.pmod(last + F.col("id"), F.lit(12)) + 1).cast("int").alias("month"),
    )
    pred = model.transform(assembler.transform(_month_features(future)))
    point = F.greatest(F.col("__pred"), F.lit(0.0))
    return pred.select(
        "year", "month",
        point.alias("forecast_loans"),
        F.greatest(F.col("__pred") - F.lit(1.96 * resid), F.lit(0.0)).alias("lower_95"),
        (F.col("__pred") + F.lit(1.96 * resid)).alias("upper_95"),
    ).orderBy("year", "month")
