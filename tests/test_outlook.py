"""The early-warning views at their default settings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stresslens import jobs
from stresslens.plans import outlook


def test_forecast_beats_last_score_and_own_mean_on_held_out_months(spark, sf001):
    y = "behavioral_stress_score"
    scores = jobs.stress_scores(spark, sf001)
    last = scores.groupBy("user_id").agg(F.max("txn_month").alias("last"))
    scores = scores.join(last, "user_id").persist()
    past, held_out = scores.where("txn_month < last"), scores.where("txn_month = last").select("user_id", F.col(y).alias("true"))
    means = past.groupBy("user_id").agg(F.avg(y).alias("mean"))
    found = outlook.next_month_stress_forecast(past).join(held_out, "user_id").join(means, "user_id")
    error = found.agg(*[F.avg(F.abs(F.col(c) - F.col("true"))) for c in ("forecast_score", "latest_score", "mean")]).first()
    assert error[0] < error[1] and error[0] < error[2]


def test_anomalies_are_found_with_many_and_with_few_peers(spark):
    # Made-up ledger: one holder with a long history, thirty with two purchases each.
    draw = random.Random(1)
    rows = [(f"M{i}", "U0", "groceries", 50 * draw.uniform(0.7, 1.4)) for i in range(12)]
    rows += [(f"F{i}", f"U{1 + i // 2}", "groceries", 50 * draw.uniform(0.7, 1.4)) for i in range(60)]
    odd = [("BIG", "U0", "groceries", 52_000.0), ("FEW", "U3", "groceries", 48_000.0), ("ZERO", "U3", "groceries", 0.0)]
    rows = [(t, u, dt.date(2024, 1, 1), c, "debit", a) for t, u, c, a in [*rows, *odd, ("NONE", "U0", "groceries", None), ("KIND", "U0", None, 5.0)]]
    staged = spark.createDataFrame(rows, "transaction_id string, user_id string, transaction_date date, category string, transaction_type string, amount double")
    got = {r.transaction_id: r for r in outlook.transaction_anomaly_scores(staged).collect()}
    assert len(got) == len(rows)
    assert {t for t, r in got.items() if r.is_anomaly} == {"BIG", "FEW", "ZERO"}
    assert got["BIG"].compared_with == "holder" and got["FEW"].compared_with == "everyone"
    assert got["BIG"].typical_amount == pytest.approx(50, rel=0.2) and got["NONE"].anomaly_score is None
