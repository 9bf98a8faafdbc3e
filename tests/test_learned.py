"""Learned models, judged on holders that took no part in training."""

import numpy as np

from stresslens import config as C
from stresslens import jobs


def test_stress_periods_of_other_holders_are_found(spark, sf001):
    staged = jobs.load_chain(spark, sf001).staged.select("transaction_id", "is_stress_period").toPandas()
    got = jobs.stress_period_classifier(spark, sf001).toPandas()
    assert len(got) == len(staged) == got["transaction_id"].nunique() and got["stress_probability"].between(0, 1).all()
    split = got.groupby("user_id")["split"].agg(["nunique", "first"])
    assert (split["nunique"] == 1).all() and 0.2 <= (split["first"] == "eval").mean() < 0.35
    judged = got[got["split"] == "eval"].merge(staged, on="transaction_id").dropna(subset=["is_stress_period"])
    rank, stressed = judged["stress_probability"].rank(), judged["is_stress_period"].astype(bool)
    positive = stressed.sum()
    assert (rank[stressed].sum() - positive * (positive + 1) / 2) / (positive * (~stressed).sum()) > 0.9


def test_cohorts_of_other_holders_are_recognised(spark, sf001):
    got = jobs.cohort_classifier(spark, sf001).toPandas()
    stored = jobs.load_chain(spark, sf001).holders.select("user_id", "cohort").toPandas()
    rows = got.merge(stored, on="user_id")
    known = rows["cohort"].isin(C.COHORTS)
    assert got["user_id"].is_unique and got["predicted_cohort"].isin(C.COHORTS).all()
    assert ((rows["split"] == "unlabelled") == ~known).all() and (rows["split"] == "eval").sum() >= 0.2 * known.sum()
    judged = rows[rows["split"] == "eval"]
    assert (judged["cohort"] == judged["predicted_cohort"]).mean() > 0.65
