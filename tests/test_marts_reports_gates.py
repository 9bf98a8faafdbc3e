"""Marts, reports, checks and outputs on made-up rows whose results were worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens import schemas
from stresslens.plans import  outlook
from stresslens.plans.chain import ScoringChain

JAN, FEB, MAY = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 5, 1)

# Made-up scores: (holder, cohort, month, score, band, spend to income, income_cv, payday loans).
SCORES = [
    ("A", "gig_worker", JAN, 0.1, "LOW", 1.0, None, 0), ("B", "gig_worker", JAN, 0.3, "MODERATE", 2.0, 0.5, 1), ("C", "gig_worker", JAN, 0.5, "HIGH", None, 0.25, 0),
    ("D", "gig_worker", JAN, 0.7, "CRITICAL", 3.0, None, 2), ("E", "gig_worker", JAN, 0.9, "CRITICAL", 0.5, None, 0),
    ("A", "gig_worker", FEB, 0.2, "LOW", None, None, 0), ("B", "gig_worker", FEB, 0.4, "MODERATE", None, None, 0), ("A", "gig_worker", MAY, 0.9, "CRITICAL", 4.0, None, 1),
    ("N", None, JAN, 0.1, "LOW", 1.0, None, 0),
]


@pytest.fixture(scope="module")
def scores(spark):
    names = "user_id string, cohort string, txn_month date, behavioral_stress_score double, stress_band string, spend_to_income_ratio double, income_cv double, payday_loan_count long"
    table = spark.createDataFrame(SCORES, names)
    # Each component is the score times its place, so that their means differ.
    return table.withColumns({c: F.col("behavioral_stress_score") * i for i, c in enumerate(C.COMPONENTS, 1)})


# ---- the scoring chain's changes and rolling sums ----

LEDGER = [("2023-01-02", "transfer_in", 3000), ("2023-01-10", "gambling", 100), ("2023-02-01", "transfer_in", 1000), ("2023-02-05", "rent", 250), ("2023-04-02", "transfer_in", 500), ("2023-04-09", "atm_cash", 50)]
HOLDER = ("A", "gig_worker", "CA", 30, 1000.0, 0.5, 0.1, 0.1, dt.date(2023, 1, 1))


def ledger_rows(rows=LEDGER, user="A"):
    return [
        (f"{user}{i}", user, dt.date.fromisoformat(day), "Shop", kind, float(amount), "credit" if kind == "transfer_in" else "debit", False, "ach", dt.datetime(2023, 6, 1))
        for i, (day, kind, amount) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def chain(spark):
    return ScoringChain(spark.createDataFrame(ledger_rows(), schemas.LEDGER_TXNS), spark.createDataFrame([HOLDER], schemas.ACCOUNT_HOLDERS))


def test_changes_from_month_to_month(chain):
    got = [(r.income_mom_delta, r.spend_mom_delta, r.income_2m_ago) for r in chain.signals.orderBy("txn_month").collect()]
    assert got == [(None, None, None), (-2000.0, 150.0, None), (-500.0, -200.0, 3000.0)]


def test_rolling_income_and_high_risk_spend(chain):
    got = [(r.rolling_30d_income, r.rolling_30d_high_risk_spend) for r in chain.velocity().orderBy("transaction_id").collect()]
    assert got == [(3000.0, 0.0), (3000.0, 100.0), (4000.0, 100.0), (4000.0, 100.0), (4500.0, 100.0), (4500.0, 150.0)]


# ---- checks ----


# ---- sources and outputs ----


def test_equal_amounts_have_no_spread(spark):
    # Made-up rents: 14 equal ones and one that is a little higher, for several holders.
    rows = [(f"{u}{i}", u, dt.date(2024, 1, 1), "rent", "debit", rent * (1.01 if i == 14 else 1)) for u, rent in (("A", 913.37), ("B", 1210.1), ("C", 777.77)) for i in range(15)]
    staged = spark.createDataFrame(rows, "transaction_id string, user_id string, transaction_date date, category string, transaction_type string, amount double")
    got = [r for r in outlook.transaction_anomaly_scores(staged).collect() if r.transaction_id.endswith("14")]
    assert [(r.compared_with, r.is_anomaly) for r in got] == [("everyone", False)] * 3
