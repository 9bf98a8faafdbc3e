"""Repairs, income cuts and the fairness audit against plain versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stresslens import jobs
from stresslens.plans import income_shock, repair, stress_periods
from stresslens.plans.chain import ScoringChain
from stresslens.sources.ledger import read_named

CATEGORIES = ["rent", "groceries", "payday_loan", "Fees", "FEES"]


def test_repair_takes_the_only_known_value_and_logs_it(spark, scratch):
    # Misspelt on purpose, for this test.
    rows = [
        ("T1", "USR_1", "rent", "debit"), ("T2", " usr_1", "Rent ", "DEBIT"), ("T3", "usr_2", "fees", "refund"),
        ("T4", None, None, None), ("T5", "usr_9", "crypto", " credit"), ("T6", "Usr_2", "FEES", "debit"),
    ]
    ledger = spark.createDataFrame(rows, "transaction_id string, user_id string, category string, transaction_type string")
    holders = spark.createDataFrame([("USR_1", "Gig_Worker "), ("USR_2", "other"), ("uSR_2", None)], "user_id string, cohort string")
    fixed, people = repair.write_repaired(ledger, holders, CATEGORIES, f"{scratch}/once")
    got = {r["transaction_id"]: (r["user_id"], r["category"], r["transaction_type"]) for r in fixed.collect()}
    assert got == {
        "T1": ("USR_1", "rent", "debit"), "T2": ("USR_1", "rent", "debit"), "T3": ("usr_2", "fees", "refund"),
        "T4": (None, None, None), "T5": ("usr_9", "crypto", "credit"), "T6": ("Usr_2", "FEES", "debit"),
    }
    logged = {(r["transaction_id"], *r["r"]) for r in fixed.select("transaction_id", F.explode("repairs").alias("r")).collect()}
    assert logged == {
        ("T2", "user_id", " usr_1", "USR_1"), ("T2", "category", "Rent ", "rent"), ("T2", "transaction_type", "DEBIT", "debit"),
        ("T5", "transaction_type", " credit", "credit"),
    }
    assert {r["user_id"]: r["cohort"] for r in people.collect()} == {"USR_1": "gig_worker", "USR_2": "other", "uSR_2": None}
    again, people = repair.write_repaired(fixed.drop("repairs"), people.drop("repairs"), CATEGORIES, f"{scratch}/twice")
    assert again.where("size(repairs) > 0").count() == people.where("size(repairs) > 0").count() == 0


def test_rescoring_keeps_every_stored_month(spark, odd):
    got = {(r.user_id, r.txn_month): r for r in jobs.repair_and_rescore(spark, odd).collect()}
    stored = jobs.stress_scores(spark, odd).collect()
    assert {(r.user_id, r.txn_month) for r in stored} <= got.keys()
    assert all(got[r.user_id, r.txn_month].stored_score == r.behavioral_stress_score for r in stored)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return [read_named(spark, sf0001, t) for t in ("ledger_txns", "account_holders")]


def test_income_cut_equals_scores_of_a_ledger_with_less_income(tables):
    txns, holders = tables
    credit = F.col("transaction_type") == "credit"
    txns = txns.withColumn("amount", F.when(credit, F.round("amount") * 10).otherwise(F.col("amount")))  # any cut is then in whole cents
    chain = ScoringChain(txns, holders)
    got = income_shock.income_shock_test(chain.monthly_cents, chain.user_risk_profile()).collect()
    latest = chain.monthly.groupBy("user_id").agg(F.max("txn_month").alias("latest"))
    for cut in (10, 30, 50):
        less = txns.join(latest, "user_id", "left").withColumn(
            "amount", F.when(credit & (F.trunc("transaction_date", "month") == F.col("latest")), F.round(F.col("amount") * (100 - cut) / 100, 2)).otherwise(F.col("amount"))
        ).select(txns.columns)
        want = {r.user_id: (r.current_stress_score, r.current_stress_band) for r in ScoringChain(less, holders).user_risk_profile().collect()}
        assert {r.user_id: (r.shocked_score, r.shocked_band) for r in got if r.income_cut_pct == cut} == want
    assert any(r.shocked_score != r.current_score for r in got)


def test_onset_needs_thirty_quiet_days(spark):
    day = dt.date(2024, 3, 1)
    rows = [("u", day + dt.timedelta(days=n), c, 10.0, "debit", s) for n, c, s in [(0, "rent", True), (30, "fees", True), (61, "rent", True), (-57, "fees", False), (-56, "fees", False)]]
    staged = spark.createDataFrame(rows, "user_id string, transaction_date date, category string, amount double, transaction_type string, is_stress_period boolean")
    got = {(r.week_offset, r.category): (r.onsets, r.avg_share) for r in stress_periods.stress_onset_profile(staged).collect()}
    # Onsets on days 0 and 61; day 30 comes too soon after day 0, and lies 31 days before day 61.
    assert got == {(0, "rent"): (2, 1.0), (-8, "fees"): (1, 1.0), (-5, "fees"): (1, 1.0)}
