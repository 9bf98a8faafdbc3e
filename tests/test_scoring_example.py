"""The scoring chain on a small ledger whose results were worked out by hand."""

import datetime as dt

import pytest

from stresslens import schemas
from stresslens.plans.chain import ScoringChain

# Made-up transactions: (number, holder, day, category, amount). Holder X has no record.
LEDGER = [
    (1, "A", "2023-01-02", "transfer_in", 3000), (2, "A", "2023-01-07", "groceries", 300), (3, "A", "2023-01-10", "rent", 1200),
    (4, "A", "2023-02-01", "transfer_in", 1000), (5, "A", "2023-02-05", "atm_cash", 200), (6, "A", "2023-02-06", "payday_loan", 300),
    (7, "A", "2023-02-06", "rent", 1100), (8, "A", "2023-04-03", "transfer_in", 500), (9, "A", "2023-04-08", "payday_loan", 400),
    (10, "A", "2023-04-09", "payday_loan", 400), (11, "A", "2023-04-10", "atm_cash", 200), (12, "A", "2023-05-02", "groceries", 100),
    (13, "B", "2023-01-03", "transfer_in", 2000), (14, "X", "2023-01-04", "dining", 25),
]


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        (f"TXN_{n:02d}", user, dt.date.fromisoformat(day), category, category, float(amount),
         "credit" if category == "transfer_in" else "debit", False, "ach", dt.datetime(2023, 6, 1))
        for n, user, day, category, amount in LEDGER
    ]
    holders = [(u, c, "CA", 30, 1000.0, 0.5, 0.1, 0.1, dt.date(2023, 1, 1)) for u, c in (("A", "gig_worker"), ("B", "stable_earner"), ("C", "recovering"))]
    return ScoringChain(spark.createDataFrame(rows, schemas.LEDGER_TXNS), spark.createDataFrame(holders, schemas.ACCOUNT_HOLDERS))


def test_rolling_spend_and_acceleration(chain):
    got = {r.transaction_id: (r.rolling_7d_spend, r.spend_acceleration_7d) for r in chain.velocity().collect()}
    spend = [0, 300, 1500, 1500, 1700, 2000, 3100, 3100, 3200, 2400, 2600, 2500, 0]
    change = [None] * 7 + [3100, 2900, 900, 1100, 800, None]
    assert got == {f"TXN_{i + 1:02d}": pair for i, pair in enumerate(zip(spend, change))}


def test_monthly_income_and_spend(chain):
    got = {(r.user_id, r.txn_month.month): (r.monthly_income, r.monthly_spend) for r in chain.monthly.collect()}
    assert got == {("A", 1): (3000, 1500), ("A", 2): (1000, 1600), ("A", 4): (500, 1000), ("A", 5): (None, 100), ("B", 1): (2000, None)}


def test_income_signals(chain):
    names = ["income_avg_3m", "income_stddev_3m", "spend_to_income_ratio", "income_cv", "income_drop_flag", "consecutive_low_income", "weekend_spend_share", "atm_cash_ratio"]
    got = {(r.user_id, r.txn_month.month): [r[n] for n in names] for r in chain.signals.collect()}
    want = {
        ("A", 1): [3000, None, 0.5, None, 0, 0, 0.2, None],
        ("A", 2): [2000, 1414.2136, 1.6, 0.7071, 1, 0, 0.125, 0.125],
        ("A", 4): [1500, 1322.8757, 2.0, 0.8819, 1, 1, 0.8, 0.2],
        ("A", 5): [750, 353.5534, None, 0.4714, 0, 0, None, None],
        ("B", 1): [2000, None, None, None, 0, 0, None, None],
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == [None if v is None else pytest.approx(v, abs=5e-3) for v in values], key


def test_scores_and_bands(chain):
    got = {(r.user_id, r.txn_month.month): r for r in chain.scores.collect()}
    want = {
        ("A", 1): (0.1083, "LOW", None), ("A", 2): (0.8506, "CRITICAL", 0.7423), ("A", 4): (0.99, "CRITICAL", 0.1394),
        ("A", 5): (0.1886, "LOW", -0.8014), ("B", 1): (0.0, "LOW", None),
    }
    assert {k: (r.behavioral_stress_score, r.stress_band, r.stress_score_delta) for k, r in got.items()} == want
    assert got["A", 4].rolling_3m_avg_stress == pytest.approx(0.6496) and got["A", 5].rolling_3m_avg_stress == pytest.approx(0.6764)


def test_profile_and_platform_row(chain):
    profile = {r.user_id: r for r in chain.user_risk_profile().collect()}
    assert profile.keys() == {"A", "B"} and profile["B"].intervention_priority == 0
    assert (profile["A"].stress_persistence_rate, profile["A"].intervention_priority, profile["A"].total_payday_loans) == (0.5, 0.3643, 3)
    kpi = chain.kpi_summary().first()
    assert (kpi.total_user_months, kpi.platform_pct_at_risk, kpi.total_payday_loan_events) == (5, 40.0, 3)
    assert kpi.avg_spend_to_income == pytest.approx(1.3667) and kpi.avg_income_instability == pytest.approx(0.6868)
