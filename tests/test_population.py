"""Population views: approximate answers within their stated bounds, exact ones by brute force."""

import math
from collections import Counter, defaultdict

import pytest

from stresslens import jobs
from stresslens.plans import population


@pytest.fixture(scope="module")
def chain(spark, sf001):
    return jobs.load_chain(spark, sf001)


def _rank_ok(value, values, q):
    """``value`` occurs in ``values`` at a 1-based rank within 0.01 n + 1 of q n (ties span ranks)."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return bool(ranks) and min(abs(r - q * n) for r in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_approx_cohort_percentiles_rank_bound(chain):
    groups = defaultdict(list)
    for r in chain.scores.select("cohort", "txn_month", "behavioral_stress_score").collect():
        groups[(r.cohort, r.txn_month)].append(r.behavioral_stress_score)
    got = population.approx_cohort_percentiles(chain.scores).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.cohort, r.txn_month)]
        assert _rank_ok(r.stress_p50, vals, 0.5) and _rank_ok(r.stress_p90, vals, 0.9)


def test_approx_category_quantiles_rank_bound(chain):
    groups = defaultdict(list)
    for r in chain.staged.select("category", "amount").collect():
        if r.amount is not None:
            groups[r.category].append(r.amount)
    got = population.approx_category_amount_quantiles(chain.staged).collect()
    assert {r.category for r in got} == set(groups)
    for r in got:
        qs = [r.p25, r.p50, r.p75, r.p99]
        assert qs == sorted(qs)
        for v, q in zip(qs, (0.25, 0.5, 0.75, 0.99)):
            assert _rank_ok(v, groups[r.category], q)


def test_approx_monthly_active_users_within_five_percent(chain):
    exact = defaultdict(set)
    for r in chain.staged.select("txn_month", "user_id").collect():
        exact[r.txn_month].add(r.user_id)
    got = {r.txn_month: r.approx_active_users for r in population.approx_monthly_active_users(chain.staged).collect()}
    assert set(got) == set(exact)
    for m, users in exact.items():
        assert abs(got[m] - len(users)) <= 0.05 * len(users)


def test_top_merchants_thresholds(chain):
    names = [r.merchant_name for r in chain.curated.select("merchant_name").collect() if r.merchant_name is not None]
    n = len(names)
    f = Counter(names)
    got = {r.merchant_name: r.est_count for r in population.top_merchants(chain.curated).collect()}
    assert {m for m, c in f.items() if c >= 0.02 * n} <= set(got)
    assert all(f[m] >= 0.015 * n for m in got)
    assert all(abs(c - f[m]) <= 0.005 * n for m, c in got.items())


def test_stratified_sample_is_stable_and_within_bounds(spark, sf001):
    holders = jobs._holders(spark, sf001)
    a = population.stratified_user_sample(holders).collect()
    b = population.stratified_user_sample(holders.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    every = {tuple(r) for r in holders.collect()}
    assert {tuple(r) for r in a} <= every and len({r.user_id for r in a}) == len(a)
    sizes = Counter(r.cohort for r in holders.collect())
    drawn = Counter(r.cohort for r in a)
    for cohort, n in sizes.items():
        assert abs(drawn[cohort] - 0.05 * n) <= 3 * math.sqrt(0.05 * n) + 1


def test_band_steady_state_is_a_fixed_point(spark, chain):
    from stresslens.plans.analytics import band_transitions

    transitions = band_transitions(chain.scores_units)
    p = population.transition_matrix(transitions)
    share = {r.band: r.share for r in population.band_steady_state(spark, chain.scores_units, transitions).collect()}
    assert list(share) == ["LOW", "MODERATE", "HIGH", "CRITICAL"]
    assert math.isclose(sum(share.values()), 1.0, abs_tol=1e-9)
    for b in share:
        assert math.isclose(sum(share[a] * p[a][b] for a in share), share[b], abs_tol=1e-9)


def test_steady_state_keeps_shares_of_bands_never_left():
    p = {"A": {"A": 1.0, "B": 0.0}, "B": {"A": 0.5, "B": 0.5}}
    share = population.steady_state({"A": 0.2, "B": 0.8}, p)
    assert math.isclose(share["A"], 1.0, abs_tol=1e-9) and math.isclose(share["B"], 0.0, abs_tol=1e-9)


def test_percentile_brute_force_with_ties_and_nulls(spark):
    # Made-up profiles: a tie, a NULL score, a NULL cohort and a cohort of one.
    rows = [
        ("a", "x", 0.5), ("b", "x", 0.5), ("c", "x", 0.1), ("d", "x", None), ("e", "x", 0.9),
        ("f", None, 0.3), ("g", None, 0.2), ("h", "solo", 0.7),
    ]
    profile = spark.createDataFrame(rows, "user_id string, cohort string, current_stress_score double")
    got = {r.user_id: r.cohort_percentile for r in population.holder_score_percentile(profile).collect()}
    for uid, cohort, score in rows:
        peers = [s for _, c, s in rows if c == cohort]
        lower = sum(1 for s in peers if s is not None and score is not None and s < score)
        want = 0.0 if len(peers) == 1 else round(lower / (len(peers) - 1), 4)
        assert got[uid] == want, uid
