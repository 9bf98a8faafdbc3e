"""Learned component weights, and the monthly summary of rolling spend."""

import itertools

import numpy as np
import pytest

from stresslens import config as C
from stresslens import jobs
from stresslens.plans import weight_fit


def plain_area(scores, stressed):
    pairs = [(a > b) + (a == b) / 2 for a, b in itertools.product(scores[stressed], scores[~stressed])]
    return sum(pairs) / len(pairs)


def test_area_equals_a_count_of_pairs(spark):
    draw = np.random.default_rng(3)
    parts, stressed = draw.integers(0, 4, (60, 7)) / 4, draw.random(60) < 0.3
    months = spark.createDataFrame([(*map(float, row), bool(s)) for row, s in zip(parts, stressed)], ", ".join(f"{c} double" for c in C.COMPONENTS) + ", stressed boolean")
    weights = [(25, 20, 15, 20, 10, 5, 5), (100, 0, 0, 0, 0, 0, 0)]
    got = weight_fit.areas(months, weights)
    assert got == pytest.approx([plain_area((parts @ np.array(w)).round(6), stressed) for w in weights])
    assert weight_fit.areas(months.where("stressed"), weights) == [None, None]


def test_monthly_summary_of_rolling_spend(spark, sf0001):
    rolling = jobs.spend_velocity(spark, sf0001).toPandas().sort_values(["transaction_date", "transaction_id"])
    got = {(r.user_id, r.txn_month): tuple(r)[2:] for r in jobs.holder_month_velocity_summary(spark, sf0001).collect()}
    groups = dict(list(rolling.groupby(["user_id", "txn_month"])))
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        short, long = rows["rolling_7d_spend"], rows["rolling_30d_spend"]
        want = (short.max(), long.max(), short.iloc[-1], long.iloc[-1])
        assert [None if np.isnan(x) else x for x in want] == list(got[key])
