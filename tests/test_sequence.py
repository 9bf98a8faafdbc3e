"""The skew-safe sequence operators against plain whole-key windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stresslens.operators.sequence import chunked_window, long_keys, running_totals, sequence_positions
from stresslens.plans.analytics import stress_period_episodes
from stresslens.plans.velocity import spend_velocity


def _ledger_rows(seed=7, hot=400, others=12, per_other=25):
    rnd = random.Random(seed)
    rows = []
    tid = 0
    types = ["debit"] * 6 + ["credit", "refund", None, "DEBIT"]
    cats = ["groceries", "payday_loan", "atm_cash", "rent", None, "gambling"]

    def add(user, n):
        nonlocal tid
        for _ in range(n):
            tid += 1
            day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(0, 60))  # many same-day ties
            amount = None if rnd.random() < 0.08 else round(rnd.uniform(-5, 400), 2)
            label = rnd.choice([True, True, False, None])
            rows.append((f"T{tid:07d}", user, day, rnd.choice(cats), amount, rnd.choice(types), label))

    add("HOT", hot)  # one account holding most rows
    for i in range(others):
        add(f"U{i:03d}", rnd.randrange(1, per_other))
    return rows


SCHEMA = "transaction_id string, user_id string, transaction_date date, category string, amount double, transaction_type string, is_stress_period boolean"


def _frame(spark):
    df = spark.createDataFrame(_ledger_rows(), SCHEMA)
    return df.withColumns(
        {
            "txn_month": F.trunc("transaction_date", "month"),
            "is_high_risk": F.when(F.col("category").isin("payday_loan", "atm_cash", "gambling"), 1).otherwise(0),
        }
    )


def test_positions_match_row_number(spark):
    df = _frame(spark)
    got = sequence_positions(df, "user_id", ["transaction_date", "transaction_id"], num_partitions=7)
    w = Window.partitionBy("user_id").orderBy("transaction_date", "transaction_id")
    want = df.withColumn("_pos", F.row_number().over(w).cast("long"))
    cols = ["transaction_id", "_pos"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_chunked_frames_equal_whole_key_windows(spark):
    df = sequence_positions(_frame(spark), "user_id", ["transaction_date", "transaction_id"], num_partitions=5)

    def build(w):
        return [
            {"s3": F.sum("amount").over(w.rowsBetween(-2, 0)), "c3": F.count(F.lit(1)).over(w.rowsBetween(-2, 0))},
            {"lag2": F.lag("s3", 2).over(w)},
        ]

    for chunk_rows in (3, 4, 10, 1000):
        got = chunked_window(df, "user_id", "_pos", 4, build, chunk_rows=chunk_rows)
        w = Window.partitionBy("user_id").orderBy("_pos")
        want = df
        for stage in build(w):
            want = want.withColumns(stage)
        cols = ["transaction_id", "s3", "c3", "lag2"]
        assert got.count() == df.count()
        assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect()), chunk_rows


def test_running_totals_equal_cumulative_sum(spark):
    df = sequence_positions(_frame(spark), "user_id", ["transaction_date", "transaction_id"], num_partitions=3)
    got = running_totals(df, "user_id", "_pos", {"n": F.lit(1).cast("long")}, chunk_rows=7)
    assert sorted(got.select("transaction_id", "n").collect()) == sorted(
        df.select("transaction_id", F.col("_pos").alias("n")).collect()
    )


def _staged(spark):
    return _frame(spark).withColumns({"txn_month": F.trunc("transaction_date", "month")})


def test_spend_velocity_independent_of_chunking(spark):
    staged = _staged(spark)
    base = spend_velocity(staged, chunk_rows=1_000_000, num_partitions=1)
    for chunk_rows, parts in ((29, 4), (31, 9), (64, 2)):
        other = spend_velocity(staged, chunk_rows=chunk_rows, num_partitions=parts)
        assert sorted(other.collect()) == sorted(base.collect()), (chunk_rows, parts)


def test_spend_velocity_takes_only_heavy_holders_apart(spark):
    staged = _staged(spark)
    heavy = long_keys(staged, "user_id", 100)
    assert heavy == ["HOT"]
    want = sorted(map(str, spend_velocity(staged, chunk_rows=40, num_partitions=6).collect()))
    for holders in ([], heavy):
        got = spend_velocity(staged, chunk_rows=40, num_partitions=6, heavy_holders=holders)
        assert sorted(map(str, got.collect())) == want


def test_spend_velocity_brute_force(spark):
    rows = _ledger_rows()
    got = {r.transaction_id: r for r in spend_velocity(_staged(spark), chunk_rows=40, num_partitions=6).collect()}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, txns in by_user.items():
        txns.sort(key=lambda r: (r[2], r[0]))
        cents = [None if r[4] is None else round(r[4] * 100) for r in txns]

        def frame_sum(i, n, pick):
            vals = [pick(j) for j in range(max(0, i - n + 1), i + 1)]
            vals = [v for v in vals if v is not None]
            return None if not vals else sum(vals)

        def debit(j, txns=txns, cents=cents):
            return cents[j] if txns[j][5] == "debit" else 0

        r7 = [frame_sum(i, 7, debit) for i in range(len(txns))]
        for i, t in enumerate(txns):
            g = got[t[0]]
            assert g.rolling_7d_spend == (None if r7[i] is None else r7[i] / 100.0)
            r30 = frame_sum(i, 30, debit)
            assert g.rolling_30d_spend == (None if r30 is None else r30 / 100.0)
            assert g.rolling_7d_txn_count == min(i + 1, 7)
            if i < 7 or r7[i] is None or r7[i - 7] is None:
                assert g.spend_acceleration_7d is None
            else:
                assert g.spend_acceleration_7d == (r7[i] - r7[i - 7]) / 100.0


def test_episodes_brute_force(spark):
    rows = _ledger_rows()
    got = sorted(
        (r.user_id, r.episode_no, r.episode_start, r.episode_end, r.transactions, r.high_risk_amount)
        for r in stress_period_episodes(_staged(spark), chunk_rows=16).collect()
    )
    want = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, txns in by_user.items():
        txns.sort(key=lambda r: (r[2], r[0]))
        n, cur = 0, None
        for t in txns + [None]:
            if t is not None and t[6] is True:
                if cur is None:
                    n += 1
                    cur = [t]
                else:
                    cur.append(t)
            elif cur is not None:
                hr = sum(round(x[4] * 100) for x in cur if x[4] is not None and x[3] in ("payday_loan", "atm_cash", "gambling"))
                want.append((user, n, cur[0][2], cur[-1][2], len(cur), hr / 100.0))
                cur = None
    assert got == sorted(want)
