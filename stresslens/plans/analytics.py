"""Analytical reports over the staged ledger and the scored holder-months.

Transaction-level reports aggregate by (user_id, ...) *before* joining holder
attributes wherever the grouping allows, so partial aggregation shrinks a
heavy account before any shuffle. Reports over scores read at most one row
per holder-month and use ordinary windows per holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens.functions.expressions import (
    cents, count_if, dollars, is_at_risk, mean_r4, pct_r2, round_half_up, safe_ratio,
)
from stresslens.operators.sequence import DEFAULT_CHUNK_ROWS, chunked_window, running_totals
from stresslens.plans.marts import KPI_COLUMNS
from stresslens.plans.velocity import with_positions


def _debit():
    return F.col("transaction_type") == "debit"


def _credit():
    return F.col("transaction_type") == "credit"


def weekly_user_spend(staged: DataFrame) -> DataFrame:
    """Per holder and week (Monday): debit spend, credit income, high-risk spend and row count."""
    c = cents("amount")
    agg = staged.groupBy("user_id", "txn_week").agg(
        F.sum(F.when(_debit(), c)).alias("_d"),
        F.sum(F.when(_credit(), c)).alias("_c"),
        F.sum(F.when(F.col("is_high_risk") == 1, c)).alias("_h"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    return agg.select(
        "user_id", "txn_week", dollars("_d").alias("debit_spend"), dollars("_c").alias("credit_income"),
        dollars("_h").alias("high_risk_spend"), "txn_count",
    )


def category_monthly_spend(staged: DataFrame) -> DataFrame:
    """Per month and category as stored: rows, distinct holders, total and debit amounts."""
    c = cents("amount")
    agg = staged.groupBy("txn_month", "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("user_id").alias("holders"),
        F.sum(c).alias("_t"),
        F.sum(F.when(_debit(), c)).alias("_d"),
    )
    return agg.select(
        "txn_month", "category", "txn_count", "holders", dollars("_t").alias("total_amount"),
        dollars("_d").alias("debit_amount"),
    )


def state_month_health(scores: DataFrame) -> DataFrame:
    """Per state as stored and month: holders, mean score, alert counts and at-risk share."""
    band = F.col("stress_band")
    agg = scores.groupBy("state", "txn_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        mean_r4("behavioral_stress_score").alias("avg_stress_score"),
        count_if(band == "CRITICAL").alias("critical_count"),
        count_if(band == "HIGH").alias("high_count"),
    )
    return agg.withColumn(
        "pct_at_risk", pct_r2(F.col("critical_count") + F.col("high_count"), "active_users")
    )


def _debits_by_user(staged: DataFrame, extra: list[str]) -> DataFrame:
    """Debit rows with an amount, pre-aggregated per (user_id, cohort, *extra)."""
    return (
        staged.where(_debit() & F.col("amount").isNotNull())
        .groupBy("user_id", "cohort", *extra)
        .agg(F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    )


def channel_mix(staged: DataFrame) -> DataFrame:
    """Per cohort and channel: debit spend, count and the channel's share of the cohort's debit spend."""
    agg = _debits_by_user(staged, ["channel"]).groupBy("cohort", "channel").agg(
        F.sum("_c").alias("_c"), F.sum("_n").alias("txn_count")
    )
    total = F.sum("_c").over(Window.partitionBy("cohort"))
    return agg.select(
        "cohort", "channel", dollars("_c").alias("debit_amount"), "txn_count",
        safe_ratio(F.col("_c"), F.when(total != 0, total)).alias("share_of_cohort"),
    )


def weekday_spend_profile(staged: DataFrame) -> DataFrame:
    """Per cohort and day of week (Sunday 0): debit count, amount and average ticket."""
    agg = _debits_by_user(staged, ["day_of_week"]).groupBy("cohort", "day_of_week").agg(
        F.sum("_n").alias("txn_count"), F.sum("_c").alias("_c")
    )
    return agg.select(
        "cohort", "day_of_week", "txn_count", dollars("_c").alias("debit_amount"),
        round_half_up(F.col("_c") / (F.col("txn_count") * F.lit(100.0)), 2).alias("avg_ticket"),
    )


def merchant_spend_ranking(staged: DataFrame, top: int = 10) -> DataFrame:
    """Per category, the merchants with the highest debit spend (rank 1..top, ties by name)."""
    agg = (
        staged.where(_debit() & F.col("merchant_name").isNotNull() & F.col("amount").isNotNull())
        .groupBy("category", "merchant_name")
        .agg(F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("txn_count"))
    )
    w = Window.partitionBy("category").orderBy(F.col("_c").desc(), F.col("merchant_name").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("category", "rank", "merchant_name", dollars("_c").alias("debit_amount"), "txn_count")
    )


def declared_vs_observed_income(signals: DataFrame, holders: DataFrame) -> DataFrame:
    """Per holder with income signals: declared income against the mean observed monthly income."""
    inc = cents("monthly_income")
    agg = signals.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("months_active"),
        F.count(inc).alias("months_with_income"),
        F.sum(inc).alias("_s"),
    )
    observed = F.try_divide(F.col("_s").cast("double"), F.col("months_with_income") * F.lit(100.0))
    j = agg.join(holders.select("user_id", "cohort", F.col("avg_monthly_income").alias("declared_income")), "user_id")
    return j.select(
        "user_id", "cohort", "declared_income", observed.alias("observed_income"), "months_active",
        "months_with_income", safe_ratio(observed, "declared_income").alias("income_ratio"),
    )


def band_transitions(scores: DataFrame) -> DataFrame:
    """Counts of band moves between consecutive active months of each holder."""
    w = Window.partitionBy("user_id").orderBy("txn_month")
    pairs = scores.select(
        "user_id", F.lag("stress_band").over(w).alias("from_band"), F.col("stress_band").alias("to_band")
    ).where(F.col("from_band").isNotNull())
    return pairs.groupBy("from_band", "to_band").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("holders")
    )


def _month_index(c):
    return (F.year(c) * 12 + F.month(c)).cast("int")


def at_risk_streaks(scores: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar months at risk per holder, and the run open at the latest month."""
    w = Window.partitionBy("user_id").orderBy("txn_month")
    s = scores.select("user_id", "txn_month", is_at_risk("stress_band").alias("_risk"))
    latest = s.groupBy("user_id").agg(F.max("txn_month").alias("_latest"))
    risky = s.where("_risk").withColumn("_m", _month_index(F.col("txn_month")))
    # Consecutive months share (month index - rank among the holder's at-risk months).
    risky = risky.withColumn("_grp", F.col("_m") - F.row_number().over(w))
    runs = risky.groupBy("user_id", "_grp").agg(
        F.count(F.lit(1)).alias("_len"), F.min("txn_month").alias("_start"), F.max("txn_month").alias("_end")
    )
    best = runs.groupBy("user_id").agg(
        F.max_by(F.struct("_len", "_start", "_end"), F.struct("_len", F.unix_date("_start") * F.lit(-1))).alias("_b"),
        F.sum("_len").alias("at_risk_months"),
    )
    current = runs.join(latest, "user_id").where(F.col("_end") == F.col("_latest")).select(
        "user_id", F.col("_len").alias("_cur")
    )
    return best.join(current, "user_id", "left").select(
        "user_id",
        F.col("_b._len").cast("int").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
        F.col("_b._end").alias("streak_end"),
        "at_risk_months",
        F.coalesce(F.col("_cur"), F.lit(0)).cast("int").alias("current_streak"),
    )


def first_at_risk_month(scores: DataFrame, holders: DataFrame) -> DataFrame:
    """First at-risk month per holder, months since account opening and earlier active months."""
    first = scores.where(is_at_risk("stress_band")).groupBy("user_id").agg(F.min("txn_month").alias("first_at_risk_month"))
    prior = scores.join(first, "user_id").groupBy("user_id").agg(
        count_if(F.col("txn_month") < F.col("first_at_risk_month")).alias("prior_active_months")
    )
    j = first.join(prior, "user_id").join(holders.select("user_id", "created_at"), "user_id")
    months = _month_index(F.col("first_at_risk_month")) - _month_index(F.col("created_at"))
    return j.select("user_id", "created_at", "first_at_risk_month", months.alias("months_since_created"), "prior_active_months")


def cohort_top_queue(profile: DataFrame, top: int = 10) -> DataFrame:
    """Per cohort, the holders with the highest intervention priority (rank 1..top)."""
    w = Window.partitionBy("cohort").orderBy(F.col("intervention_priority").desc(), F.col("user_id").asc())
    return (
        profile.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("cohort", "rank", "user_id", "intervention_priority", "current_stress_band", "current_stress_score")
    )


def monthly_kpi_series(scores_units: DataFrame) -> DataFrame:
    """The platform KPI row computed for every month separately."""
    band = F.col("stress_band")
    agg = scores_units.groupBy("txn_month").agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count(F.lit(1)).alias("total_user_months"),
        mean_r4("behavioral_stress_score").alias("platform_avg_stress"),
        count_if(band == "CRITICAL").alias("critical_alerts"),
        count_if(band == "HIGH").alias("high_alerts"),
        count_if(is_at_risk(band)).alias("_at_risk"),
        mean_r4("spend_to_income_ratio").alias("avg_spend_to_income"),
        mean_r4("income_cv").alias("avg_income_instability"),
        F.sum("payday_loan_count").alias("total_payday_loan_events"),
    )
    return agg.withColumn("platform_pct_at_risk", pct_r2("_at_risk", "total_user_months")).select(
        "txn_month", *KPI_COLUMNS
    )


def stress_period_lift(staged: DataFrame) -> DataFrame:
    """Per stress-period label (true, false, NULL): counts, debit spend, high-risk share and mean debit."""
    c = cents("amount")
    debit_amount = F.when(_debit() & c.isNotNull(), c)
    agg = staged.groupBy("is_stress_period").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("user_id").alias("holders"),
        F.sum(debit_amount).alias("_d"),
        F.sum(F.when(F.col("is_high_risk") == 1, debit_amount)).alias("_h"),
        F.count(debit_amount).alias("_n"),
    )
    return agg.select(
        "is_stress_period", "txn_count", "holders", dollars("_d").alias("debit_amount"),
        safe_ratio(F.coalesce(F.col("_h"), F.lit(0)), F.when(F.col("_d") != 0, F.col("_d"))).alias("high_risk_share"),
        round_half_up(F.try_divide(F.col("_d").cast("double"), F.col("_n") * F.lit(100.0)), 2).alias("avg_debit"),
    )


def top_spend_accelerations(velocity: DataFrame, n: int = 100) -> DataFrame:
    """The transactions with the sharpest rise in short-window spend (ties by lower transaction_id)."""
    return (
        velocity.where(F.col("spend_acceleration_7d").isNotNull())
        .orderBy(F.col("spend_acceleration_7d").desc(), F.col("transaction_id").asc())
        .limit(n)
        .select("transaction_id", "user_id", "transaction_date", "spend_acceleration_7d", "rolling_7d_spend")
    )


def new_critical_holders(scores: DataFrame, profile: DataFrame) -> DataFrame:
    """Holders whose latest month is CRITICAL after a previous active month that was not."""
    w = Window.partitionBy("user_id").orderBy("txn_month")
    s = scores.select(
        "user_id", "cohort", "txn_month", "behavioral_stress_score", "stress_band",
        F.lag("stress_band").over(w).alias("previous_band"),
    )
    latest = s.groupBy("user_id").agg(F.max_by(F.struct(*[c for c in s.columns if c != "user_id"]), "txn_month").alias("l"))
    hit = latest.where((F.col("l.stress_band") == "CRITICAL") & ~F.coalesce(F.col("l.previous_band") == "CRITICAL", F.lit(False)))
    return hit.join(profile.select("user_id", "intervention_priority"), "user_id").select(
        "user_id", F.col("l.cohort").alias("cohort"), F.col("l.txn_month").alias("latest_month"),
        F.col("l.behavioral_stress_score").alias("current_stress_score"), F.col("l.previous_band").alias("previous_band"),
        "intervention_priority",
    )


def stress_period_episodes(staged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of consecutive transactions labelled as a stress period, per holder.

    Positions and run starts come from the skew-safe sequence operators; each
    labelled row gets its episode number as a running count of run starts, and
    episodes are then ordinary aggregates by (user_id, episode_no).
    """
    base = staged.select("user_id", "transaction_id", "transaction_date", "amount", "is_high_risk", "is_stress_period")
    positioned = with_positions(base)
    labelled = F.coalesce(F.col("is_stress_period"), F.lit(False))

    def build(w):
        prev = F.coalesce(F.lag(labelled, 1).over(w), F.lit(False))
        return [{"_start": (labelled & ~prev).cast("long")}]

    starts = chunked_window(positioned, "user_id", "_pos", 1, build, chunk_rows)
    numbered = running_totals(starts, "user_id", "_pos", {"episode_no": F.col("_start")}, chunk_rows)
    hr = F.when(F.col("is_high_risk") == 1, cents("amount"))
    return (
        numbered.where(labelled)
        .groupBy("user_id", "episode_no")
        .agg(
            F.min("transaction_date").alias("episode_start"),
            F.max("transaction_date").alias("episode_end"),
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(hr), F.lit(0)).alias("_h"),
        )
        .select(
            "user_id", F.col("episode_no").cast("int").alias("episode_no"), "episode_start", "episode_end",
            "transactions", dollars("_h").alias("high_risk_amount"),
        )
    )


def cohort_month_rollup(staged: DataFrame) -> DataFrame:
    """Debit and credit totals by cohort and month with cohort, month and grand subtotals."""
    c = cents("amount")
    per_user = staged.groupBy("user_id", "cohort", "txn_month").agg(
        F.sum(F.when(_debit(), c)).alias("_d"), F.sum(F.when(_credit(), c)).alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    # grouping_id: bit 1 = txn_month rolled up, bit 2 = cohort rolled up.
    cube = per_user.cube("cohort", "txn_month").agg(
        F.sum("_d").alias("_d"), F.sum("_c").alias("_c"), F.sum("_n").alias("txn_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "cohort_month")
        .when(F.col("_gid") == 1, "cohort")
        .when(F.col("_gid") == 2, "month")
        .otherwise("all")
    )
    return cube.select(
        level.alias("level"), "cohort", "txn_month", dollars("_d").alias("debit_amount"),
        dollars("_c").alias("credit_amount"), "txn_count",
    )
