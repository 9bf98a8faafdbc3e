"""Population views of the scores: percentile ranks, band dynamics, point-in-time cohorts,
approximate summaries and review samples.

Everything here aggregates before it ranks or shuffles wide rows. A cohort may
hold a third of all holders, so nothing is windowed by cohort over holder
rows: percentile ranks come from a per-(cohort, score) count table, which is
bounded by the number of cohorts times the 10,001 possible 4-decimal scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.functions.expressions import count_if, pct_r2, round_half_up, score_units, units_mean_r4, utc_midnight
from stresslens.session import checkpoint

# ---- percentile rank within the cohort -------------------------------------------------------


def holder_score_percentile(profile: DataFrame) -> DataFrame:
    """Per holder: the share of the other holders of its cohort with a strictly lower current score.

    cohort_percentile = (# lower scores) / (n - 1), 0 for a cohort of one.
    Ranks are read from counts per distinct (cohort, score), a table far
    smaller than the holders; a NULL score is lower than nothing and counts
    only towards n.
    """
    keyed = profile.select("user_id", "cohort", "current_stress_score")
    score = F.col("current_stress_score")
    counts = keyed.groupBy("cohort", "current_stress_score").agg(F.count(F.lit(1)).alias("_k"))
    by_cohort = Window.partitionBy("cohort")
    lower = by_cohort.orderBy(score.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col("cohort").alias("_cohort"),
        score.alias("_score"),
        F.when(score.isNull(), F.lit(0))
        .otherwise(F.coalesce(F.sum(F.when(score.isNotNull(), F.col("_k"))).over(lower), F.lit(0)))
        .alias("_lower"),
        F.sum("_k").over(by_cohort).alias("_n"),
    )
    # Null-safe keys: a NULL cohort is its own group and a NULL score finds its count row.
    joined = keyed.join(ranks, F.col("cohort").eqNullSafe(F.col("_cohort")) & score.eqNullSafe(F.col("_score")))
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        round_half_up(F.col("_lower").cast("double") / (F.col("_n") - 1).cast("double"), 4)
    )
    return joined.select("user_id", "cohort", "current_stress_score", pct.alias("cohort_percentile"))


# ---- long-run band shares ----------------------------------------------------------------------

def transition_matrix(transitions: DataFrame, bands=C.BANDS) -> dict[str, dict[str, float]]:
    """P(a -> b) from band transition counts; a band never left keeps its share (P(a -> a) = 1).

    The input has at most len(bands)^2 rows, so collecting it is bounded.
    """
    counts = {(r.from_band, r.to_band): r.transitions for r in transitions.select("from_band", "to_band", "transitions").collect()}
    matrix = {}
    for a in bands:
        out = sum(counts.get((a, b), 0) for b in bands)
        matrix[a] = {b: (counts.get((a, b), 0) / out if out else float(a == b)) for b in bands}
    return matrix


def steady_state(start: dict[str, float], matrix: dict[str, dict[str, float]], tol: float = 1e-12, max_steps: int = 10_000):
    """Apply the transition matrix to ``start`` until no share moves by more than ``tol``."""
    bands = list(matrix)
    share = {b: start.get(b, 0.0) for b in bands}
    for _ in range(max_steps):
        nxt = {b: sum(share[a] * matrix[a][b] for a in bands) for b in bands}
        moved = max(abs(nxt[b] - share[b]) for b in bands)
        share = nxt
        if moved <= tol:
            break
    return share


def band_steady_state(spark: SparkSession, scores: DataFrame, transitions: DataFrame, bands=C.BANDS) -> DataFrame:
    """Long-run share of holder-months per band implied by the month-to-month transitions.

    The start vector is the share of holders by the band of their first scored
    month. Both inputs are aggregated by Spark to at most 4 and 16 rows; the
    4 x 4 power iteration then runs on those numbers alone.
    """
    first = scores.groupBy("user_id").agg(F.min_by("stress_band", "txn_month").alias("band"))
    counts = {r.band: r.n for r in first.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    start = {b: (counts.get(b, 0) / total if total else 0.0) for b in bands}
    share = steady_state(start, transition_matrix(transitions, bands))
    return spark.createDataFrame([(b, float(share[b])) for b in bands], "band string, share double")


# ---- cohort health under the cohort valid at the time -----------------------------------------

def point_in_time_cohort_health(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Cohort-month health where each holder-month counts under the cohort valid at txn_month 00:00 UTC.

    The join is an equi-join on user_id (a holder has a handful of versions and
    at most one row per month), with the validity interval as a join condition;
    holder-months without a valid version fall into the NULL cohort.
    """
    s = scores.select("user_id", "txn_month", "behavioral_stress_score", "stress_band").alias("s")
    h = history.select("user_id", "cohort", "valid_from", "valid_to").alias("h")
    at = utc_midnight("s.txn_month")
    cond = (
        (F.col("s.user_id") == F.col("h.user_id"))
        & (F.col("h.valid_from") <= at)
        & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") > at))
    )
    joined = s.join(h, cond, "left").select("s.user_id", "s.txn_month", "h.cohort", "s.behavioral_stress_score", "s.stress_band")
    units = score_units("behavioral_stress_score")
    risky = F.col("stress_band").isin(*C.AT_RISK_BANDS)
    return joined.groupBy("cohort", "txn_month").agg(
        F.count_distinct("user_id").alias("active_users"),
        units_mean_r4(F.sum(units), F.count(units)).alias("avg_stress_score"),
        pct_r2(count_if(risky), F.count(F.lit(1))).alias("pct_at_risk"),
    )


# ---- approximate summaries ---------------------------------------------------------------------

RANK_ACCURACY = 10_000  # percentile_approx: rank error at most n / 10,000
DISTINCT_RSD = 0.01  # approx_count_distinct: 1% relative standard deviation


def approx_cohort_percentiles(scores: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the score per cohort and month (bounded rank error)."""
    q = F.percentile_approx("behavioral_stress_score", [0.5, 0.9], accuracy)
    out = scores.groupBy("cohort", "txn_month").agg(q.alias("_q"))
    return out.select("cohort", "txn_month", F.col("_q")[0].alias("stress_p50"), F.col("_q")[1].alias("stress_p90"))


def approx_monthly_active_users(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct active holders per month."""
    return staged.groupBy("txn_month").agg(F.approx_count_distinct("user_id", rsd).alias("approx_active_users"))


def approx_category_amount_quantiles(staged: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per category (non-NULL amounts)."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = staged.where(F.col("amount").isNotNull()).groupBy("category").agg(q.alias("_q"))
    return out.select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def top_merchants(curated: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Merchants holding at least ``min_share`` of the curated rows with a merchant, with their counts.

    The grouped count is combined map-side, so the shuffle carries one row per
    merchant per task however hot a merchant is; the counts are exact, which
    is within any error bound asked of an estimate. The per-merchant counts
    are checkpointed once, and the row total is summed from them, so the
    ledger is read a single time.
    """
    named = curated.where(F.col("merchant_name").isNotNull())
    counts = checkpoint(named.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.coalesce(F.sum("est_count"), F.lit(0)).alias("n")).first().n
    return counts.where(F.col("est_count").cast("double") >= F.lit(min_share * total))


# ---- review sample -------------------------------------------------------------------------------

def stratified_user_sample(holders: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Each holder drawn independently with probability ``fraction`` within its cohort, rows unchanged.

    The draw is a hash of (seed, user_id) mapped to [0, 1), so the same seed
    gives the same sample however the table is partitioned or re-read; every
    cohort (NULL included) is sampled at the same rate.
    """
    u = (F.xxhash64(F.lit(seed), F.col("user_id")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return holders.where(u < F.lit(fraction))
