"""Early-warning views: a next-month score forecast and per-transaction anomaly scores.

Both are plain aggregates, so their state per group stays bounded whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.functions.expressions import exact_stddev, round_half_up
from stresslens.plans.scoring import stress_band

PRIOR_MONTHS = 6.0  # weight of the cohort's mean score, in months of a holder's own history
ANOMALY_THRESHOLD = 5.0  # a score at or above this flags a transaction
MIN_PEERS = 8  # with fewer other transactions of its own, a holder is compared with everyone
LOG_UNITS = 1e6  # log amounts are counted in millionths


def next_month_stress_forecast(
    scores: DataFrame, prior_months: float = PRIOR_MONTHS, cfg: C.StressConfig = C.DEFAULT
) -> DataFrame:
    """Per holder: the score expected for the calendar month after its latest scored month.

    The forecast is the mean of the holder's whole score history, drawn towards its
    cohort's mean as if that were ``prior_months`` further months. Scores swing from
    month to month around a steady level, so this beats both the last score and a trend.
    """
    y = F.col("behavioral_stress_score")
    holders = scores.groupBy("user_id").agg(
        F.max_by("cohort", "txn_month").alias("cohort"),
        F.max("txn_month").alias("latest_month"),
        F.max_by(y, "txn_month").alias("latest_score"),
        F.count(y).alias("months_used"),
        F.sum(y).alias("_sum"),
    )
    cohorts = holders.groupBy(F.col("cohort").alias("_cohort")).agg((F.sum("_sum") / F.sum("months_used")).alias("_prior"))
    joined = holders.join(cohorts, F.col("cohort").eqNullSafe(F.col("_cohort")))
    expected = (F.coalesce("_sum", F.lit(0.0)) + prior_months * F.col("_prior")) / (F.col("months_used") + prior_months)
    out = joined.withColumns(
        {
            "forecast_month": F.add_months("latest_month", 1),
            "forecast_score": round_half_up(F.least(F.lit(1.0), F.greatest(F.lit(0.0), expected)), 4),
        }
    )
    return out.withColumn("forecast_band", stress_band("forecast_score", cfg.band_cuts)).select(
        "user_id", "cohort", "latest_month", "latest_score", "months_used", "forecast_month", "forecast_score", "forecast_band"
    )


def _peers(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Count, sum and sum of squares of log amounts per group, as whole numbers, so that equal amounts have no spread at all."""
    x = F.col("_log")
    square = x.cast("decimal(38,0)") * x
    return rows.where(x.isNotNull()).groupBy(*[F.col(k).alias(f"{prefix}_{k}") for k in keys]).agg(
        F.count(x).alias(f"{prefix}_n"), F.sum(x).alias(f"{prefix}_sum"), F.sum(square.cast("decimal(38,0)")).alias(f"{prefix}_squares")
    )


def _without_own(prefix: str) -> tuple[Column, Column, Column]:
    """Count, mean and standard deviation of a row's peers, the row itself left out."""
    others, total, x = F.col(f"{prefix}_n") - 1, F.col(f"{prefix}_sum") - F.col("_log"), F.col("_log").cast("decimal(38,0)")
    spread = exact_stddev(others, total, F.col(f"{prefix}_squares") - (x * x).cast("decimal(38,0)"))
    return others, F.try_divide(total / LOG_UNITS, others), spread / LOG_UNITS


def transaction_anomaly_scores(
    staged: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Per staged transaction: how far its amount lies from comparable ones.

    Amounts are compared on a logarithmic scale with the holder's other
    transactions of the same category and type or, where these are fewer than
    ``min_peers`` or all alike, with everyone's. The score is the distance from
    their mean in standard deviations; the row itself is left out of both.
    Non-positive amounts have no score and are always flagged, as erroneous rows.
    """
    own, kind = ["user_id", "category", "transaction_type"], ["category", "transaction_type"]
    rows = staged.withColumn("_log", F.when(F.col("amount") > 0, F.round(F.ln("amount") * LOG_UNITS).cast("long")))
    joined = rows
    for prefix, keys in (("_own", own), ("_all", kind)):
        # Null-safe keys: a NULL category or type is its own group.
        match = [F.col(k).eqNullSafe(F.col(f"{prefix}_{k}")) for k in keys]
        condition = match[0]
        for more in match[1:]:
            condition = condition & more
        joined = joined.join(_peers(rows, keys, prefix), condition, "left")
    (n, mean, spread), (all_n, all_mean, all_spread) = _without_own("_own"), _without_own("_all")
    by_holder = (n >= min_peers) & (spread > 0)
    score = F.abs(F.col("_log") / LOG_UNITS - F.when(by_holder, mean).otherwise(all_mean)) / F.when(by_holder, spread).otherwise(
        F.when((all_n >= min_peers) & (all_spread > 0), all_spread)
    )
    flagged = (score >= threshold) | (F.col("amount") <= 0)
    return joined.select(
        "transaction_id", "user_id", "transaction_date", "category", "transaction_type", "amount",
        F.when(by_holder, F.lit("holder")).otherwise("everyone").alias("compared_with"),
        F.when(by_holder, n).otherwise(all_n).cast("long").alias("peer_count"),
        round_half_up(F.exp(F.when(by_holder, mean).otherwise(all_mean)), 2).alias("typical_amount"),
        round_half_up(score, 4).alias("anomaly_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )
