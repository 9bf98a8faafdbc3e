"""How holders' stress scores would move if their income fell.

Only a holder's latest month is changed. Its score depends on the income of that month and
of those in the rolling frames before it, so no more than these months are scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.plans.scoring import stress_scores_cents
from stresslens.plans.signals import CENT_COLUMNS, income_signals_cents

INCOME_CUTS = (10, 30, 50)  # percent


def income_shock_test(monthly: DataFrame, profiles: DataFrame, cuts: tuple[int, ...] = INCOME_CUTS, cfg: C.StressConfig = C.DEFAULT) -> DataFrame:
    """Score and band of every profiled holder now and after each cut of the latest month's income.

    ``monthly`` is the monthly cash flow with its cent columns. Holders without income in
    their latest month keep their score. A cut can lower a score where it evens out a rise.
    """
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("txn_month"))
    recent = monthly.withColumns({"_back": F.row_number().over(newest_first), "_latest": F.first("_inc_c").over(newest_first)})
    recent = recent.where((F.col("_back") <= cfg.month_frame + 1) & (F.col("_latest") != 0))

    # Money is counted in hundredths of a cent here, so that a cut of whole percents is exact.
    percent = F.when(F.col("_back") == 1, 100 - F.col("_cut")).otherwise(100)
    changed = recent.withColumn("_cut", F.explode(F.lit(list(cuts)))).withColumns(
        {c: F.col(c) * (percent if c == "_inc_c" else F.lit(100)) for c in CENT_COLUMNS}
    )
    # Each cut of a holder is scored as a holder of its own.
    changed = changed.withColumns({"monthly_income": F.col("_inc_c") / 10_000.0, "user_id": F.struct("user_id", F.col("_cut").alias("income_cut_pct"))})
    scored = stress_scores_cents(income_signals_cents(changed, cfg, per_dollar=10_000), cfg)
    latest = F.max_by(F.struct(F.col("behavioral_stress_score").alias("score"), F.col("stress_band").alias("band")), "txn_month")
    shocked = scored.groupBy("user_id").agg(latest.alias("shocked")).select("user_id.*", "shocked")

    current = profiles.select(
        "user_id", F.explode(F.lit(list(cuts))).alias("income_cut_pct"), "cohort",
        F.col("current_stress_score").alias("current_score"), F.col("current_stress_band").alias("current_band"),
    )
    return current.join(shocked, ["user_id", "income_cut_pct"], "left").select(
        *current.columns, F.coalesce("shocked.score", "current_score").alias("shocked_score"), F.coalesce("shocked.band", "current_band").alias("shocked_band")
    )
