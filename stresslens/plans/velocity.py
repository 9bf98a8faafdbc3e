"""Spend velocity: rolling totals over each holder's recent transactions.

Frames count transactions, not days: the short frame is a transaction and up
to 6 before it, the long frame up to 29 before it, in (transaction_date,
transaction_id) order. A heavy holder's rows are split over many tasks by
``sequence_positions`` and ``chunked_window``; every frame still sees exactly
the rows a whole-holder window would. When the heavy holders are known, only
their rows take that way, which shuffles and writes the rows several times.

Sums run on integer cents. A non-matching row adds 0; a matching row with a
NULL amount adds nothing, so a frame whose every row is such a row sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.functions.expressions import cents, dollars
from stresslens.operators.sequence import DEFAULT_CHUNK_ROWS, chunked_window, sequence_positions

VELOCITY_COLUMNS = [
    "transaction_id", "user_id", "transaction_date", "txn_month", "category", "amount", "transaction_type",
    "is_high_risk", "rolling_7d_spend", "rolling_30d_spend", "rolling_30d_income", "rolling_7d_txn_count",
    "rolling_30d_high_risk_spend", "spend_acceleration_7d",
]

ORDER = ["transaction_date", "transaction_id"]


def with_positions(staged: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Staged rows with ``_pos``, their 1-based place in the holder's transaction order."""
    return sequence_positions(staged, "user_id", ORDER, "_pos", num_partitions)


def spend_velocity(
    staged: DataFrame,
    cfg: C.StressConfig = C.DEFAULT,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    num_partitions: int | None = None,
    heavy_holders: list[str] | None = None,
) -> DataFrame:
    """Per staged transaction: rolling debit, credit and high-risk totals and spend acceleration.

    ``heavy_holders`` names the holders with too many rows for one task (None: any holder may be one).
    """
    base = staged.select(*VELOCITY_COLUMNS[:8])
    c = cents("amount")
    debit = F.when(F.col("transaction_type") == "debit", c).otherwise(F.lit(0))
    credit = F.when(F.col("transaction_type") == "credit", c).otherwise(F.lit(0))
    high_risk = F.col("is_high_risk").cast("long") * c
    short, long_, lag_n = cfg.short_frame, cfg.long_frame, cfg.acceleration_offset
    halo = max(long_ - 1, short - 1 + lag_n)

    def build(w):
        fs = w.rowsBetween(-(short - 1), 0)
        fl = w.rowsBetween(-(long_ - 1), 0)
        first = {
            "_r7": F.sum(debit).over(fs),
            "_r30": F.sum(debit).over(fl),
            "_i30": F.sum(credit).over(fl),
            "rolling_7d_txn_count": F.count(F.lit(1)).over(fs),
            "_h30": F.sum(high_risk).over(fl),
        }
        second = {"_acc": F.col("_r7") - F.lag("_r7", lag_n).over(w)}
        return [first, second]

    def in_chunks(rows: DataFrame) -> DataFrame:
        return chunked_window(with_positions(rows, num_partitions), "user_id", "_pos", halo, build, chunk_rows).drop("_pos")

    if heavy_holders is None:
        out = in_chunks(base)
    else:
        heavy = F.col("user_id").isin(heavy_holders)
        out = base.where(~heavy) if heavy_holders else base
        for stage in build(Window.partitionBy("user_id").orderBy(*ORDER)):
            out = out.withColumns(stage)
        if heavy_holders:
            out = out.unionByName(in_chunks(base.where(heavy)))
    return out.select(
        *VELOCITY_COLUMNS[:8],
        dollars("_r7").alias("rolling_7d_spend"),
        dollars("_r30").alias("rolling_30d_spend"),
        dollars("_i30").alias("rolling_30d_income"),
        "rolling_7d_txn_count",
        dollars("_h30").alias("rolling_30d_high_risk_spend"),
        dollars("_acc").alias("spend_acceleration_7d"),
    )


def holder_month_velocity_summary(velocity: DataFrame) -> DataFrame:
    """Per holder and month: the highest rolling spend, and the one after the month's last transaction."""
    last = F.max_by(F.struct("rolling_7d_spend", "rolling_30d_spend"), F.struct("transaction_date", "transaction_id"))
    months = velocity.groupBy("user_id", "txn_month").agg(
        F.max("rolling_7d_spend").alias("peak_7d_spend"), F.max("rolling_30d_spend").alias("peak_30d_spend"), last.alias("last")
    )
    return months.select(
        "user_id", "txn_month", "peak_7d_spend", "peak_30d_spend",
        F.col("last.rolling_7d_spend").alias("month_end_7d_spend"), F.col("last.rolling_30d_spend").alias("month_end_30d_spend"),
    )
