"""Where every delivered cent of the ledger went.

Each delivery has one outcome: it repeats an earlier copy, a later delivery replaced it, no
holder owns it, or it counts in the monthly cash flow as income or spending (or not, without
a known type). Per month, the counted amounts stand beside the totals of the cash-flow mart,
which are computed on a path of their own, so a difference shows a fault in either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens.functions.expressions import cents, dollars, first_of_month


def ledger_reconciliation(txns: DataFrame, holders: DataFrame, monthly: DataFrame) -> DataFrame:
    """Deliveries and amounts per month and outcome; ``monthly`` is the monthly cash flow with its cent columns.

    Deliveries are added up by holder before holders are looked up, so a heavy account is a
    few rows a month in that join.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(F.desc("loaded_at"))
    newer = F.lag("loaded_at").over(newest_first)
    kind = F.when(F.col("newer") == F.col("loaded_at"), "repeat").when(F.col("newer").isNotNull(), "superseded")
    typed = F.when(F.col("transaction_type") == "credit", "income").when(F.col("transaction_type") == "debit", "spend").otherwise("untyped")
    ranked = txns.select("transaction_id", "user_id", "transaction_date", "transaction_type", "loaded_at", cents().alias("cents")).withColumn("newer", newer)
    sums = ranked.groupBy("user_id", first_of_month("transaction_date").alias("txn_month"), kind.alias("kind"), typed.alias("typed")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents")
    )
    owned = sums.join(holders.select("user_id", F.lit(True).alias("known")), "user_id", "left")
    outcome = F.coalesce("kind", F.when(F.col("known"), F.col("typed")).otherwise("orphan"))
    totals = owned.groupBy("txn_month", outcome.alias("outcome")).agg(F.sum("n").alias("deliveries"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))

    mart = monthly.groupBy("txn_month").agg(F.coalesce(F.sum("_inc_c"), F.lit(0)).alias("income"), F.coalesce(F.sum("_spend_c"), F.lit(0)).alias("spend"))
    counted = F.when(F.col("outcome") == "income", F.col("income")).when(F.col("outcome") == "spend", F.col("spend"))
    return totals.join(mart, "txn_month", "left").select(
        "txn_month", "outcome", "deliveries", dollars("cents").alias("amount"), dollars(counted).alias("mart_amount")
    )


# DuckDB reference query; the mart's totals must equal the counted amounts.
LEDGER_RECONCILIATION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, loaded_at) AS copy,
           max(loaded_at) OVER (PARTITION BY transaction_id) AS latest
    FROM ledger_txns
), told AS (
    SELECT date_trunc('month', transaction_date)::DATE AS txn_month, round(amount * 100)::BIGINT AS cents,
           CASE WHEN copy > 1 THEN 'repeat'
                WHEN loaded_at < latest THEN 'superseded'
                WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM account_holders) THEN 'orphan'
                WHEN transaction_type = 'credit' THEN 'income'
                WHEN transaction_type = 'debit' THEN 'spend'
                ELSE 'untyped' END AS outcome
    FROM ranked
)
SELECT txn_month, outcome, count(*) AS deliveries, coalesce(sum(cents), 0) / 100 AS amount,
       CASE WHEN outcome IN ('income', 'spend') THEN coalesce(sum(cents), 0) / 100 END AS mart_amount
FROM told GROUP BY txn_month, outcome
"""
