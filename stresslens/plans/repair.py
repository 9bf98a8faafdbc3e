"""Repair misspelt references in the ledger and the holder table, and score the result.

A value that is not known takes the one known value it equals when case and spaces at both
ends are ignored. With none, or several, it stays. Repairing twice changes nothing more.
The stored copies carry a ``repairs`` column: every repaired value beside its old one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.plans.scoring import stress_scores
from stresslens.plans.signals import income_signals_cents, monthly_cashflow_cents


def _plain(value: str | Column) -> Column:
    return F.lower(F.trim(value))


def repaired_value(column: str, known: Iterable[str]) -> Column:
    """``column`` with its values repaired towards a short list of known ones."""
    known = sorted({v for v in known if v is not None})
    times = Counter(v.strip(" ").lower() for v in known)
    single = {v.strip(" ").lower(): v for v in known if times[v.strip(" ").lower()] == 1}
    if not single:
        return F.col(column)
    spelt = F.create_map(*[F.lit(x) for pair in single.items() for x in pair])
    return F.when(F.col(column).isin(known), F.col(column)).otherwise(F.coalesce(F.try_element_at(spelt, _plain(column)), F.col(column)))


def holder_id_repairs(curated: DataFrame, holders: DataFrame) -> DataFrame:
    """(user_id, repaired_id) of the ledger's unknown ids that can be repaired."""
    known = holders.groupBy(_plain("user_id").alias("plain")).agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("repaired_id")).where("n = 1")
    unknown = curated.select("user_id").distinct().join(holders.select("user_id"), "user_id", "left_anti")
    return unknown.withColumn("plain", _plain("user_id")).join(known, "plain").select("user_id", "repaired_id")


def _with_repairs(table: DataFrame, repaired: dict[str, Column]) -> DataFrame:
    """Replace columns by their repaired values and log the changed ones in ``repairs``."""
    changes = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("stored"), r.alias("repaired")) for c, r in repaired.items()])
    logged = table.withColumn("repairs", F.filter(changes, lambda x: ~x["stored"].eqNullSafe(x["repaired"])))
    return logged.withColumns(repaired)


def write_repaired(curated: DataFrame, holders: DataFrame, categories: Iterable[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write repaired copies of the curated ledger and the holder table below ``folder``; return them."""
    spark = curated.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    # Once written, the size of the ids' table is known: Spark broadcasts it only if it is small.
    ids = stored(holder_id_repairs(curated, holders), "holder_id_repairs")
    repaired = {
        "user_id": F.coalesce("repaired_id", "user_id"),
        "category": repaired_value("category", categories),
        "transaction_type": repaired_value("transaction_type", C.TRANSACTION_TYPES),
    }
    ledger = _with_repairs(curated.join(ids, "user_id", "left"), repaired).select(*curated.columns, "repairs")
    people = _with_repairs(holders, {"cohort": repaired_value("cohort", C.COHORTS)})
    return stored(ledger, "ledger_txns"), stored(people, "account_holders")


def rescored(stored_scores: DataFrame, ledger: DataFrame, holders: DataFrame, cfg: C.StressConfig = C.DEFAULT) -> DataFrame:
    """Per holder-month of the repaired tables: the score and band as stored and after the repair."""
    scores = stress_scores(income_signals_cents(monthly_cashflow_cents(ledger, holders, cfg), cfg), cfg)
    before = stored_scores.select("user_id", "txn_month", F.col("behavioral_stress_score").alias("stored_score"), F.col("stress_band").alias("stored_band"))
    return scores.join(before, ["user_id", "txn_month"], "left").select(
        "user_id", "txn_month", "cohort", "stored_score", "stored_band",
        F.col("behavioral_stress_score").alias("repaired_score"), F.col("stress_band").alias("repaired_band"),
    )
