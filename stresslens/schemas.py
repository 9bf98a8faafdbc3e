"""Declared schemas of the input tables.

Reading under a declared schema (never inference) keeps types stable from
file to file and lets a reader reject a file whose columns drifted.
"""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_stress_period", T.BooleanType()),
        T.StructField("channel", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACCOUNT_HOLDERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("avg_monthly_income", T.DoubleType()),
        T.StructField("income_stability", T.DoubleType()),
        T.StructField("stress_score_base", T.DoubleType()),
        T.StructField("high_risk_cat_prob", T.DoubleType()),
        T.StructField("created_at", T.DateType()),
    ]
)

HOLDER_ATTRIBUTES = [f.name for f in ACCOUNT_HOLDERS.fields if f.name != "user_id"]

HOLDER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + [f for f in ACCOUNT_HOLDERS.fields if f.name != "user_id"]
)

SPEND_CATEGORIES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("is_high_risk", T.BooleanType()),
        T.StructField("typical_amount", T.DoubleType()),
    ]
)

TABLES = {
    "ledger_txns": LEDGER_TXNS,
    "account_holders": ACCOUNT_HOLDERS,
    "holder_changes": HOLDER_CHANGES,
    "spend_categories": SPEND_CATEGORIES,
}

LEDGER_COLUMNS = [f.name for f in LEDGER_TXNS.fields]
HOLDER_COLUMNS = [f.name for f in ACCOUNT_HOLDERS.fields]
