"""What labelled stress periods say: how spending shifts around their start, and whom the score misjudges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens.functions.expressions import cents, count_if, is_at_risk

QUIET_DAYS = 30  # a stress period starts after so many days without a labelled transaction
WEEKS = (-8, 3)  # first and last week around the start


def stress_onset_profile(staged: DataFrame) -> DataFrame:
    """Per week around the start of a stress period: each category's mean share of a holder's spending.

    Spending is added up by holder, day and category first, which the calendar bounds. The
    join by holder therefore stays small for the heaviest account too.
    """
    days = staged.where("is_stress_period").select("user_id", F.col("transaction_date").alias("onset")).distinct()
    before = F.lag("onset").over(Window.partitionBy("user_id").orderBy("onset"))
    onsets = days.withColumn("before", before).where(F.col("before").isNull() | (F.datediff("onset", "before") > QUIET_DAYS)).drop("before")

    spent = staged.where("transaction_type = 'debit' AND amount > 0").groupBy("user_id", "transaction_date", "category").agg(F.sum(cents()).alias("cents"))
    week = F.floor(F.datediff("transaction_date", "onset") / 7).cast("int")
    around = spent.join(onsets, "user_id").withColumn("week_offset", week).where(F.col("week_offset").between(*WEEKS))
    sums = around.groupBy("user_id", "onset", "week_offset", "category").agg(F.sum("cents").alias("cents"))
    one = Window.partitionBy("user_id", "onset", "week_offset")
    shares = sums.withColumns({"share": F.col("cents") / F.sum("cents").over(one), "first": F.row_number().over(one.orderBy("category")) == 1})
    totals = shares.groupBy("week_offset", "category").agg(F.sum("share").alias("share"), count_if(F.col("first")).alias("firsts"))
    onsets_in_week = F.sum("firsts").over(Window.partitionBy("week_offset"))
    return totals.withColumn("onsets", onsets_in_week).select("week_offset", "category", "onsets", (F.col("share") / F.col("onsets")).alias("avg_share"))


def score_fairness_audit(scores: DataFrame, outcomes: DataFrame, holders: DataFrame) -> DataFrame:
    """False alerts and missed stress periods of the score, by state and by decade of age.

    ``outcomes`` has (user_id, txn_month, stressed); holder-months without an outcome are left out.
    """
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = F.array(
        F.struct(F.lit("state").alias("attribute"), F.col("state").alias("group_value")),
        F.struct(F.lit("age_decade").alias("attribute"), decade.alias("group_value")),
    )
    judged = scores.select("user_id", "txn_month", "state", is_at_risk().alias("alert")).join(outcomes, ["user_id", "txn_month"])
    # Months are counted by holder before ages are looked up.
    alert, stressed = F.col("alert"), F.col("stressed")
    counted = judged.groupBy("user_id", "state").agg(
        count_if(~stressed).alias("calm_months"), count_if(stressed).alias("stressed_months"),
        count_if(~stressed & alert).alias("false_alerts"), count_if(stressed & ~alert).alias("missed_months"),
    )
    counts = ["calm_months", "stressed_months", "false_alerts", "missed_months"]
    grouped = counted.join(holders.select("user_id", "age"), "user_id").select(F.explode(groups).alias("g"), *counts).groupBy("g.attribute", "g.group_value")
    return grouped.agg(*[F.sum(c).alias(c) for c in counts]).withColumns(
        {"false_alert_rate": F.try_divide("false_alerts", "calm_months"), "missed_rate": F.try_divide("missed_months", "stressed_months")}
    )


# DuckDB reference query for ``stress_onset_profile``, over the raw tables.
STRESS_ONSET_PROFILE_SQL = """
WITH curated AS (
    SELECT * FROM ledger_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), staged AS (SELECT c.* FROM curated c JOIN account_holders h ON c.user_id = h.user_id),
days AS (SELECT DISTINCT user_id, transaction_date AS onset FROM staged WHERE is_stress_period),
onsets AS (
    SELECT * FROM days d WHERE NOT EXISTS (
        SELECT 1 FROM days e WHERE e.user_id = d.user_id AND e.onset BETWEEN d.onset - 30 AND d.onset - 1)
), spent AS (
    SELECT user_id, onset, floor((transaction_date - onset) / 7.0)::INT AS week_offset, category, sum(amount) AS amount
    FROM staged JOIN onsets USING (user_id)
    WHERE transaction_type = 'debit' AND amount > 0 AND transaction_date BETWEEN onset - 56 AND onset + 27
    GROUP BY ALL
), shares AS (SELECT *, amount / sum(amount) OVER (PARTITION BY user_id, onset, week_offset) AS share FROM spent),
weeks AS (SELECT week_offset, count(DISTINCT (user_id, onset)) AS onsets FROM spent GROUP BY week_offset)
SELECT week_offset, category, any_value(onsets) AS onsets, sum(share) / any_value(onsets) AS avg_share
FROM shares JOIN weeks USING (week_offset) GROUP BY week_offset, category
"""
