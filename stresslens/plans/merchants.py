"""One merchant for all the ways in which the ledger writes its name.

Case, spacing and a store number at the end are dropped. Card descriptors (``POS PURCHASE``,
a merchant, then terminal data) take the longest merchant known from other names that they
start with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARD_PREFIX = "POS PURCHASE "


def merchant_directory(curated: DataFrame) -> DataFrame:
    """(merchant_name, merchant, transactions) per name as stored; merchant is NULL for a card text with no known one.

    A card text is looked up by its first word, first two words and so on, up to the word
    count of the longest merchant, so this is a join by equality.
    """
    tidy = F.trim(F.regexp_replace(F.upper("merchant_name"), " +", " "))
    names = curated.where("merchant_name IS NOT NULL").groupBy("merchant_name").agg(F.count(F.lit(1)).alias("transactions")).withColumn("tidy", tidy)
    card = F.startswith("tidy", F.lit(CARD_PREFIX))
    plain = names.where(~card).select("merchant_name", F.regexp_replace("tidy", r" #[0-9]+\z", "").alias("merchant"), "transactions")

    merchants = plain.select("merchant").distinct()
    most_words = merchants.agg(F.max(F.size(F.split("merchant", " ")))).first()[0] or 0
    words = F.split(F.substr("tidy", F.lit(len(CARD_PREFIX) + 1)), " ")
    lengths = F.sequence(F.lit(1), F.least(F.size("words"), F.lit(max(most_words, 1))))
    starts = F.transform(lengths, lambda n: F.array_join(F.slice("words", F.lit(1), n), " "))
    cards = names.where(card).withColumn("words", words).select("merchant_name", "transactions", F.explode(starts).alias("start"))
    found = cards.join(merchants.withColumn("start", F.col("merchant")), "start", "left").groupBy("merchant_name").agg(
        F.max_by("merchant", F.when(F.col("merchant").isNotNull(), F.length("merchant"))).alias("merchant"), F.first("transactions").alias("transactions")
    )
    return plain.unionByName(found)


# DuckDB reference query: every card text is compared with every merchant.
MERCHANT_DIRECTORY_SQL = """
WITH curated AS (
    SELECT * FROM ledger_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), names AS (
    SELECT merchant_name, trim(regexp_replace(upper(merchant_name), ' +', ' ', 'g'), ' ') AS tidy, count(*) AS transactions
    FROM curated WHERE merchant_name IS NOT NULL GROUP BY merchant_name
), plain AS (
    SELECT merchant_name, regexp_replace(tidy, ' #[0-9]+$', '') AS merchant, transactions
    FROM names WHERE NOT starts_with(tidy, 'POS PURCHASE ')
), merchants AS (SELECT DISTINCT merchant FROM plain)
SELECT * FROM plain
UNION ALL
SELECT merchant_name, arg_max(merchant, length(merchant)), any_value(transactions)
FROM names LEFT JOIN merchants ON starts_with(tidy || ' ', 'POS PURCHASE ' || merchant || ' ')
WHERE starts_with(tidy, 'POS PURCHASE ') GROUP BY merchant_name
"""
