"""Keep the latest delivery of each key.

Most keys are delivered once, and their rows needn't be compared with any other. So a
small set of marks is made first: one bit for the hash of every key that comes more than
once. Only rows whose bit is set are shuffled; all others stay where they are. Two keys may
share a bit, which costs a few more shuffled rows and never changes the result.

Deliveries of one key are few (repeats and corrections), so hashing by the key
spreads the work evenly whatever the skew of other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK_BITS = 1 << 27  # the set of marks has at most 2 million rows of 64 bits, however many keys there are


def _marks(hashes: DataFrame) -> DataFrame:
    """One bit for every value of the column ``_hash``, 64 to a row."""
    place = F.pmod("_hash", F.lit(MARK_BITS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(_hash, {MARK_BITS}) & 63 AS INT))")
    return hashes.groupBy(F.shiftright(place, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def key_marks(df: DataFrame, *keys: str) -> DataFrame:
    """Marks of all keys in ``df``."""
    return _marks(df.select(F.xxhash64(*keys).alias("_hash")))


def repeated_hashes(df: DataFrame, *keys: str) -> DataFrame:
    """The hashes (column ``_hash``) that more than one row's key has; only hashes are shuffled.

    Counting takes about ten times the memory of the shuffled hashes. So the number of partitions is
    given: Spark would otherwise merge them by their small size, and the counts of one task would spill.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = df.select(F.xxhash64(*keys).alias("_hash")).repartition(partitions, "_hash")
    return hashes.groupBy("_hash").count().where("count > 1").select("_hash")


def repeated_key_marks(df: DataFrame, *keys: str) -> DataFrame:
    """Marks of the keys that have more than one row in ``df``."""
    return _marks(repeated_hashes(df, *keys))


def _is_marked(keys: list[str]) -> Column:
    place = F.pmod(F.xxhash64(*keys), F.lit(MARK_BITS))
    return (F.shiftright(place, 6) == F.col("_word")) & (F.getbit("_bits", place.bitwiseAND(63).cast("int")) == 1)


def marked(df: DataFrame, marks: DataFrame, *keys: str) -> DataFrame:
    """The rows whose key is marked, and perhaps a few others."""
    return df.join(F.broadcast(marks), _is_marked(list(keys)), "left_semi")


def unmarked(df: DataFrame, marks: DataFrame, *keys: str) -> DataFrame:
    """The rows that ``marked`` leaves out: none of them has a marked key."""
    return df.join(F.broadcast(marks), _is_marked(list(keys)), "left_anti")


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str, marks: DataFrame | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows tied on key and ``order_col`` must be identical (exact re-deliveries),
    so which of them survives does not matter. ``marks`` must include every key with
    more than one row; without it, these keys are looked for.
    """
    keys = [key] if isinstance(key, str) else list(key)
    marks = repeated_key_marks(df, *keys) if marks is None else marks
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    # Partitioned first: otherwise Spark would sort every input partition before the shuffle to drop few rows.
    ranked = marked(df, marks, *keys).repartition(*keys).withColumn("_latest_rank", F.row_number().over(w))
    return unmarked(df, marks, *keys).unionByName(ranked.where(F.col("_latest_rank") == 1).drop("_latest_rank"))
