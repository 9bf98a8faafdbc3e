"""Skew-safe sequence operators over per-key ordered rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task. One account can own a large share of the ledger, so the
per-transaction jobs use these operators instead:

* ``sequence_positions`` numbers rows 1, 2, ... within their key. Rows are
  range-partitioned on (key, order), which splits a hot key over many tasks;
  each task counts its block of every key and a small per-block table turns
  block counts into offsets.
* ``chunked_window`` cuts each key into chunks of ``chunk_rows`` consecutive
  positions and copies the ``halo`` rows before each chunk into it,
  so bounded ROWS frames and lags are evaluated per chunk, in parallel, with
  exactly the rows a whole-key window would see.
* ``long_keys`` names the keys that need this; a plain window is cheaper for the others.
* ``running_totals`` adds unbounded running sums the same way: per-chunk sums
  plus a carry computed from the small table of chunk totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stresslens.session import checkpoint

ROW_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
DEFAULT_CHUNK_ROWS = 262_144


def sequence_positions(
    df: DataFrame,
    key: str,
    order: list[str],
    pos_col: str = "_pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: 1-based position of each row within ``key`` in ``order``.

    ``order`` must make rows of one key unique; ``key`` must not be NULL.
    The range-partitioned rows are checkpointed so the sampled range bounds,
    and with them the block numbers, are fixed for the two passes below and
    for any task that is retried after an executor loss.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
        .sortWithinPartitions(key, *order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    blocks = (
        ranged.groupBy(F.shiftright("_rid", ROW_ID_BITS).alias("_blk"), F.col(key))
        .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    # At most (#keys + #partitions) rows: a hot key has one row per partition it spans.
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_blk", key, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    out = ranged.withColumn("_blk", F.shiftright("_rid", ROW_ID_BITS)).join(blocks, ["_blk", key])
    return out.withColumn(pos_col, F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(1)).drop(
        "_blk", "_rid", "_first", "_before"
    )


def long_keys(df: DataFrame, key: str, rows: int = DEFAULT_CHUNK_ROWS) -> list:
    """The keys with more than ``rows`` rows: a short list, one for every ``rows`` rows of ``df`` at most."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return [row[0] for row in counts.where(F.col("count") > rows).collect()]


def with_chunks(df: DataFrame, pos_col: str, chunk_rows: int, halo: int) -> DataFrame:
    """Assign ``_chunk`` and copy the ``halo`` rows before each chunk into it as ``_halo`` rows.

    A row at 0-based position ``p`` is copied into every later chunk ``c``
    whose first position ``c * chunk_rows`` is at most ``halo`` rows after it;
    when ``halo`` exceeds ``chunk_rows`` that spans several chunks.
    """
    if chunk_rows < 1 or halo < 0:
        raise ValueError("chunk_rows must be positive and halo non-negative")
    p0 = F.col(pos_col) - F.lit(1)
    chunk = F.floor(p0 / F.lit(chunk_rows)).cast("long")
    reach = -(-halo // chunk_rows)  # most chunks ahead a row can be needed in
    shifts = F.filter(
        F.array(*[F.lit(k) for k in range(reach + 1)]),
        lambda k: (k == 0) | (p0 >= (chunk + k) * F.lit(chunk_rows) - F.lit(halo)),
    )
    return (
        df.withColumn("_shift", F.explode(shifts))
        .withColumn("_chunk", chunk + F.col("_shift"))
        .withColumn("_halo", F.col("_shift") > F.lit(0))
        .drop("_shift")
    )


def chunked_window(
    df: DataFrame,
    key: str,
    pos_col: str,
    halo: int,
    build: Callable[[Window], list[dict[str, Column]]],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Evaluate window columns whose frames reach at most ``halo`` rows back.

    ``build`` receives the window ordered by position within (key, chunk) and
    returns stages of columns to add; a later stage may read columns of an
    earlier one (a lag of a rolling sum, say). All stages share one window
    specification, so Spark evaluates them after a single shuffle. Halo
    copies are dropped afterwards, so the output has exactly the input rows.
    """
    out = with_chunks(df, pos_col, chunk_rows, halo)
    w = Window.partitionBy(key, "_chunk").orderBy(pos_col)
    for stage in build(w):
        out = out.withColumns(stage)
    return out.where(~F.col("_halo")).drop("_chunk", "_halo")


def running_totals(
    df: DataFrame,
    key: str,
    pos_col: str,
    values: dict[str, Column],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add inclusive running sums of ``values`` over each key in position order.

    Each chunk sums locally; the carry into a chunk is the total of the key's
    earlier chunks, computed on the small table of chunk totals.
    """
    names = list(values)
    base = df.withColumns({f"_v_{n}": e for n, e in values.items()}).withColumn(
        "_chunk", F.floor((F.col(pos_col) - F.lit(1)) / F.lit(chunk_rows)).cast("long")
    )
    totals = base.groupBy(key, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        key, "_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_c_{n}") for n in names]
    )
    local = Window.partitionBy(key, "_chunk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    out = base.join(carry, [key, "_chunk"]).withColumns(
        {n: F.col(f"_c_{n}") + F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0)) for n in names}
    )
    return out.drop("_chunk", *[f"_v_{n}" for n in names], *[f"_c_{n}" for n in names])
