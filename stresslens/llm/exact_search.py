"""Exact nearest vectors by inner product, as tiled matrix products.

Candidates are dealt into shards and queries into tiles, both of bounded size. Every
shard meets every tile in one matrix product, which keeps the best ``k`` candidates of
each query. The short lists of the shards are then merged in a tree. The work is
queries times candidates, but only vectors in blocks and short lists are shuffled.

Edge cases: vectors that are null, empty or hold a null or non-finite component take
no part; vectors of unequal length are not compared; equal scores go to the smaller
id; a query never finds its own id. With fewer than ``k`` candidates, all are
returned. Repeated rows are candidates of their own. An empty table gives no rows.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.vectors import merge_top, read_vectors, top_of_block

SHARD_VECTORS = 8192
TILE_QUERIES = 2048


def _blocks(rows: DataFrame, asks: bool, of: str, count: int, other: str, others: int) -> DataFrame:
    """Deal rows into ``count`` blocks, each repeated for every block of the other side."""
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(of)
    return rows.select("id", "vector", F.lit(asks).alias("asks"), block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def nearest_exactly(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of largest inner product per query: (query_id, rank, vec_id, score).

    Both tables have (id, vector); vectors of whole numbers give exact scores up to 2**53.
    """
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))
    tiles = max(1, -(-queries.count() // TILE_QUERIES))
    asked = _blocks(queries, True, "tile", tiles, "shard", shards)
    held = _blocks(candidates, False, "shard", shards, "tile", tiles)

    def product(block: pd.DataFrame) -> pd.DataFrame:
        found = [top_of_block(some, k) for _, some in block.groupby(block["vector"].str.len())]
        return pd.concat(found).assign(part=block["shard"].iloc[0])

    lists = asked.unionByName(held).groupBy("tile", "shard").applyInPandas(product, "query_id long, vec_id long, score double, part long")
    return merge_top(lists, k, shards)


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """Each component times ``scale``, rounded down to a whole number."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def every_nth(column: Column, n: int) -> Column:
    return column % n == 0


def nearest_quantised_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, on components in 64ths, of every embedding whose id divides by 20."""
    table = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    vectors = quantised(read_vectors(table, "vec_id", "embedding"), 64)
    found = nearest_exactly(vectors, vectors.where(every_nth(F.col("id"), 20)), 20)
    return found.withColumn("score", F.col("score").cast("long"))
