"""Shared steps of the vector searches: reading vectors, scoring tiles, merging top lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGED = 16  # top lists merged into one at a time


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(broken, F.lit(True))


def read_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that take part in a search."""
    return table.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest scores; of equal ones, the first columns."""
    if scores.shape[1] <= k:
        return np.nonzero(np.isfinite(scores))
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    return np.nonzero(chosen & np.isfinite(scores))


def top_of_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block's vectors for each of its queries (``asks``), without the query's own row."""
    asked, held = block[block["asks"]], block[~block["asks"]].sort_values("id", kind="stable")
    if asked.empty or held.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    queries, ids = asked["id"].to_numpy(), held["id"].to_numpy()
    scores = np.stack(asked["vector"]) @ np.stack(held["vector"]).T
    scores[queries[:, None] == ids[None, :]] = -np.inf
    row, column = best_of_tile(scores, k)
    return pd.DataFrame({"query_id": queries[row], "vec_id": ids[column], "score": scores[row, column]})


def merge_top(lists: DataFrame, k: int, parts: int) -> DataFrame:
    """Merge (query_id, part, vec_id, score) into one ranked list a query, ``MERGED`` parts at a time."""
    while True:
        parts = -(-parts // MERGED)
        lists = lists.withColumn("part", F.floor(F.col("part") / MERGED).cast("long"))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if parts <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
