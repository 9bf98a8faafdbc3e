"""Approximate nearest vectors by inner product, over balanced posting lists.

1. *Centroids* are fitted on a bounded sample: clusters are split in two until they
   hold about as many vectors each. They are few enough for the memory of every task.
2. *Graph.* Each centroid is joined to its nearest ones. A beam search over this graph
   finds the centroids around a vector.
3. *Posting lists.* Every vector enters the list of its nearest centroid, and those of
   further centroids that are almost as near, so a vector at a boundary is found from
   either side. Lists are cut into blocks, so one that very many equal vectors fill is
   spread over tasks.
4. *Search.* A query reads the lists whose centroids lie within a ratio of its nearest
   one's distance. Scores are exact inner products of the original vectors.

Vectors are indexed by direction and length: a further component makes all equally
long, after which the nearest vector is the one of largest inner product.

Edge cases: vectors that are null, empty, zero or hold a null or non-finite component
take no part; vectors with different numbers of components are never compared, and each
number has an index of its own; equal scores go to the smaller id; a query never finds
its own id. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.vectors import merge_top, read_vectors, top_of_block

SAMPLE = 20_000
LIST_VECTORS = 100  # sampled vectors a list
NEIGHBOURS = 24
BEAM = 48
COPIES, COPY_RATIO = 4, 1.15
LISTS, LIST_RATIO = 40, 1.6
BLOCK_VECTORS = 4096


def balanced_centroids(vectors: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """Means of clusters of ``size`` to ``2 * size`` vectors, from splitting at the median between two seeds."""
    rng, parts, centroids = np.random.default_rng(seed), [vectors], []
    while parts:
        part = parts.pop()
        if len(part) < 2 * size:
            centroids.append(part.mean(axis=0))
            continue
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            order = np.argsort(part @ (b - a), kind="stable")
            low, high = part[order[: len(part) // 2]], part[order[len(part) // 2 :]]
            a, b = low.mean(axis=0), high.mean(axis=0)
        parts += [low, high]
    return np.array(centroids)


class CentroidGraph:
    """Finds the centroids around a vector by walking from neighbour to neighbour."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.norms = centroids, (centroids**2).sum(axis=1)
        near = self.norms - 2 * centroids @ centroids.T
        self.links = np.argsort(near, axis=1, kind="stable")[:, : NEIGHBOURS + 1]
        self.entries = np.linspace(0, len(centroids) - 1, min(BEAM, len(centroids))).astype(int)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each vector and their distances, nearest first."""
        rows = np.arange(len(vectors))[:, None]
        own = (vectors**2).sum(axis=1)[:, None]
        seen = np.full((len(vectors), len(self.centroids)), np.inf)

        def visit(at: np.ndarray) -> None:
            seen[rows, at] = self.norms[at] - 2 * np.einsum("qd,qnd->qn", vectors, self.centroids[at]) + own

        visit(np.broadcast_to(self.entries, (len(vectors), len(self.entries))))
        width, before = min(BEAM, len(self.centroids)), None
        while True:
            beam = np.argpartition(seen, width - 1, axis=1)[:, :width]
            beam = np.take_along_axis(beam, np.argsort(seen[rows, beam], axis=1, kind="stable"), axis=1)
            if before is not None and np.array_equal(seen[rows, beam], before):
                return beam, np.sqrt(np.maximum(seen[rows, beam], 0))
            before = seen[rows, beam]
            for column in range(0, min(width, 12), 4):
                visit(self.links[beam[:, column : column + 4]].reshape(len(vectors), -1))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a last component that makes all of them ``longest`` long."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def nearest_by_index(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` vectors of largest inner product per query: (query_id, rank, vec_id, score).

    Both tables have (id, vector), and ``queries`` has no zero vectors.
    """
    spark = vectors.sparkSession
    sizes = vectors.groupBy(F.size("vector").alias("n")).agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x)).alias("square")
    ).orderBy("n").collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = [_nearest_of_one_size(*(t.where(F.size("vector") == s["n"]) for t in (vectors, queries)), float(np.sqrt(s["square"])), k) for s in sizes]
    return reduce(DataFrame.unionByName, found)


def _nearest_of_one_size(vectors: DataFrame, queries: DataFrame, longest: float, k: int) -> DataFrame:
    """The search among vectors with equally many components, the longest of them ``longest`` long."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(_lifted(np.stack(sample), longest), LIST_VECTORS)))

    def lists(most: int, ratio: float, query: bool):
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first in range(0, len(batch), 512):
                    part = batch.iloc[first : first + 512]
                    own = np.stack(part["vector"])
                    # A query's length changes no order of inner products; all are scaled to the longest.
                    own = np.column_stack([own * (longest / np.linalg.norm(own, axis=1))[:, None], np.zeros(len(own))]) if query else _lifted(own, longest)
                    found, distance = graph.value.search(own)
                    near = distance[:, :most] <= ratio * distance[:, :1] + 1e-9
                    row, column = np.nonzero(near)
                    yield pd.DataFrame({"id": part["id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row], "list": found[row, column]})

        return find

    schema = "id long, vector array<double>, list int"
    posted = vectors.mapInPandas(lists(COPIES, COPY_RATIO, False), schema)
    asked = queries.mapInPandas(lists(LISTS, LIST_RATIO, True), schema)
    blocks = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    # One row a centroid, so this table is bounded by the sample.
    posted = posted.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    asked = asked.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    both = asked.withColumn("asks", F.lit(True)).unionByName(posted.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    found = both.groupBy("list", "block").applyInPandas(lambda block: top_of_block(block, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # a vector may stand in several lists
    return merge_top(found.withColumn("part", F.lit(0)), k, 1)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every embedding whose id divides by 20."""
    table = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    vectors = read_vectors(table, "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    return nearest_by_index(vectors, vectors.where(F.col("id") % 20 == 0), 20)
