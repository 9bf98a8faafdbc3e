"""Vector searches against brute force, with odd rows, ties and repeated vectors."""

import numpy as np
import pytest

from stresslens.llm import exact_search, vector_index
from stresslens.llm.vectors import read_vectors


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + 0.4 * draw.normal(size=8)).tolist() for i in range(900)]
    vectors[300:420] = [vectors[300]] * 120  # made-up group of equal vectors
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return [(i, v, 7) for i, v in enumerate(vectors + odd)]


def table(spark, rows):
    return read_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int"), "vec_id", "embedding")


def nearest(rows, scale, k):
    ids = np.arange(900)
    x = np.array([v for _, v, _ in rows[:900]])
    x = np.floor(x * scale) if scale else x
    out = {}
    for q in range(0, 900, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        out[q] = np.lexsort((ids, -scores))[:k].tolist()
    return out


def lists(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search(spark, rows, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_VECTORS", 40)  # so that top lists are merged in two steps
    monkeypatch.setattr(exact_search, "TILE_QUERIES", 20)
    vectors = exact_search.quantised(table(spark, rows), 64)
    assert lists(exact_search.nearest_exactly(vectors, vectors.where("id % 20 = 0"), 10)) == nearest(rows, 64, 10)
    assert exact_search.nearest_exactly(vectors.limit(0), vectors.limit(0), 10).count() == 0
    few = vectors.where("id < 4")
    assert exact_search.nearest_exactly(few, few, 10).count() == 12


def test_index_recall(spark, rows):
    vectors = table(spark, rows)
    found, want = lists(vector_index.nearest_by_index(vectors, vectors.where("id % 20 = 0"), 10)), nearest(rows, None, 10)
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    assert vector_index.nearest_by_index(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_every_vector_size_is_searched(spark, rows):
    short = [(i, [float(i - 1000), 1.0], 7) for i in range(1000, 1004)] + [(2000, [1.0, 2.0, 3.0], 7)]
    vectors = table(spark, rows[:100] + short)
    found = lists(vector_index.nearest_by_index(vectors, vectors.where("id in (0, 1001, 2000)"), 3))
    assert found.keys() == {0, 1001} and max(found[0]) < 100
    assert found[1001] == [1003, 1002, 1000]
