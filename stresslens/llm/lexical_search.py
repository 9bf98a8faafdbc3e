"""The documents that match each item's words best, found by a search over two trees.

Terms are runs of ASCII letters and digits and of all signs beyond ASCII, with A-Z
lower-cased. A document's score for an item is a whole-number form of BM25: the sum, over
the item's terms with repeats, of the term's weight times its impact in the document.

1. *Vectors.* One pass over the documents keeps, of each, its length and the counts of the
   terms that items ask for.
2. *Trees.* Items and the documents of a batch are ordered so that similar ones are
   neighbours. Every ``FAN`` neighbours form a node that holds the largest value of each
   of their coordinates, and so on upwards.
3. *Search.* The product of two nodes' maxima bounds the score of every pair below them. A
   pair of nodes is left alone when its bound is under the weakest of the best ``k`` scores
   that its items have so far, so whole batches drop out and results stay exact. The
   most promising documents of each item are scored first, which raises that weakest score.
4. *Merge.* Each task passes on ``k`` documents an item, and the best of these remain.

Items are searched in blocks of about ``BLOCK_SIGNS`` signs, which bounds what tasks share.

Edge cases: a null or empty text has no terms, counts as no document and is never found; an
item without terms, or whose terms no document holds, has no rows; of rows that repeat an
item's id, the largest text counts; repeated documents are ranked one by one; equal scores
go to the smaller id; texts of any length are read in parts; empty tables give an empty
result. Only id and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslens.llm.words import byte_table, words_in_parts
from stresslens.session import checkpoint

BEST = 10
FAN = 8  # neighbours in a node
BLOCK_SIGNS = 100_000
CELLS = 4_000_000  # numbers in a batch's matrix of documents and terms
LENGTH_SHARE = 75  # percent of a document's length that counts against it
EXACT_TERMS = 400_000  # up to so many terms an item's score is a whole number that a double holds
BYTES = byte_table(bytes(i for i in range(128) if not chr(i).isalnum()))


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms in order, a part of the text at a time."""
    return words_in_parts((text or "").encode("utf-8", "replace").translate(BYTES))


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts) of every document that has terms; the last two are packed 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                n, counts = 0, np.zeros(0, np.int64)
                for words in terms_of(text):
                    n += len(words)
                    found = np.bincount(np.array([known[w] for w in words if w in known], np.int64))
                    counts = np.pad(counts, (0, max(0, len(found) - len(counts))))
                    counts[: len(found)] += found
                if n:
                    held = np.flatnonzero(counts)
                    rows.append((doc, n, held.astype("<i4").tobytes(), counts[held].astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    return docs.mapInPandas(read, "id long, n long, terms binary, counts binary")


def _document_frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; every task passes on one sum a term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=terms)
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    found = vectors.select("terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy(np.int64)] = found["n"]
    return out


def tree(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of coordinate maxima, from the leaves to at most ``FAN`` nodes."""
    levels = [leaves]
    while len(levels[-1]) > FAN:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def _children(nodes: np.ndarray, total: int) -> np.ndarray:
    below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
    return below[below < total]


class ItemSearch:
    """A block of items as a tree, with the best documents of each item so far."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, best: int):
        self.ids, self.best = ids, best
        self.levels = tree(weights)
        self.found = [np.empty((0, 3), np.int64)]  # item, document, score
        self.least = np.ones(len(ids), np.int64)  # what a document must reach

    def _bar(self, level: int) -> np.ndarray:
        """The weakest score that still counts in each node of a level."""
        bar = self.least
        for _ in range(level):
            bar = np.minimum.reduceat(bar, np.arange(0, len(bar), FAN))
        return bar

    def _keep(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """Add scored documents and keep each item's best; equal scores go to the smaller id."""
        rows = np.concatenate([*self.found, np.stack([items, docs, scores.astype(np.int64)], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = [rows[rank < self.best]]
        last = rows[rank == self.best - 1]
        self.least[last[:, 0]] = last[:, 2]

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search a batch of documents, given by the impact of each term."""
        documents = tree(impacts)
        leaves = documents[min(1, len(documents) - 1)]
        likely = (self.levels[0] @ leaves.T).argmax(axis=1)  # each item's most promising group of neighbours
        first = np.zeros((len(self.ids), len(ids)), bool)
        for group in np.unique(likely):
            items = np.flatnonzero(likely == group)
            rows = np.array([group]) if len(documents) == 1 else _children(np.array([group]), len(ids))
            first[np.ix_(items, rows)] = True
            self._score(items, rows, ids, impacts)
        self._descend(len(self.levels) - 1, np.arange(len(self.levels[-1])), documents, len(documents) - 1, np.arange(len(documents[-1])), ids, first)

    def _score(self, items: np.ndarray, rows: np.ndarray, ids: np.ndarray, impacts: np.ndarray, skip: np.ndarray | None = None) -> None:
        scores = self.levels[0][items] @ impacts[rows].T
        enough = scores >= self.least[items, None]
        if skip is not None:
            enough &= ~skip[np.ix_(items, rows)]
        item, row = np.nonzero(enough)
        if len(item):
            self._keep(items[item], ids[rows[row]], scores[item, row])

    def _descend(self, level: int, nodes: np.ndarray, documents: list[np.ndarray], depth: int, groups: np.ndarray, ids: np.ndarray, done: np.ndarray) -> None:
        """Go down both trees at once, and on only where a bound reaches the weakest score that counts."""
        if level == depth == 0:
            return self._score(nodes, groups, ids, documents[0], done)
        open_pairs = self.levels[level][nodes] @ documents[depth][groups].T >= self._bar(level)[nodes, None]
        for node, reached in zip(nodes, open_pairs):
            if reached.any():
                below = _children(np.array([node]), len(self.levels[level - 1])) if level else np.array([node])
                under = _children(groups[reached], len(documents[depth - 1])) if depth else groups[reached]
                self._descend(max(level - 1, 0), below, documents, max(depth - 1, 0), under, ids, done)

    def rows(self) -> pd.DataFrame:
        item, doc, score = self.found[0].T
        return pd.DataFrame({"item_id": self.ids[item], "doc_id": doc, "score": score})


def _search_block(docs: DataFrame, items: pd.DataFrame, best: int) -> DataFrame:
    """Each task's best documents for a block of items: (item_id, doc_id, score)."""
    terms: dict[bytes, int] = {}
    asked = [np.array([terms.setdefault(w, len(terms)) for part in terms_of(text) for w in part], np.int64) for text in items["text"]]
    vectors = checkpoint(term_vectors(docs, terms))
    total, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _document_frequencies(vectors, len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    # Items whose commonest terms agree, as those of one language do, become neighbours.
    order = sorted(range(len(asked)), key=lambda i: sorted(set(asked[i].tolist()), key=lambda t: -held[t])[:3])
    kind = np.float64 if max(map(len, asked), default=0) <= EXACT_TERMS else np.int64
    matrix = np.stack([np.bincount(asked[i], minlength=len(terms)) * weight for i in order]).astype(kind)
    shared = docs.sparkSession.sparkContext.broadcast((items["item_id"].to_numpy(np.int64)[order], matrix))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, weights = shared.value
        found, size = ItemSearch(ids, weights, best), max(FAN, CELLS // max(1, weights.shape[1]))
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.iloc[first : first + size]
                rows = np.repeat(np.arange(len(part)), part["terms"].map(len).to_numpy() // 4)
                term, count = (np.frombuffer(b"".join(part[c]), "<i4").astype(np.int64) for c in ("terms", "counts"))
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * part["n"].to_numpy() * total // length
                impacts = np.zeros((len(part), weights.shape[1]), weights.dtype)
                impacts[rows, term] = 1_000_000_000 * count // (1000 * count + 8 * norm[rows])
                near = (impacts * weights.max(axis=0)).argmax(axis=1).argsort(kind="stable")  # by the strongest term
                found.add(part["id"].to_numpy(np.int64)[near], impacts[near])
        yield found.rows()

    return vectors.mapInPandas(search, "item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``best`` documents of each item with a score above 0: (item, rank, id, score)."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    asked = asked.groupBy("item_id").agg(F.max("text").alias("text"))
    signs = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = -(-signs // BLOCK_SIGNS), []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toPandas()
        if len(part):
            found.append(_search_block(docs, part, best))
    if not found:
        return docs.sparkSession.createDataFrame([], f"`{item_col}` long, rank int, `{id_col}` long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to the text of every benchmark item."""
    docs, items = (spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
