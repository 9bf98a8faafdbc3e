"""Toxicity of documents, judged by their nearest labelled examples.

1. *Terms.* Words whose presence goes with the label, over a bounded sample of labelled
   documents. Chernoff's bound on the chance of such a split holds for rare words too,
   so a word needs no least frequency.
2. *Index.* The examples' TF-IDF vectors over these terms, with document frequencies
   over all documents, lie in an inverted index,
   cut into blocks of examples that share a leading term. Each block knows the largest
   weight of every term in it.
3. *Search.* A document's words bound the cosine that any example of a block can
   reach. Blocks are read from the highest bound down, and those that cannot enter the
   nearest ``NEIGHBOURS`` are skipped, so the nearest examples are exact.
4. *Score.* The examples vote with their cosine as weight, along with a small vote for
   the overall share of toxic examples. Their ids come along as evidence.

Edge cases: a null or empty text, and one without any of the terms, gets the overall
share and no evidence; labels other than 0 and 1, and labels without a document, are
ignored; with no usable label every score is 0. Repeated rows are scored one by one.
Only the id and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.quality import fold, with_prediction
from stresslens.session import checkpoint

EXAMPLES = 5000
LEAST_EVIDENCE = 9.15  # a word without regard to the label reaches it by a chance of exp(-9.15) at most, about 1 in 10,000
NEIGHBOURS = 15
BLOCK = 64
OVERALL_VOTE = 0.3
WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class ExampleIndex:
    """An inverted index of labelled examples that finds the nearest by cosine.

    ``postings`` has (example, label, term, count); ``terms`` has (term, idf).
    """

    def __init__(self, postings: pd.DataFrame, terms: pd.DataFrame, overall: float):
        self.overall, self.idf = overall, terms["idf"].to_numpy(float)
        self.terms = {t: i for i, t in enumerate(terms["term"])}
        term = postings["term"].map(self.terms).to_numpy(np.int64)
        weight = (1 + np.log(postings["count"].to_numpy(float))) * self.idf[term]
        example, first = np.unique(postings["example"].to_numpy(np.int64), return_inverse=True)
        weight /= np.sqrt(np.bincount(first, weight**2, len(example)))[first]
        strongest = np.lexsort((-weight, first))
        strongest = term[strongest[np.unique(first[strongest], return_index=True)[1]]] if len(example) else np.empty(0, np.int64)
        place = np.empty(len(example), np.int64)
        place[np.argsort(strongest, kind="stable")] = np.arange(len(example))
        self.ids, self.labels = np.empty(len(example), np.int64), np.zeros(len(example))
        self.ids[place] = example
        self.labels[place[first]] = postings["label"].to_numpy(float)
        row = place[first]
        order = np.lexsort((row, term, row // BLOCK))
        self.row, self.weight = row[order], weight[order]
        blocks = -(-len(example) // BLOCK)
        cell = (self.row // BLOCK) * len(self.idf) + term[order]
        self.start = np.searchsorted(cell, np.arange(blocks * len(self.idf) + 1)).reshape(-1)
        self.most = np.zeros(blocks * len(self.idf))
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(blocks, len(self.idf))

    def nearest(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the nearest examples and their cosines; equal cosines go to the first row."""
        counts = Counter(filter(self.terms.__contains__, words(text)))
        if not counts or not len(self.ids):
            return np.empty(0, np.int64), np.empty(0)
        asked = np.array([self.terms[t] for t in counts])
        weight = (1 + np.log(np.array(list(counts.values()), float))) * self.idf[asked]
        weight /= np.sqrt((weight**2).sum())
        bound = self.most[:, asked] @ weight
        order = np.argsort(-bound, kind="stable")
        order, scores, least, step, at = order[bound[order] > 0], np.zeros(len(self.ids)), 0.0, 8, 0
        while at < len(order) and bound[order[at]] >= least:
            cells = order[at : at + step, None] * len(self.idf) + asked
            low, n = self.start[cells].ravel(), (self.start[cells + 1] - self.start[cells]).ravel()
            found = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            scores += np.bincount(self.row[found], self.weight[found] * np.repeat(np.tile(weight, len(cells)), n), len(scores))
            if len(scores) > NEIGHBOURS:
                least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]
            at += step
        near = np.argsort(-scores, kind="stable")[:NEIGHBOURS]
        near = near[scores[near] > 0]
        return near, scores[near]

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The weighted vote of the nearest examples, and their ids."""
        near, cosine = self.nearest(text)
        vote = (cosine @ self.labels[near] + OVERALL_VOTE * self.overall) / (cosine.sum() + OVERALL_VOTE)
        return float(vote), self.ids[near].tolist()


def document_frequencies(docs: DataFrame, text_col: str, terms: set[str]) -> DataFrame:
    """(term, n, docs): how many of all documents hold each term, and how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            held[""] += len(batch)
            for text in batch["text"]:
                held.update(terms.intersection(words(text)))
        yield pd.DataFrame({"term": list(held), "n": list(held.values())}).astype({"term": "str", "n": "int64"})

    held = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = checkpoint(held)  # a row a term, and one for all documents
    return held.where("term <> ''").crossJoin(F.broadcast(held.where("term = ''").select(F.col("n").alias("docs"))))


def fit_examples(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> ExampleIndex:
    """Index at most ``examples`` labelled documents, picked by a hash of their id."""
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("example"), F.col(label_col).cast("int").alias("label"))
    sample = usable.groupBy("example").agg(F.max("label").alias("label")).orderBy(F.xxhash64("example"), "example").limit(examples)
    texts = docs.select(F.col(id_col).cast("long").alias("example"), F.col(text_col).alias("text")).join(F.broadcast(sample), "example")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for example, label, text in zip(batch["example"], batch["label"], batch["text"]):
                found = Counter(words(text)) or {"": 1}
                yield pd.DataFrame({"example": example, "label": label, "term": list(found), "count": list(found.values())})

    postings = checkpoint(texts.mapInPandas(count, "example long, label int, term string, count long"))
    rows, toxic = postings.select("example", "label").distinct().agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    rows, toxic = max(rows, 1), min(toxic, rows)
    found = postings.where("term <> ''").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))

    def part(held: Column, labelled: int) -> Column:
        return F.when(held > 0, held * F.log(F.try_divide(held * rows, F.col("n") * labelled))).otherwise(0.0)

    evidence = part(F.col("hits"), toxic) + part(F.col("n") - F.col("hits"), rows - toxic)
    picked = {r["term"] for r in found.where(evidence >= LEAST_EVIDENCE).select("term").collect()}  # from the bounded sample
    terms = document_frequencies(docs, text_col, picked)
    return ExampleIndex(postings.join(F.broadcast(terms.select("term")), "term").toPandas(), terms.select("term", F.log(1 + F.col("docs") / F.col("n")).alias("idf")).orderBy("term").toPandas(), toxic / rows)


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, evidence) per document, with the ids of its nearest examples as evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.score(t) for t in batch[text_col]]
            yield pd.DataFrame({id_col: batch[id_col], "score": [s for s, _ in found], "evidence": [e for _, e in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(scores, f"`{id_col}` {kind}, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels; the rest are held out."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    index = fit_examples(docs, labels.where(fold("doc_id", 5) != 0), "toxic")
    return with_prediction(score_toxicity(docs, index), fold("doc_id", 5) == 0)
