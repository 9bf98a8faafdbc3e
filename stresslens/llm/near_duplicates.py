"""Groups of near-duplicate documents by their shared five-word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches
``SIMILARITY`` percent. A group is everything reachable over links.

1. *Signatures.* One hash per shingle serves all bins (one-permutation hashing): the
   hash's top bits pick a bin, and each bin keeps its minimum. An empty bin borrows
   from the first filled bin of its own fixed random order, which keeps the chance
   that two sets agree in a bin equal to their similarity. Bins are hashed in bands.
2. *Copies.* Documents with equal shingle sets fold into the one with the smallest id.
3. *Stars.* The others meet in a bucket per band value. Each bucket links its members
   to its smallest id only, so edges grow with members and not with pairs. Every
   edge is confirmed on the full shingle sets.
4. *Rest.* A bucket whose members are then still in several groups may hide a link
   between two members that both differ from the centre. Those outside the bucket's
   largest group are compared with all its members, block by block inside tasks, by
   an inverted index over full sets. Only confirmed links come out.

With 32 bands of 4 bins, a pair at the threshold shares no bucket about 5 times in a
million. Folding, stars and components are grouped minimums and joins that adaptive
execution can split, so one group may hold a large share of all documents.

Edge cases: texts are lower-cased for A-Z and split at ASCII white space. Fewer than
five words make one shingle of the whole; a null text or one without words has none
and is linked with nothing. Ids should be unique and not null; rows that repeat an id
each give a result row, and any one of their texts may serve to confirm links. An
empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.llm.components import connected_components
from stresslens.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 75
BINS, BANDS = 128, 32
BLOCK_SHINGLES = 2_000_000  # full sets held by one task of the block comparison

_RANDOM = np.random.default_rng(20_240_501)
_PLACE = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_COLUMN = _RANDOM.integers(0, 1 << 63, BINS // BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BORROW = np.array([_RANDOM.permutation(BINS) for _ in range(BINS)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        return _mix((hashed * _PLACE[: len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words))) if words else hashed
    windows = len(words) - SHINGLE_WORDS + 1
    return np.unique(_mix(sum(hashed[i : i + windows] * _PLACE[i] for i in range(SHINGLE_WORDS))))


def band_values(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the densified signature of a non-empty, sorted set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted hashes: a bin's first is its minimum
    signature, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    signature[empty] = signature[_BORROW[empty, filled[_BORROW[empty]].argmax(axis=1)]]
    bands = (_mix(signature).reshape(BANDS, -1) * _COLUMN).sum(axis=1, dtype=np.uint64)
    return _mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar(shared, left, right):
    """Whether sets of these sizes, with so many shingles in common, are linked."""
    return 100 * shared >= SIMILARITY * (left + right - shared)


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in sets],
                "print": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_values(s) if len(s) else None for s in sets],
            })

    return docs.mapInPandas(sign, "id long, n long, print binary, bands array<long>")


def _confirmed(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """The edges (a, b) whose documents are similar on their full shingle sets."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=64)(shingle_hashes)  # a centre's edges come one after another
        for batch in batches:
            keep = []
            for left, right in zip(batch["a_text"], batch["b_text"]):
                x, y = shingle_hashes(left), known(right)
                keep.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
            yield batch.loc[keep, ["a", "b"]]

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
    return edges.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text").mapInPandas(confirm, "a long, b long")


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links from the block's ``asks`` rows to its other rows: one for each row and group it touches."""
    asks, held = block[block["asks"]], block[~block["asks"]]
    sets = [shingle_hashes(t) for t in held["text"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    groups, links = held["component"].to_numpy(), []
    for group, text in zip(asks["component"], asks["text"]):
        own = shingle_hashes(text)
        low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        shared = np.bincount(owner[at], minlength=len(sets))
        links += [(group, other) for other in np.unique(groups[similar(shared, len(own), sizes)]) if other != group]
    return pd.DataFrame(sorted(set(links)), columns=["a", "b"]).astype("int64")


def _rest_links(buckets: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between groups that the stars of the buckets could not show."""
    labelled = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("shingles"))
    mixed = groups.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"), F.max_by("component", F.struct("rows", "component")).alias("largest"),
        F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
    )
    mixed = mixed.where("groups > 1 AND rows > 2").drop("groups", "rows")  # of two members, one was the centre
    members = labelled.join(mixed, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = members.select("id", "bucket", "component", F.col("block").alias("held"), every.alias("asked"), F.lit(False).alias("asks"))
    asks = members.where("component <> largest").select("id", "bucket", "component", every.alias("held"), F.col("block").alias("asked"), F.lit(True).alias("asks"))
    rows = held.unionByName(asks).join(texts, "id")
    return rows.groupBy("bucket", "held", "asked").applyInPandas(_block_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) per document; one document of each group is kept, the smallest id."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = checkpoint(_signatures(docs))
    # Written out, so that joins on a print that very many copies share can be split.
    folded = checkpoint(signed.where("n > 0").groupBy("print").agg(F.min("id").alias("first")))
    firsts = signed.join(folded.withColumnRenamed("first", "id"), ["print", "id"])
    buckets = firsts.dropDuplicates(["print"]).select("id", "n", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.min("n").alias("least"), F.count(F.lit(1)).alias("rows"))
    buckets = checkpoint(buckets.join(centres.where("rows > 1"), "bucket").select("bucket", "id", "n", "centre"))
    texts = checkpoint(docs.join(buckets.select("id").distinct(), "id").dropDuplicates(["id"]))
    stars = buckets.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    components = checkpoint(connected_components(_confirmed(stars, texts)))
    merged = connected_components(_rest_links(buckets, components, texts))
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("merged"))
    found = components.unionByName(merged.select(F.col("component").alias("id"), "component")).groupBy("id").agg(F.min("component").alias("component"))
    found = found.join(merged, "component", "left").select(F.col("id").alias("first"), F.coalesce("merged", "component").alias("component"))
    component = F.coalesce("component", "first", "id")
    return signed.join(folded, "print", "left").join(found, "first", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
