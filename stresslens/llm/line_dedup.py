"""Removal of lines that recur across documents, with the counts kept as sorted runs.

The line store is a folder of runs in levels. A run is a Parquet table sorted by
line hash, with the number of documents that hold the line and the largest of their
ids. New documents arrive in batches. Each batch is reduced to one row per line,
anti-joined with the runs to mark the lines that no run holds yet, and added as a
run of its own at level 0. When a level has ``FANOUT`` runs, they are merged into
one run of the next level, so a store of n batches keeps about log(n) levels and a
line is rewritten once per level.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
Keys shorter than ``min_length`` code points are never counted. A key is held as two
64-bit hashes, so unequal lines do not meet in practice.

Edge cases: a null or empty text is one empty line and stays as it is; a line that
repeats within a document counts once for it, and all its copies there share one
fate; an empty table gives an empty result. Further columns of the documents pass
through untouched, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.session import checkpoint, checkpoint_dir

MIN_LENGTH = 40
MIN_DOCS = 5
FANOUT = 4
WHITE_SPACE = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column, min_length: int = MIN_LENGTH) -> Column:
    """The text under which a line is counted; null for lines too short to count."""
    key = F.trim(line, F.lit(WHITE_SPACE))
    # Only A-Z change; where no other letters occur, the plain function does the same much faster.
    key = F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
    return F.when(F.length(key) >= min_length, key)


def _is_in(values: Column, value: Column) -> Column:
    """Whether a sorted array of numbers holds ``value``; a long one is searched by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in range(30, -1, -1)])
    last = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step) <= value, at + step).otherwise(at))
    return F.coalesce(F.when(F.size(values) <= 64, F.array_contains(values, value)).otherwise(F.get(values, last) == value), F.lit(False))


def held_lines(docs: DataFrame, id_col: str, text_col: str, min_length: int = MIN_LENGTH) -> DataFrame:
    """(id, h1, h2) of every line key that a document holds, once for each document."""
    # Distinct as texts, which Spark finds by hashing; structs would be compared pair by pair.
    keys = F.array_distinct(F.transform(split_lines(F.col(text_col)), lambda x: line_key(x, min_length)))
    held = docs.select(F.col(id_col).alias("id"), F.explode(keys).alias("key")).where("key IS NOT NULL")
    return held.select("id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def count_lines(held: DataFrame, *by: str) -> DataFrame:
    """One row per line key (and ``by``): how many documents hold it, and the largest of their ids."""
    return held.groupBy(*KEY, *by).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last_id"))


class LineStore:
    """Sorted runs of line counts, in levels, under one folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, counts: DataFrame) -> None:
        """Add one batch's line counts as a run of level 0, then merge the levels that are full.

        ``first_seen`` marks the lines that no earlier run holds: they enter as
        new, the others only raise the count of a line that is known.
        """
        if self.runs():
            known = self.spark.read.parquet(*self.runs()).select(*KEY)
            new = counts.join(known, KEY, "left_anti").withColumn("first_seen", F.lit(True))
            again = counts.join(known, KEY, "left_semi").withColumn("first_seen", F.lit(False))
            counts = new.unionByName(again)
        else:
            counts = counts.withColumn("first_seen", F.lit(True))
        self._write(counts, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= FANOUT:
                full, self.levels[level] = self.levels[level], []
                self._write(self._merged(full), level + 1)

    def totals(self) -> DataFrame:
        """One row per line over all runs."""
        return self._merged(self.runs())

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*runs).groupBy(*KEY)
        return rows.agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"), F.bool_or("first_seen").alias("first_seen"))

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}-run={uuid.uuid4().hex}"
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)


def common_lines(held: DataFrame, min_docs: int = MIN_DOCS, batches: int = FANOUT) -> DataFrame:
    """Lines that at least ``min_docs`` documents hold: (h1, h2, docs, last_id).

    The counts are dealt into ``batches`` by document, and the batches go through a
    line store one after another, as arrivals of different days would.
    """
    spark = held.sparkSession
    folder = f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}"
    dealt = held.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
    count_lines(dealt, "batch").write.partitionBy("batch").parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema("h1 long, h2 long, docs long, last_id long, batch int").parquet(f"{folder}/arrivals")
    store = LineStore(spark, f"{folder}/runs")
    for i in range(batches):
        store.add(arrivals.where(F.col("batch") == i).drop("batch"))
    return store.totals().where(F.col("docs") >= min_docs)


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
    min_length: int = MIN_LENGTH, counts: bool = False,
) -> DataFrame:
    """Drop every line that ``min_docs`` or more documents hold, but for the document with the largest id.

    Returns the documents' own columns with the text replaced; with ``counts``,
    (id, text, n_lines, n_dropped) instead. Rows that share an id share its lines'
    fate, and rows without an id lose none.
    """
    held = checkpoint(held_lines(docs, id_col, text_col, min_length))
    # Written out, so that the join on a line that very many documents hold can be split.
    common = checkpoint(common_lines(held, min_docs))
    lost = held.join(common, KEY).where(F.col("id") < F.col("last_id")).groupBy("id").agg(F.array_sort(F.collect_set("h1")).alias("lost"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = split_lines(F.col("text"))
    stays = F.filter(lines, lambda x: ~((F.length(x) >= min_length) & _is_in(F.col("lost"), F.xxhash64(line_key(x, min_length)))))
    rows = rows.join(lost, "id", "left").withColumn("kept", F.when(F.col("lost").isNotNull(), stays))
    text = F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    if counts:
        n = F.size(lines)
        dropped = F.when(F.col("lost").isNull(), 0).otherwise(n - F.size("kept"))
        return rows.select(F.col("id").alias(id_col), text.alias("text"), n.cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many recur elsewhere and went, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    kept = drop_common_lines(docs, counts=True)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
